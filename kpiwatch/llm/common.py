"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiwatch.sources.warehouse import run_folder

#: The blanks that separate words and surround lines: space, tab, line feed,
#: vertical tab, form feed, carriage return.  ``bytes.split()`` uses the same.
BLANKS = " \t\n\v\f\r"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(column: Column) -> Column:
    """A-Z lower-cased, every other letter as it is."""
    return F.translate(column, UPPER, LOWER)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    This cuts the lineage, so a lost executor costs a reread and not a rerun,
    and leaves later joins free to choose and split their own partitions.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
