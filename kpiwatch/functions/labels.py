"""Texts as people keyed them, made comparable."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_label(text: Column) -> Column:
    """No-break spaces as spaces, and no white space of any kind at either end."""
    return F.regexp_replace(F.translate(text, "\u00a0", " "), r"(?U)^\s+|\s+$", "")


def clean_label_sql(text: str) -> str:
    """The same in DuckDB."""
    return rf"regexp_replace(replace({text}, chr(160), ' '), '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g')"
