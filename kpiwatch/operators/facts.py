"""The fact feed as the analyses see it.

The landed feed carries re-delivered copies of some rows (same metric_id,
every column equal).  Every measure counts a metric_id once, so analyses
start from ``unique_facts``: a projection to the columns they need (always
with metric_id) followed by ``distinct``.  Because copies are equal in every
column, distinct rows of the projection are exactly one row per metric_id.
The projection comes first so the shuffle carries only those columns; the
key-only aggregate runs in generated code and drops copies that share a map
partition before the exchange.  A warehouse fact table written by the ingest
is already unique and can skip this step (``assume_unique=True``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unique_facts(facts: DataFrame, columns=None, assume_unique: bool = False) -> DataFrame:
    """One row per metric_id, restricted to ``columns`` (metric_id always kept)."""
    if columns is not None:
        keep = ["metric_id"] + [c for c in columns if c != "metric_id"]
        facts = facts.select(*keep)
    if assume_unique:
        return facts
    return facts.distinct()


def in_date_range(facts: DataFrame, start=None, end=None, column: str = "metric_date") -> DataFrame:
    """Rows dated from ``start`` to ``end``, both included; None leaves a side open.

    The filter reaches the Parquet scan (row groups outside the range are
    skipped).  On the warehouse fact table, which is partitioned by
    ``metric_month``, the same bounds are applied to the month so whole
    partitions are pruned.
    """
    cond = F.lit(True)
    month = column == "metric_date" and "metric_month" in facts.columns
    if start is not None:
        cond = cond & (F.col(column) >= F.lit(start).cast("date"))
        if month:
            cond = cond & (F.col("metric_month") >= F.trunc(F.lit(start).cast("date"), "month"))
    if end is not None:
        cond = cond & (F.col(column) <= F.lit(end).cast("date"))
        if month:
            cond = cond & (F.col("metric_month") <= F.lit(end).cast("date"))
    return facts.where(cond)
