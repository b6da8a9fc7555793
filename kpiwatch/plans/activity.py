"""Distinct active stores and products over any span of dates, without rereading facts.

``daily_activity`` holds a pair of HyperLogLog sketches, a few kilobytes, for each date and
refresh.  Sketches merge without counting an id twice, so a refresh writes only the
dates on which facts landed, and late or repeated facts need no special care.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiwatch.operators.facts import in_date_range
from kpiwatch.sources.warehouse import Warehouse

#: 2**14 registers: a relative standard error of 0.8 %.
PRECISION = 14
ACTIVITY = "metric_date date, stores binary, products binary"
SKETCHES = ("stores", "products")


def _merged(summaries: DataFrame, *by: str) -> DataFrame:
    return summaries.groupBy(*by).agg(*[F.hll_union_agg(c).alias(c) for c in SKETCHES])


def _estimates():
    return (F.hll_sketch_estimate("stores").alias("active_stores_est"),
            F.hll_sketch_estimate("products").alias("products_sold_est"))


def refresh_activity(warehouse: Warehouse, landed: DataFrame) -> None:
    """Add a summary of the landed facts for each of their dates."""
    warehouse.append("daily_activity", landed.groupBy("metric_date").agg(
        F.hll_sketch_agg("store_id", PRECISION).alias("stores"), F.hll_sketch_agg("product_id", PRECISION).alias("products")))


def compact_activity(warehouse: Warehouse) -> None:
    """Merge the summaries of many refreshes into one for each date."""
    warehouse.replace("daily_activity", _merged(warehouse.read("daily_activity", ACTIVITY), "metric_date"))


def active_between(warehouse: Warehouse, first, last) -> DataFrame:
    """One row: the distinct stores and products with facts from ``first`` to ``last``, both included."""
    summaries = in_date_range(warehouse.read("daily_activity", ACTIVITY), first, last)
    return _merged(summaries).select(*[F.coalesce(c, F.lit(0)).alias(n) for c, n in zip(
        _estimates(), ("active_stores_est", "products_sold_est"))])


def active_counts_by_period(warehouse: Warehouse, spans=(7, 28, 90, 365)) -> DataFrame:
    """The counts of the last 7, 28, ... days up to each date that has facts.

    Longer periods are merged from the next shorter ones, which may overlap: 90 days from
    those of 28 that start 0, 28, 56 and 62 days later.  So each takes a few merges, not one for each day.
    """
    spans = sorted(set(spans))
    blocks = _merged(warehouse.read("daily_activity", ACTIVITY), "metric_date").checkpoint()
    ends = blocks.select(F.col("metric_date").alias("period_end"))
    found, length = [], 1
    blocks = blocks.withColumnRenamed("metric_date", "start")
    for days in spans:
        offsets = [*range(0, days - length, length), days - length]
        starts = F.explode(F.array(*[F.date_sub("start", n) for n in offsets]))
        blocks = _merged(blocks.select(starts.alias("start"), *SKETCHES), "start").checkpoint()
        found.append(ends.join(blocks, F.date_sub("period_end", days - 1) == F.col("start"))
                     .select("period_end", F.lit(days).alias("days"), *_estimates()))
        length = days
    return reduce(DataFrame.unionByName, found)
