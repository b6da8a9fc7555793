"""Daily KPI series kept up to date without rereading all facts.

``series_facts`` holds every fact taken in so far, once per metric_id, and
``kpi_series`` the sums per day, overall and per store, product and region.
A refresh adds the new facts and then sums again only the days on which facts
landed, from ``series_facts``.  Nothing is added onto old sums, so a refresh
that stopped halfway is mended by running it again on the same facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiwatch.functions.sql import UNIQUE_FACTS
from kpiwatch.operators.attribution import DIMENSIONS
from kpiwatch.plans.loads import with_month
from kpiwatch.sources.warehouse import Warehouse

FACTS = ("metric_id bigint, metric_date date, store_id bigint, product_id bigint, region_id bigint,"
         " revenue decimal(15,2), profit decimal(15,2), margin decimal(5,2), units_sold int, metric_month date")
SERIES = ("dimension string, member_id bigint, metric_date date, revenue decimal(25,2), profit decimal(25,2),"
          " margin decimal(25,2), units_sold bigint, fact_count bigint")


def day_sums(facts: DataFrame, dimensions=DIMENSIONS) -> DataFrame:
    """Sums per day of all facts (dimension 'all') and of each member of ``dimensions``, null ids included."""
    members = [("all", F.lit(None)), *((name, F.col(column)) for name, column in dimensions)]
    member = F.explode(F.array(*[
        F.struct(F.lit(name).alias("dimension"), member_id.cast("bigint").alias("member_id"))
        for name, member_id in members]))
    return (facts.withColumn("member", member)
            .groupBy(F.col("member.dimension").alias("dimension"), F.col("member.member_id").alias("member_id"),
                     "metric_date")
            .agg(*[F.sum(k).cast("decimal(25,2)").alias(k) for k in ("revenue", "profit", "margin")],
                 F.sum("units_sold").alias("units_sold"), F.count("*").alias("fact_count")))


def refresh_kpi_series(warehouse: Warehouse, landed: DataFrame, dimensions=DIMENSIONS) -> DataFrame:
    """Take in the facts that landed since the last refresh; returns the whole series table.

    Facts that an earlier refresh had may be among them and count once.
    """
    columns = [c.split()[0] for c in FACTS.split(", ")]
    rows = with_month(landed).select(*columns).distinct()
    days = landed.select("metric_date").distinct()
    months = F.broadcast(with_month(days).select("metric_month").distinct())
    if warehouse.exists("series_facts"):
        known = warehouse.read("series_facts", FACTS).select("metric_month", "metric_id")
        rows = rows.join(known.join(months, "metric_month", "left_semi"), ["metric_month", "metric_id"], "left_anti")
    warehouse.append("series_facts", rows.hint("rebalance", "metric_month"), partition_by=["metric_month"])

    # Days and months are bounded by the calendar; the months prune the table's folders.
    touched = F.broadcast(with_month(days))
    series = day_sums(warehouse.read("series_facts", FACTS)
                      .join(touched, ["metric_month", "metric_date"], "left_semi"), dimensions)
    if warehouse.exists("kpi_series"):
        series = warehouse.read("kpi_series", SERIES).join(F.broadcast(days), "metric_date", "left_anti") \
                          .unionByName(series)
    warehouse.replace("kpi_series", series)
    return warehouse.read("kpi_series", SERIES).select(*[c.split()[0] for c in SERIES.split(", ")])


KPI_SERIES_SQL = f"""
WITH {UNIQUE_FACTS},
members AS (
  SELECT 'all' AS dimension, CAST(NULL AS BIGINT) AS member_id, * FROM facts
  UNION ALL SELECT 'store', store_id, * FROM facts
  UNION ALL SELECT 'product', product_id, * FROM facts
  UNION ALL SELECT 'region', region_id, * FROM facts
)
SELECT dimension, member_id, metric_date, CAST(sum(revenue) AS DECIMAL(25,2)) AS revenue,
       CAST(sum(profit) AS DECIMAL(25,2)) AS profit, CAST(sum(margin) AS DECIMAL(25,2)) AS margin,
       CAST(sum(units_sold) AS BIGINT) AS units_sold, count(DISTINCT metric_id) AS fact_count
FROM members GROUP BY dimension, member_id, metric_date
"""
