"""Attribution of logged anomalies to products repriced shortly before them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiwatch.config import DetectionConfig
from kpiwatch.functions.exact import ntz_literal
from kpiwatch.functions.sql import div_half_up
from kpiwatch.operators import attribution
from kpiwatch.operators.facts import unique_facts
from kpiwatch.plans.monitoring import rounded_drivers
from kpiwatch.schemas import ROOT_CAUSE_DRIVERS
from kpiwatch.sources.tables import conform
from kpiwatch.sources.warehouse import Warehouse


def repriced_products(price_changes: DataFrame, products: DataFrame, anomalies: DataFrame,
                      lookback: int) -> DataFrame:
    """Products whose price changed in the ``lookback`` days before an anomaly's date, once per date."""
    dates = anomalies.select(F.col("metric_date").alias("anomaly_date")).distinct()
    changed = price_changes.where("old_price <> new_price").select("product_id", "change_date").distinct()
    near = changed.select("product_id", F.explode(F.sequence(
        F.date_add("change_date", 1), F.date_add("change_date", lookback))).alias("anomaly_date"))
    return (near.join(F.broadcast(dates), "anomaly_date", "left_semi").distinct().join(products, "product_id")
            .select(F.lit("pricing").alias("driver_type"), F.col("product_id").alias("member_id"), "anomaly_date",
                    F.col("product_name").alias("member_name")))


def add_pricing_drivers(warehouse: Warehouse, facts: DataFrame, price_changes: DataFrame, products: DataFrame,
                        now, config: DetectionConfig = DetectionConfig(), assume_unique: bool = False) -> DataFrame:
    """Append 'pricing' drivers for every logged anomaly without one; returns the appended rows.

    A repriced product's contribution is computed like that of any product in
    the root-cause attribution, against the total over all facts.  The facts
    are read once, reduced to product-days that serve both.  Driver ids leave
    gaps: each anomaly has room for ``config.top_n`` of them after the largest
    id in use, so no task has to number all rows.
    """
    drivers = warehouse.read("root_cause_drivers", ROOT_CAUSE_DRIVERS)
    done = drivers.where("driver_type = 'pricing'").select("anomaly_id")
    todo = (warehouse.read("anomaly_log").select("anomaly_id", "kpi_type", "metric_date")
            .join(done, "anomaly_id", "left_anti"))
    kpis = list(config.kpis)
    needed = attribution.facts_in_windows(facts, todo, config.lookback_days)
    warehouse.replace("product_days", unique_facts(needed, ["metric_date", "product_id", *kpis], assume_unique)
                      .groupBy("metric_date", "product_id")
                      .agg(*[F.sum(k).cast(attribution.TOTAL).alias(k) for k in kpis]))
    product_days = warehouse.read("product_days")
    daily = (product_days.groupBy("metric_date").agg(*[F.sum(k).cast(attribution.TOTAL).alias(k) for k in kpis])
             .unpivot("metric_date", kpis, "kpi_type", "value"))

    repriced = repriced_products(price_changes, products, todo, config.lookback_days)
    sums = (product_days.withColumnRenamed("product_id", "member_id").withColumn("driver_type", F.lit("pricing"))
            .join(repriced.select("member_id").distinct(), "member_id", "left_semi"))
    warehouse.replace("large_products", attribution.large_members(sums, daily, todo, config))
    changes = attribution.member_changes(sums, daily, todo, config, among=warehouse.read("large_products"))
    found = rounded_drivers(attribution.strongest_members(changes, repriced, config), todo)

    last = drivers.agg(F.coalesce(F.max("driver_id"), F.lit(0)).alias("last_id"))
    first = todo.agg(F.min("anomaly_id").alias("first_anomaly"))
    driver_id = F.col("last_id") + (F.col("anomaly_id") - F.col("first_anomaly")) * config.top_n + F.col("driver_rank")
    rows = (found.crossJoin(F.broadcast(last)).crossJoin(F.broadcast(first))  # one row each
            .withColumn("driver_id", driver_id).withColumn("created_at", ntz_literal(now)))
    warehouse.replace("new_pricing_drivers", conform(rows, ROOT_CAUSE_DRIVERS))
    new = warehouse.read("new_pricing_drivers")
    warehouse.append("root_cause_drivers", new)
    return new


_WITHOUT_PRICING = """SELECT * FROM anomaly_log l WHERE NOT EXISTS (
  SELECT 1 FROM root_cause_drivers x WHERE x.anomaly_id = l.anomaly_id AND x.driver_type = 'pricing')"""

PRICING_DRIVERS_SQL = attribution.root_cause_base_sql(
    f"SELECT DISTINCT kpi_type, metric_date FROM ({_WITHOUT_PRICING})") + f""",
f AS (
  SELECT *, anomaly_value - normal_sum AS impact, day_total - base_total AS total FROM c
  WHERE driver_type = 'product' AND EXISTS (
    SELECT 1 FROM pricing_changes p WHERE p.product_id = c.member_id AND p.old_price <> p.new_price
      AND p.change_date BETWEEN c.d - 28 AND c.d - 1)
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY kpi_type, d ORDER BY abs(impact) DESC, member_id) AS rk
  FROM f WHERE total <> 0 AND abs(impact) * 100 >= 2 * abs(total)
),
todo AS ({_WITHOUT_PRICING})
SELECT (SELECT coalesce(max(driver_id), 0) FROM root_cause_drivers)
         + (l.anomaly_id - (SELECT min(anomaly_id) FROM todo)) * 5 + rk AS driver_id,
       l.anomaly_id, 'pricing' AS driver_type, member_id AS driver_entity_id, name AS driver_entity_name,
       {div_half_up('impact * 100', 'total', 2, 10)} AS contribution_percent,
       CAST(impact AS DECIMAL(15,2)) AS impact_value, TIMESTAMP '2025-01-01 00:00:00' AS created_at
FROM r JOIN todo l ON l.kpi_type = r.kpi_type AND l.metric_date = r.d
WHERE rk <= 5
"""
