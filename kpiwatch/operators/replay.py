"""Replay of the detector night by night, on the facts that had arrived by then.

The facts are summed once per date and night of arrival.  Running totals over the
nights give every night's series, one row per night and date, so the
replay's size depends on the calendar and not on the number of facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiwatch.config import DetectionConfig
from kpiwatch.functions.sql import UNIQUE_FACTS
from kpiwatch.operators.detection import TOTAL, flag, rolling_baseline
from kpiwatch.operators.facts import unique_facts


def series_by_night(facts: DataFrame, kpis, assume_unique: bool = False) -> DataFrame:
    """(night, kpi_type, metric_date, value) as known on each night from the first arrival to the last."""
    kpis = list(kpis)
    arrived = (unique_facts(facts, ["metric_date", "created_at", *kpis], assume_unique)
               .groupBy("metric_date", F.to_date("created_at").alias("night"))
               .agg(*[F.sum(k).cast(TOTAL).alias(k) for k in kpis]))
    last = arrived.agg(F.max("night").alias("last"))
    so_far = Window.partitionBy("metric_date").orderBy("night")
    until = F.coalesce(F.date_sub(F.lead("night").over(so_far), 1), F.col("last"))
    known = arrived.crossJoin(F.broadcast(last)).select(
        "metric_date", "night", until.alias("until"), *[F.sum(k).over(so_far).cast(TOTAL).alias(k) for k in kpis]
    ).withColumn("night", F.explode(F.sequence("night", "until"))).drop("until")
    return known.unpivot(["night", "metric_date"], kpis, "kpi_type", "value")


def replay_detection(facts: DataFrame, config: DetectionConfig = DetectionConfig(),
                     assume_unique: bool = False) -> DataFrame:
    """When each anomaly was first and last flagged, on how many nights, and whether it still is.

    Nights without new facts count.  ``days_to_detect`` runs from the anomalous date to the first such night.
    """
    series = series_by_night(facts, config.kpis, assume_unique)
    scored = rolling_baseline(series, config, by=("night", "kpi_type"))
    found = flag(scored, config.threshold).groupBy("kpi_type", "metric_date").agg(
        F.min("night").alias("first_flagged"), F.max("night").alias("last_flagged"), F.count("*").alias("nights_flagged"))
    last = series.agg(F.max("night").alias("night"))
    final = series.join(F.broadcast(last), "night").select("kpi_type", "metric_date", "night", F.col("value").alias("final_value"))
    return found.join(final, ["kpi_type", "metric_date"]).select(
        "kpi_type", "metric_date", "first_flagged", "last_flagged", "nights_flagged",
        F.datediff("first_flagged", "metric_date").alias("days_to_detect"),
        (F.col("last_flagged") == F.col("night")).alias("still_flagged"), "final_value")


REPLAY_DETECTION_SQL = f"""
WITH {UNIQUE_FACTS},
nights AS (SELECT CAST(unnest(generate_series(min(created_at)::DATE, max(created_at)::DATE, INTERVAL 1 DAY)) AS DATE) AS n FROM facts),
arrived AS (
  SELECT metric_date, CAST(created_at AS DATE) AS a, sum(revenue) AS revenue, sum(profit) AS profit, sum(margin) AS margin
  FROM facts GROUP BY ALL
),
wide AS (
  SELECT n, metric_date, sum(revenue) AS revenue, sum(profit) AS profit, sum(margin) AS margin
  FROM nights JOIN arrived ON a <= n GROUP BY ALL
),
series AS (
  SELECT n, 'revenue' AS kpi_type, metric_date, CAST(revenue AS DECIMAL(25,2)) AS value FROM wide
  UNION ALL SELECT n, 'profit', metric_date, CAST(profit AS DECIMAL(25,2)) FROM wide
  UNION ALL SELECT n, 'margin', metric_date, CAST(margin AS DECIMAL(25,2)) FROM wide
),
scored AS (
  SELECT *, avg(CAST(value AS DOUBLE)) OVER w AS m, stddev_samp(CAST(value AS DOUBLE)) OVER w AS sd, count(*) OVER w AS k
  FROM series WINDOW w AS (PARTITION BY n, kpi_type ORDER BY metric_date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW)
),
found AS (
  SELECT kpi_type, metric_date, min(n) AS f, max(n) AS l, count(*) AS c FROM scored
  WHERE k >= 7 AND sd <> 0 AND abs((CAST(value AS DOUBLE) - m) / sd) > 2.5 GROUP BY ALL
)
SELECT kpi_type, metric_date, f AS first_flagged, l AS last_flagged, c AS nights_flagged,
       CAST(f - metric_date AS INTEGER) AS days_to_detect, l = n AS still_flagged, value AS final_value
FROM found JOIN series USING (kpi_type, metric_date) WHERE n = (SELECT max(n) FROM nights)
"""
