"""Alerts on anomalous days, opened and withdrawn while facts stream in.

Each micro-batch refreshes the daily series of the days it touches and scores
the series again: one row per KPI and day, however many facts there are.
``alert_history`` gets one row for each opening and each withdrawal.  What is
open follows from that history alone, so a batch that is replayed after a stop
adds only the events that are still missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.config import DetectionConfig
from kpiwatch.operators import detection
from kpiwatch.plans.series import refresh_kpi_series
from kpiwatch.sources.warehouse import Warehouse
from kpiwatch.streaming.ingest import _start

HISTORY = ("batch_id bigint, event string, kpi_type string, metric_date date, actual_value decimal(25,2),"
           " expected_value double, deviation_percent double, severity string")
ALERT_COLUMNS = ("kpi_type", "metric_date", "actual_value", "expected_value", "deviation_percent", "severity")


def open_in_history(history: DataFrame) -> DataFrame:
    """(kpi_type, metric_date) of the alerts that are open after the last event."""
    return (history.groupBy("kpi_type", "metric_date").agg(F.max_by("event", "batch_id").alias("event"))
            .where("event = 'opened'").drop("event"))


def alert_batch(warehouse: Warehouse, batch: DataFrame, batch_id: int,
                config: DetectionConfig = DetectionConfig()) -> None:
    """Take in one micro-batch; log the alerts that it opens and withdraws."""
    series = refresh_kpi_series(warehouse, batch, dimensions=()).unpivot(
        "metric_date", list(config.kpis), "kpi_type", "value")
    scored = detection.rolling_baseline(series, config)
    flagged = detection.describe_anomalies(detection.flag(scored, config.threshold)).select(*ALERT_COLUMNS)
    warehouse.replace("open_alerts", flagged)
    flagged = warehouse.read("open_alerts")

    key = ["kpi_type", "metric_date"]
    already = open_in_history(warehouse.read_or_empty("alert_history", HISTORY))
    opened = flagged.join(already, key, "left_anti").withColumn("event", F.lit("opened"))
    withdrawn = already.join(flagged, key, "left_anti").withColumn("event", F.lit("withdrawn"))
    events = opened.unionByName(withdrawn, allowMissingColumns=True).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    # A few rows at most; staged so that the history isn't read while it is written.
    staged = warehouse.replace("new_alert_events", events.coalesce(1))
    warehouse.append("alert_history", warehouse.read("new_alert_events"))
    warehouse.discard(staged)
    for table in ("open_alerts", "kpi_series"):
        warehouse.retire(table)


def stream_anomaly_alerts(spark: SparkSession, landing: str, warehouse: Warehouse, checkpoint: str,
                          max_files: int | None = 1000, available_now: bool = True, interval: str = "1 minute",
                          config: DetectionConfig = DetectionConfig()):
    """Start the alerting query; returns the StreamingQuery.  ``open_alerts`` holds the current alerts."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        alert_batch(warehouse, batch, batch_id, config)

    return _start(spark, landing, checkpoint, handle, max_files, available_now, interval)
