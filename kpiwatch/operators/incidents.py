"""Incidents: the logged anomalies of one fault, over several days and KPIs.

Two anomalies belong together if they are at most a day apart and have the
same KPI or share a driver, and so does everything connected through such
pairs.  Of each date and KPI one row counts, so an incident can't outgrow the
calendar, however often reruns logged it.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEVERITIES = ("critical", "high", "medium", "low")


def _first_logged(log: DataFrame) -> DataFrame:
    """The row that stands for all copies of a date and KPI."""
    return log.groupBy("metric_date", "kpi_type").agg(
        F.min(F.struct("detection_date", "anomaly_id", "severity")).alias("first")
    ).select("metric_date", "kpi_type", "first.anomaly_id", "first.severity")


def _connect(island: pd.DataFrame) -> pd.DataFrame:
    """Give connected anomalies the smallest of their ids; those with a tie in common are connected."""
    parent = {i: i for i in island["anomaly_id"]}

    def top(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    holders = defaultdict(list)
    for anomaly, ties in zip(island["anomaly_id"], island["ties"]):
        for tie in ties:
            holders[tie].append(anomaly)
    for first, *others in holders.values():
        for other in others:
            a, b = top(first), top(other)
            parent[max(a, b)] = min(a, b)
    return pd.DataFrame({"anomaly_id": island["anomaly_id"], "incident_id": [top(i) for i in island["anomaly_id"]]})


def group_incidents(log: DataFrame, drivers: DataFrame) -> DataFrame:
    """One row per log row: its incident, with the incident's dates and worst severity.

    A copy belongs to the incident of the row that was logged first for its date and KPI.
    """
    first = _first_logged(log)
    # Whatever an anomaly has in common with others is a tie, named by a date: its
    # own and the next one, so that neighbours of the next day have it too.
    shared = drivers.select("anomaly_id", F.concat_ws(" ", "driver_type", "driver_entity_id").alias("shared")).distinct()
    shared = first.select("anomaly_id", F.concat(F.lit("kpi "), "kpi_type").alias("shared")).union(
        shared.join(first, "anomaly_id", "left_semi"))
    ties = shared.groupBy("anomaly_id").agg(F.collect_list("shared").alias("shared"))
    # Days without anomalies part the calendar into islands that nothing connects.
    days = first.select("metric_date").distinct()
    before = F.lag("metric_date").over(Window.orderBy("metric_date"))
    starts = days.withColumn("opens", F.coalesce(F.datediff("metric_date", before) > 1, F.lit(True)).cast("int"))
    islands = starts.select("metric_date", F.sum("opens").over(Window.orderBy("metric_date")).alias("island"))
    on_day = F.flatten(F.transform(F.array("metric_date", F.date_add("metric_date", 1)), lambda day: F.transform(
        "shared", lambda tie: F.concat_ws(" ", day, tie))))
    grouped = (first.join(F.broadcast(islands), "metric_date").join(ties, "anomaly_id")
               .select("island", "anomaly_id", on_day.alias("ties"))
               .groupBy("island").applyInPandas(_connect, "anomaly_id bigint, incident_id bigint"))
    member = first.join(grouped, "anomaly_id").withColumn(
        "rank", F.array_position(F.array(*map(F.lit, SEVERITIES)), F.col("severity")))
    incident = Window.partitionBy("incident_id")
    member = member.select(
        "metric_date", "kpi_type", "incident_id", F.min("metric_date").over(incident).alias("first_date"),
        F.max("metric_date").over(incident).alias("last_date"),
        F.min_by("severity", "rank").over(incident).alias("incident_severity"))
    return log.select("anomaly_id", "metric_date", "kpi_type").join(member, ["metric_date", "kpi_type"]).select(
        "anomaly_id", "incident_id", "first_date", "last_date", "incident_severity")


def incident_table(grouped: DataFrame, log: DataFrame) -> DataFrame:
    """One row per incident: its dates, KPIs, severity, and numbers of anomalies and of log rows."""
    return grouped.join(log.select("anomaly_id", "metric_date", "kpi_type"), "anomaly_id").groupBy(
        "incident_id", "first_date", "last_date", "incident_severity").agg(
        F.sort_array(F.collect_set("kpi_type")).alias("kpi_types"),
        F.count_distinct("metric_date", "kpi_type").alias("n_anomalies"), F.count("*").alias("n_log_rows"))


GROUP_INCIDENTS_SQL = """
WITH RECURSIVE first AS (
  SELECT * FROM anomaly_log
  QUALIFY row_number() OVER (PARTITION BY metric_date, kpi_type ORDER BY detection_date, anomaly_id) = 1
),
tie AS (
  SELECT anomaly_id, metric_date, 'kpi' AS kind, kpi_type AS name FROM first
  UNION ALL
  SELECT f.anomaly_id, metric_date, driver_type, CAST(driver_entity_id AS VARCHAR)
  FROM first f JOIN root_cause_drivers USING (anomaly_id)
),
link AS (
  SELECT DISTINCT a.anomaly_id AS a, b.anomaly_id AS b FROM tie a JOIN tie b USING (kind, name)
  WHERE abs(a.metric_date - b.metric_date) <= 1
),
reach AS (
  SELECT anomaly_id AS a, anomaly_id AS b FROM first
  UNION SELECT reach.a, link.b FROM reach JOIN link ON link.a = reach.b
),
incident AS (SELECT a, min(b) AS incident_id FROM reach GROUP BY a),
summary AS (
  SELECT incident_id, min(metric_date) AS first_date, max(metric_date) AS last_date,
         arg_min(severity, list_position(['critical', 'high', 'medium', 'low'], severity)) AS incident_severity
  FROM incident JOIN first ON a = anomaly_id GROUP BY incident_id
)
SELECT l.anomaly_id, incident_id, first_date, last_date, incident_severity
FROM anomaly_log l JOIN first f USING (metric_date, kpi_type) JOIN incident ON a = f.anomaly_id JOIN summary USING (incident_id)
"""
