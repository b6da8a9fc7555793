"""Anomaly-log maintenance: batch triage, rerun de-duplication and purges.

A batch of status requests is folded to one row per anomaly with
order-aware aggregates (the latest status, the latest non-null assignee and
note, the first resolution time), which is the same as applying the requests
one at a time.  The fold is an aggregation, so a heavily triaged anomaly is
combined map-side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiwatch.config import STATUSES

LOG_COLUMNS = (
    "anomaly_id", "detection_date", "metric_date", "kpi_type", "anomaly_score", "expected_value",
    "actual_value", "deviation_percent", "severity", "status", "narrative", "assigned_to",
    "resolved_date", "resolution_notes",
)


def classify_status_updates(log: DataFrame, updates: DataFrame) -> DataFrame:
    """Each distinct request with ``reason`` (null when valid).

    Reasons, first that holds: null_status, invalid_status (not exactly one
    of the four states), unknown_anomaly.
    """
    once = updates.dropDuplicates(["update_id"])
    known = log.select("anomaly_id", F.lit(True).alias("_known")).dropDuplicates(["anomaly_id"])
    joined = once.join(known, "anomaly_id", "left")
    reason = (
        F.when(F.col("status").isNull(), "null_status")
        .when(~F.col("status").isin(list(STATUSES)), "invalid_status")
        .when(F.col("_known").isNull(), "unknown_anomaly")
    )
    return joined.withColumn("reason", reason).drop("_known")


def status_update_rejects(log: DataFrame, updates: DataFrame) -> DataFrame:
    c = classify_status_updates(log, updates)
    return c.where(F.col("reason").isNotNull()).select("update_id", "anomaly_id", "status", "reason")


def fold_status_updates(valid: DataFrame) -> DataFrame:
    """One row per anomaly: the net effect of its valid requests, in order."""
    order = [F.col("requested_at"), F.col("update_id")]

    def last_non_null(col: str):
        return F.max(F.when(F.col(col).isNotNull(), F.struct(*order, F.col(col).alias("v")))).getField("v")

    return valid.groupBy("anomaly_id").agg(
        F.max(F.struct(*order, F.col("status").alias("v"))).getField("v").alias("new_status"),
        last_non_null("assigned_to").alias("new_assigned_to"),
        last_non_null("resolution_notes").alias("new_notes"),
        F.min(F.when(F.col("status") == "resolved", F.col("requested_at"))).alias("first_resolved_at"),
        F.count(F.lit(1)).alias("updates_applied"),
    )


def apply_status_updates(log: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Returns (new log snapshot, changed anomalies with updates_applied)."""
    c = classify_status_updates(log, updates)
    folded = fold_status_updates(c.where(F.col("reason").isNull()))
    joined = log.join(folded, "anomaly_id", "left")
    touched = F.col("updates_applied").isNotNull()
    new_cols = {
        "status": F.when(touched, F.col("new_status")).otherwise(F.col("status")),
        "assigned_to": F.coalesce(F.col("new_assigned_to"), F.col("assigned_to")),
        "resolution_notes": F.coalesce(F.col("new_notes"), F.col("resolution_notes")),
        "resolved_date": F.coalesce(F.col("resolved_date"), F.col("first_resolved_at")),
    }
    updated = joined.withColumns(new_cols)
    snapshot = updated.select(*LOG_COLUMNS)
    changed = updated.where(touched).select(
        "anomaly_id", "status", "assigned_to", "resolution_notes", "resolved_date", "updates_applied"
    )
    return snapshot, changed


def dedupe_anomaly_log(log: DataFrame, drivers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keep the first logged row per (metric_date, kpi_type) and only its drivers.

    The first row is the earliest detection_date, then the smaller
    anomaly_id; a ``min`` over that pair combines map-side.
    """
    first = log.groupBy("metric_date", "kpi_type").agg(
        F.min(F.struct("detection_date", "anomaly_id")).getField("anomaly_id").alias("anomaly_id")
    ).select("anomaly_id")
    kept = log.join(first, "anomaly_id", "left_semi").select(*LOG_COLUMNS)
    kept_drivers = drivers.join(first, "anomaly_id", "left_semi")
    return kept, kept_drivers


def recheck_anomaly_log(log: DataFrame, current: DataFrame, series: DataFrame) -> DataFrame:
    """Compare the log with today's detection: confirmed, withdrawn or missed per date and KPI.

    ``current`` is the detector's result and ``series`` the daily KPI totals,
    both over the facts as they are now.  Of rerun copies the first logged row
    counts.
    """
    first = F.min_by(F.struct("anomaly_id", "status", "actual_value", "severity"), F.struct("detection_date", "anomaly_id"))
    logged = log.groupBy("metric_date", "kpi_type").agg(first.alias("logged"))
    now = current.select("metric_date", "kpi_type", F.col("severity").alias("current_severity"))
    both = logged.join(now, ["metric_date", "kpi_type"], "full")
    values = series.select("metric_date", "kpi_type", F.col("value").cast("decimal(25,2)").alias("current_value"))
    outcome = (F.when(F.col("logged").isNull(), "missed").when(F.col("current_severity").isNull(), "withdrawn")
               .otherwise("confirmed"))
    return both.join(values, ["metric_date", "kpi_type"], "left").select(
        "metric_date", "kpi_type", outcome.alias("outcome"), "logged.anomaly_id", "logged.status",
        F.col("logged.actual_value").alias("logged_value"), "current_value",
        F.col("logged.severity").alias("logged_severity"), "current_severity")


def purge_anomalies(log: DataFrame, drivers: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove the anomalies in ``ids`` (a DataFrame with anomaly_id) and all their drivers."""
    ids = ids.select("anomaly_id").where(F.col("anomaly_id").isNotNull())
    return (
        log.join(ids, "anomaly_id", "left_anti"),
        drivers.join(ids, "anomaly_id", "left_anti"),
    )


# -- DuckDB statements of the results ----------------------------------------
_VALID_UPDATES_SQL = """
u AS (SELECT DISTINCT * FROM status_updates),
v AS (
  SELECT u.* FROM u
  WHERE u.status IN ('new', 'investigating', 'resolved', 'false_positive')
    AND EXISTS (SELECT 1 FROM anomaly_log l WHERE l.anomaly_id = u.anomaly_id)
)"""

STATUS_UPDATE_REJECTS_SQL = """
WITH u AS (SELECT DISTINCT * FROM status_updates)
SELECT update_id, anomaly_id, status,
  CASE WHEN status IS NULL THEN 'null_status'
       WHEN status NOT IN ('new', 'investigating', 'resolved', 'false_positive') THEN 'invalid_status'
       ELSE 'unknown_anomaly' END AS reason
FROM u
WHERE status IS NULL OR status NOT IN ('new', 'investigating', 'resolved', 'false_positive')
   OR NOT EXISTS (SELECT 1 FROM anomaly_log l WHERE l.anomaly_id = u.anomaly_id)
"""

APPLY_STATUS_UPDATES_SQL = f"""
WITH {_VALID_UPDATES_SQL},
st AS (
  SELECT anomaly_id, status FROM v
  QUALIFY row_number() OVER (PARTITION BY anomaly_id ORDER BY requested_at DESC, update_id DESC) = 1
),
asg AS (
  SELECT anomaly_id, assigned_to FROM v WHERE assigned_to IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY anomaly_id ORDER BY requested_at DESC, update_id DESC) = 1
),
nts AS (
  SELECT anomaly_id, resolution_notes FROM v WHERE resolution_notes IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY anomaly_id ORDER BY requested_at DESC, update_id DESC) = 1
),
agg AS (
  SELECT anomaly_id, min(requested_at) FILTER (WHERE status = 'resolved') AS first_resolved, count(*) AS n
  FROM v GROUP BY anomaly_id
)
SELECT l.anomaly_id, st.status, coalesce(asg.assigned_to, l.assigned_to) AS assigned_to,
       coalesce(nts.resolution_notes, l.resolution_notes) AS resolution_notes,
       coalesce(l.resolved_date, agg.first_resolved) AS resolved_date, agg.n AS updates_applied
FROM agg JOIN anomaly_log l USING (anomaly_id) JOIN st USING (anomaly_id)
LEFT JOIN asg USING (anomaly_id) LEFT JOIN nts USING (anomaly_id)
"""

DEDUPE_ANOMALY_LOG_SQL = """
SELECT * FROM anomaly_log
QUALIFY row_number() OVER (PARTITION BY metric_date, kpi_type ORDER BY detection_date, anomaly_id) = 1
"""

PURGE_FALSE_POSITIVES_SQL = """
WITH ids AS (SELECT anomaly_id FROM anomaly_log WHERE status = 'false_positive'),
c AS (
  SELECT 'anomaly_log' AS table_name, count(*) AS rows_before,
         count(*) FILTER (WHERE anomaly_id IN (SELECT anomaly_id FROM ids)) AS rows_deleted
  FROM anomaly_log
  UNION ALL
  SELECT 'root_cause_drivers', count(*), count(*) FILTER (WHERE anomaly_id IN (SELECT anomaly_id FROM ids))
  FROM root_cause_drivers
)
SELECT table_name, rows_before, rows_deleted, rows_before - rows_deleted AS rows_after FROM c
"""
