"""Escalation of anomalies that nobody touched in time, while log rows and triage requests stream in.

Both tables are read by one stream and kept, once per id, in ``escalation_log``
and ``escalation_requests``.  An anomaly is judged again when it arrives, when a request for it
arrives, and when the clock (the latest time read so far) passes its deadline.
``escalation_history`` gets one row for each opening and each withdrawal.  What
is open follows from that history alone, so a batch that is replayed after a stop adds only the
events that are still missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.functions.exact import ntz_literal
from kpiwatch.operators.triage import classify_status_updates, fold_status_updates
from kpiwatch.schemas import ANOMALY_LOG, STATUS_UPDATES
from kpiwatch.sources.warehouse import Warehouse

HISTORY = "batch_id bigint, event string, anomaly_id bigint, deadline timestamp_ntz"
CLOCK = "batch_id bigint, clock timestamp_ntz"


def _add_once(warehouse: Warehouse, name: str, rows: DataFrame, schema, key: str) -> None:
    known = warehouse.read_or_empty(name, schema).select(key)
    warehouse.append(name, rows.dropDuplicates([key]).join(known, key, "left_anti").select(*schema.fieldNames()))


def _deadline(hours: int):
    return F.col("detection_date") + F.make_dt_interval(hours=F.lit(hours))


def at_deadline(log: DataFrame, requests: DataFrame, hours: int) -> DataFrame:
    """``log`` with each anomaly's ``deadline``, and its status and assignee as they were then.

    Counted are the valid requests up to the deadline, in order.
    """
    due = log.withColumn("deadline", _deadline(hours))
    valid = classify_status_updates(log, requests).where("reason is null").join(due.select("anomaly_id", "deadline"), "anomaly_id")
    folded = fold_status_updates(valid.where("requested_at <= deadline"))
    return due.join(folded, "anomaly_id", "left").withColumns({
        "status": F.coalesce("new_status", "status"), "assigned_to": F.coalesce("new_assigned_to", "assigned_to")})


def escalation_batch(warehouse: Warehouse, log: DataFrame, requests: DataFrame, batch_id: int, hours: int) -> None:
    """Take in new log rows and requests; log the escalations that they open and withdraw."""
    _add_once(warehouse, "escalation_log", log, ANOMALY_LOG, "anomaly_id")
    _add_once(warehouse, "escalation_requests", requests, STATUS_UPDATES, "update_id")
    before = (warehouse.read_or_empty("escalation_clock", CLOCK).where(F.col("batch_id") < batch_id)
              .agg(F.max("clock")).first()[0])
    times = log.select(F.col("detection_date").alias("t")).union(requests.select("requested_at"))
    clock = max(filter(None, (before, times.agg(F.max("t")).first()[0])))
    warehouse.append("escalation_clock", warehouse.spark.createDataFrame([(batch_id, clock)], CLOCK))

    known = warehouse.read("escalation_log", ANOMALY_LOG)
    passed = _deadline(hours) <= ntz_literal(clock)
    reached = known.where(passed if before is None else passed & (_deadline(hours) > ntz_literal(before)))
    touched = reached.select("anomaly_id").union(log.select("anomaly_id")).union(requests.select("anomaly_id")).distinct()
    judged = known.join(touched, "anomaly_id", "left_semi")
    asked = warehouse.read("escalation_requests", STATUS_UPDATES).join(touched, "anomaly_id", "left_semi")
    now_open = at_deadline(judged, asked, hours).where(passed & (F.col("status") == "new")).select("anomaly_id", "deadline")
    was_open = open_in_history(warehouse).join(touched, "anomaly_id", "left_semi")
    events = now_open.join(was_open, "anomaly_id", "left_anti").withColumn("event", F.lit("opened")).unionByName(
        was_open.join(now_open, "anomaly_id", "left_anti").withColumn("event", F.lit("withdrawn")))
    # Staged, so that the history isn't read while it is written.
    warehouse.replace("new_escalation_events", events.withColumn("batch_id", F.lit(batch_id).cast("bigint")).coalesce(1))
    warehouse.append("escalation_history", warehouse.read("new_escalation_events"))


def open_in_history(warehouse: Warehouse) -> DataFrame:
    """(anomaly_id, deadline) of the escalations that are open after the last event."""
    last = warehouse.read_or_empty("escalation_history", HISTORY).groupBy("anomaly_id").agg(
        F.max(F.struct("batch_id", "event", "deadline")).alias("last"))
    return last.where("last.event = 'opened'").select("anomaly_id", "last.deadline")


def open_escalations(warehouse: Warehouse, hours: int = 72) -> DataFrame:
    """The open escalations, with their anomalies as they were at the deadline."""
    ids = open_in_history(warehouse).select("anomaly_id")
    log = warehouse.read("escalation_log", ANOMALY_LOG).join(ids, "anomaly_id", "left_semi")
    requests = warehouse.read("escalation_requests", STATUS_UPDATES).join(ids, "anomaly_id", "left_semi")
    return at_deadline(log, requests, hours).select(
        "anomaly_id", "metric_date", "kpi_type", "severity", "assigned_to", "deadline")


def stream_escalations(spark: SparkSession, log_feed: str, request_feed: str, warehouse: Warehouse, checkpoint: str,
                       hours: int = 72, max_files: int | None = 1000, available_now: bool = True, interval: str = "1 minute"):
    """Start the escalation query over both landing folders; returns the StreamingQuery.

    An anomaly is escalated if its status is still ``new`` that many ``hours`` after its detection.
    """
    def feed(path: str, schema, name: str) -> DataFrame:
        reader = spark.readStream.schema(schema)
        reader = reader.option("maxFilesPerTrigger", max_files) if max_files else reader
        return reader.parquet(path).select(F.struct("*").alias(name))

    both = feed(log_feed, ANOMALY_LOG, "log").unionByName(
        feed(request_feed, STATUS_UPDATES, "request"), allowMissingColumns=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            escalation_batch(warehouse, batch.where("log is not null").select("log.*"),
                             batch.where("request is not null").select("request.*"), batch_id, hours)
        finally:
            batch.unpersist()

    writer = both.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


ESCALATE_UNTOUCHED_ANOMALIES_SQL = """
WITH u AS (SELECT DISTINCT * FROM status_updates),
clock AS (SELECT greatest((SELECT max(detection_date) FROM anomaly_log), (SELECT max(requested_at) FROM u)) AS t),
due AS (SELECT *, detection_date + INTERVAL 72 HOURS AS deadline FROM anomaly_log),
v AS (
  SELECT u.* FROM u JOIN due USING (anomaly_id)
  WHERE u.status IN ('new', 'investigating', 'resolved', 'false_positive') AND requested_at <= deadline
),
st AS (SELECT anomaly_id, arg_max(status, (requested_at, update_id)) AS status FROM v GROUP BY 1),
asg AS (SELECT anomaly_id, arg_max(assigned_to, (requested_at, update_id)) AS assigned_to FROM v WHERE assigned_to IS NOT NULL GROUP BY 1)
SELECT anomaly_id, metric_date, kpi_type, severity, coalesce(asg.assigned_to, due.assigned_to) AS assigned_to, deadline
FROM due LEFT JOIN st USING (anomaly_id) LEFT JOIN asg USING (anomaly_id)
WHERE deadline <= (SELECT t FROM clock) AND coalesce(st.status, due.status) = 'new'
"""
