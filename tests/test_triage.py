"""Batch triage equals applying requests one at a time; de-dup and purge laws."""

import datetime as dt

from pyspark.sql import functions as F

from kpiwatch.config import STATUSES
from kpiwatch.operators import triage
from kpiwatch.schemas import ANOMALY_LOG, ROOT_CAUSE_DRIVERS, STATUS_UPDATES


def _read(spark, root, name, schema):
    return spark.read.schema(schema).parquet(f"{root}/{name}.parquet")


def sequential(log_rows, update_rows):
    """Apply each distinct valid request in (requested_at, update_id) order."""
    state = {r["anomaly_id"]: dict(r) for r in log_rows}
    applied = {}
    seen = {}
    for u in update_rows:
        seen[u["update_id"]] = u
    for u in sorted(seen.values(), key=lambda u: (u["requested_at"], u["update_id"])):
        if u["status"] not in STATUSES or u["anomaly_id"] not in state:
            continue
        s = state[u["anomaly_id"]]
        s["status"] = u["status"]
        if u["assigned_to"] is not None:
            s["assigned_to"] = u["assigned_to"]
        if u["resolution_notes"] is not None:
            s["resolution_notes"] = u["resolution_notes"]
        if u["status"] == "resolved" and s["resolved_date"] is None:
            s["resolved_date"] = u["requested_at"]
        applied[u["anomaly_id"]] = applied.get(u["anomaly_id"], 0) + 1
    return {a: (state[a]["status"], state[a]["assigned_to"], state[a]["resolution_notes"],
                state[a]["resolved_date"], n) for a, n in applied.items()}


def test_batch_equals_one_at_a_time(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        root = str(data_dir / folder)
        log = _read(spark, root, "anomaly_log", ANOMALY_LOG)
        updates = _read(spark, root, "status_updates", STATUS_UPDATES)
        snapshot, changed = triage.apply_status_updates(log, updates)
        got = {r.anomaly_id: (r.status, r.assigned_to, r.resolution_notes, r.resolved_date, r.updates_applied)
               for r in changed.collect()}
        want = sequential([r.asDict() for r in log.collect()], [r.asDict() for r in updates.collect()])
        assert got == want
        assert snapshot.count() == log.count()
        rejected = triage.status_update_rejects(log, updates).count()
        assert rejected + sum(v[4] for v in got.values()) == updates.select("update_id").distinct().count()


def test_same_timestamp_requests_apply_by_update_id(spark):
    # Made-up log row and requests sharing one timestamp.
    t0 = dt.datetime(2024, 5, 1, 9, 0, 0)
    log = spark.createDataFrame(
        [(1, t0, dt.date(2024, 4, 30), "revenue", None, None, None, None, "high", "new", None, "ana", None, None)],
        ANOMALY_LOG)
    t1 = dt.datetime(2024, 5, 2, 10, 0, 0)
    ups = spark.createDataFrame([
        (12, 1, "resolved", None, "fixed", t1),
        (11, 1, "investigating", "bo", None, t1),
        (13, 1, "Resolved", "cy", None, t1),          # wrong case: rejected
        (14, 2, "resolved", None, None, t1),          # unknown anomaly: rejected
        (15, 1, None, "dee", None, t1),               # null status: rejected
        (16, 1, "new", None, None, dt.datetime(2024, 5, 3)),
    ], STATUS_UPDATES)
    snapshot, changed = triage.apply_status_updates(log, ups)
    row = changed.collect()[0]
    assert (row.status, row.assigned_to, row.resolution_notes, row.resolved_date, row.updates_applied) == \
        ("new", "bo", "fixed", t1, 3)
    reasons = {r.update_id: r.reason for r in triage.status_update_rejects(log, ups).collect()}
    assert reasons == {13: "invalid_status", 14: "unknown_anomaly", 15: "null_status"}


def test_dedupe_keeps_first_row_and_is_idempotent(spark, data_dir):
    root = str(data_dir / "sf0.01")
    log = _read(spark, root, "anomaly_log", ANOMALY_LOG)
    drivers = _read(spark, root, "root_cause_drivers", ROOT_CAUSE_DRIVERS)
    kept, kept_drivers = triage.dedupe_anomaly_log(log, drivers)
    assert kept.groupBy("metric_date", "kpi_type").count().where("count > 1").count() == 0
    assert kept.select("metric_date", "kpi_type").distinct().count() == \
        log.select("metric_date", "kpi_type").distinct().count()
    again, again_drivers = triage.dedupe_anomaly_log(kept, kept_drivers)
    assert sorted(again.collect()) == sorted(kept.collect())
    assert again_drivers.count() == kept_drivers.count()
    assert kept_drivers.join(kept, "anomaly_id", "left_anti").count() == 0


def test_purge_leaves_no_orphan_drivers(spark, data_dir):
    root = str(data_dir / "sf0.01")
    log = _read(spark, root, "anomaly_log", ANOMALY_LOG)
    drivers = _read(spark, root, "root_cause_drivers", ROOT_CAUSE_DRIVERS)
    ids = drivers.select("anomaly_id").distinct().limit(3).union(spark.createDataFrame([(123,)], "anomaly_id long"))
    kept_log, kept_drivers = triage.purge_anomalies(log, drivers, ids)
    gone = {r.anomaly_id for r in ids.collect()}
    assert kept_log.where(F.col("anomaly_id").isin(list(gone))).count() == 0
    assert kept_drivers.join(kept_log, "anomaly_id", "left_anti").count() == \
        drivers.join(log, "anomaly_id", "left_anti").count()
    assert log.count() - kept_log.count() == log.where(F.col("anomaly_id").isin(list(gone))).count()
    empty_log, empty_drivers = triage.purge_anomalies(log, drivers, spark.createDataFrame([], "anomaly_id long"))
    assert empty_log.count() == log.count() and empty_drivers.count() == drivers.count()
