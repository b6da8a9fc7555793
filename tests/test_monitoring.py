"""The monitoring run and the driver repair are idempotent."""

import datetime as dt

from pyspark.sql import functions as F

from kpiwatch.plans import monitoring
from kpiwatch.schemas import ANOMALY_LOG, ROOT_CAUSE_DRIVERS
from kpiwatch.sources.tables import Tables
from kpiwatch.sources.warehouse import Warehouse


def _seeded(spark, t, root):
    wh = Warehouse(spark, root)
    wh.replace("anomaly_log", t.anomaly_log)
    wh.replace("root_cause_drivers", t.drivers)
    return wh


def test_run_detection_rerun_appends_nothing(spark, data_dir, scratch):
    t = Tables(spark, str(data_dir / "sf0.01"))
    wh = _seeded(spark, t, f"{scratch}/wh")
    now = dt.datetime(2025, 1, 1)
    first = monitoring.run_detection(wh, t.facts, t.stores, t.products, t.regions, "2024-12-31", now)
    new_ids = {r.anomaly_id for r in first["anomalies"].collect()}
    assert new_ids and not (new_ids & {r.anomaly_id for r in t.anomaly_log.collect()})
    log_rows = wh.read("anomaly_log").count()
    driver_rows = wh.read("root_cause_drivers").count()
    assert log_rows == t.anomaly_log.count() + len(new_ids)
    assert first["drivers"].where(~F.col("anomaly_id").isin(list(new_ids))).count() == 0
    assert first["drivers"].select("driver_id").distinct().count() == first["drivers"].count()
    second = monitoring.run_detection(wh, t.facts, t.stores, t.products, t.regions, "2024-12-31", now)
    assert second["anomalies"].count() == 0
    assert wh.read("anomaly_log").count() == log_rows
    assert wh.read("root_cause_drivers").count() == driver_rows
    summary = {r.kpi_type: r.anomaly_count for r in first["summary"].collect()}
    assert summary[None] == len(new_ids)


def test_run_fails_without_facts_in_period(spark, data_dir, scratch):
    t = Tables(spark, str(data_dir / "sf0.001"))
    wh = _seeded(spark, t, f"{scratch}/wh")
    try:
        monitoring.run_detection(wh, t.facts, t.stores, t.products, t.regions, "2030-06-30")
    except ValueError:
        return
    raise AssertionError("a run over a period without facts must fail")


def test_repair_then_nothing_left(spark, data_dir, scratch):
    t = Tables(spark, str(data_dir / "sf0.01"))
    wh = _seeded(spark, t, f"{scratch}/wh")
    rows = monitoring.repair_missing_drivers(wh, t.facts, t.stores, t.products, t.regions)
    n = rows.count()
    assert n > 0
    existing = {r.driver_id for r in t.drivers.collect()}
    assert not ({r.driver_id for r in rows.collect()} & existing)
    assert rows.groupBy("anomaly_id", "driver_type").count().where("count > 5").count() == 0
    again = monitoring.repair_missing_drivers(wh, t.facts, t.stores, t.products, t.regions)
    assert again.count() == 0
    log = wh.read("anomaly_log", ANOMALY_LOG)
    drivers = wh.read("root_cause_drivers", ROOT_CAUSE_DRIVERS)
    assert drivers.count() == t.drivers.count() + n
    assert drivers.join(log, "anomaly_id", "left_anti").count() == 0


def test_run_on_ingested_table_equals_run_on_feed(spark, data_dir, scratch):
    from kpiwatch.plans import loads

    t = Tables(spark, str(data_dir / "sf0.01"))
    now = dt.datetime(2025, 1, 1)
    feed_wh = _seeded(spark, t, f"{scratch}/feed")
    on_feed = monitoring.run_detection(feed_wh, t.facts, t.stores, t.products, t.regions, "2024-12-31", now)
    # The same run over the ingested, month-partitioned, unique fact table.
    wh = _seeded(spark, t, f"{scratch}/wh")
    loads.ingest_facts(wh, t.facts, t.regions, t.stores, t.products)
    facts = wh.read("fact_kpi_metrics")
    plan = monitoring.score_period(facts, "2024-12-31", monitoring.DetectionConfig(), True)[0]
    assert "metric_month" in plan._jdf.queryExecution().executedPlan().toString().split("PartitionFilters:")[1][:200]
    accepted = facts.select(*loads.FACT_COLUMNS)
    feed_accepted = loads.classify_facts(t.facts, t.regions, t.stores, t.products).where("reason IS NULL")
    assert accepted.count() == feed_accepted.count()
    on_table = monitoring.run_detection(wh, facts, t.stores, t.products, t.regions, "2024-12-31", now,
                                        assume_unique=True)
    # Only accepted facts are in the table, so compare with a feed cut to them.
    cut_wh = _seeded(spark, t, f"{scratch}/cut")
    on_cut = monitoring.run_detection(cut_wh, feed_accepted.drop("reason"), t.stores, t.products, t.regions,
                                      "2024-12-31", now)
    assert _rows(on_table["anomalies"]) == _rows(on_cut["anomalies"])
    assert _rows(on_table["drivers"]) == _rows(on_cut["drivers"])
    assert on_feed["anomalies"].count() >= 0


def _rows(df):
    return sorted(tuple(r) for r in df.collect())
