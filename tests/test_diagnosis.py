"""Combined causes, incidents, level shifts and the detector's replay, on small rows made up for these tests."""

import datetime as dt
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from kpiwatch.operators import combinations, detection, incidents, level_shifts, replay
from kpiwatch.schemas import ANOMALY_LOG, DIM_PRODUCTS, DIM_STORES, FACT_KPI_METRICS, ROOT_CAUSE_DRIVERS
from kpiwatch.sources.tables import conform

START = dt.date(2024, 1, 1)


def _facts(spark, rows):
    """rows: (day, store, product, region, revenue, days until it arrives)"""
    rows = [(i, START + dt.timedelta(days=d), s, p, r, Decimal(v), Decimal(1), Decimal(1), 1,
             dt.datetime.combine(START + dt.timedelta(days=d + late), dt.time(6))) for i, (d, s, p, r, v, late) in enumerate(rows)]
    return spark.createDataFrame(rows, FACT_KPI_METRICS)


def test_one_category_in_one_region_is_named(spark):
    stores = conform(spark.createDataFrame([(1, " mall"), (2, "Mall "), (3, None)], "store_id bigint, store_type string"), DIM_STORES)
    products = conform(spark.createDataFrame([(1, "Toys"), (2, "toys "), (3, "Food")], "product_id bigint, category string"), DIM_PRODUCTS)
    sales = [(d, s, p, r, 100 + (900 if d == 30 and p < 3 and r == 2 else 0), 1)
             for d in range(31) for s in (1, 2, 3) for p in (1, 2, 3) for r in (1, 2)]
    sums = combinations.label_day_sums(_facts(spark, sales), stores, products)
    daily = detection.daily_kpi_totals(sums.withColumn("metric_id", F.lit(0)), assume_unique=True)
    day = daily.where(F.col("metric_date") == START + dt.timedelta(days=30)).where("kpi_type = 'revenue'")
    found = combinations.find_combined_causes(sums, daily, day).collect()
    # both spellings of the category count as one; the store type holds only two thirds of the move
    assert [(r.store_type, r.category, r.region_id, r.impact_value, r.contribution_percent) for r in found] == [
        (None, "toys", 2, 5400.0, 100.0)]


def _log(spark, rows):
    """rows: (anomaly_id, day, kpi, severity, hour of detection)"""
    return conform(spark.createDataFrame(
        [(i, START + dt.timedelta(days=d), k, s, dt.datetime(2024, 3, 1, h)) for i, d, k, s, h in rows],
        "anomaly_id bigint, metric_date date, kpi_type string, severity string, detection_date timestamp_ntz"), ANOMALY_LOG)


def test_incidents_chain_over_days_and_kpis(spark):
    rows = [(10, 0, "revenue", "low", 1), (11, 1, "revenue", "high", 1), (12, 2, "profit", "critical", 1),
            (13, 4, "profit", "low", 1), (14, 2, "margin", "medium", 1)]
    drivers = conform(spark.createDataFrame([(1, 11, "store", 7), (2, 12, "store", 7), (3, 14, "region", 7)],
                                            "driver_id bigint, anomaly_id bigint, driver_type string, driver_entity_id bigint"),
                      ROOT_CAUSE_DRIVERS)
    log = _log(spark, rows)
    found = {r.anomaly_id: tuple(r)[1:] for r in incidents.group_incidents(log, drivers).collect()}
    days = [START + dt.timedelta(days=d) for d in range(5)]
    one = (10, days[0], days[2], "critical")
    assert found == {10: one, 11: one, 12: one, 13: (13, days[4], days[4], "low"), 14: (14, days[2], days[2], "medium")}

    # a copy that a later run logs, with drivers of its own, changes no other row
    again = log.union(_log(spark, [(9, 4, "profit", "critical", 2)]))
    copied = drivers.union(conform(spark.createDataFrame([(4, 9, "region", 7)], "driver_id bigint, anomaly_id bigint, "
                                                         "driver_type string, driver_entity_id bigint").selectExpr(
        "driver_id", "anomaly_id", "driver_type", "driver_entity_id"), ROOT_CAUSE_DRIVERS))
    repeated = {r.anomaly_id: tuple(r)[1:] for r in incidents.group_incidents(again, copied).collect()}
    assert repeated == found | {9: found[13]}
    table = {r.incident_id: r for r in incidents.incident_table(incidents.group_incidents(again, copied), again).collect()}
    assert table[10].kpi_types == ["profit", "revenue"] and table[10].n_anomalies == 3
    assert (table[13].n_anomalies, table[13].n_log_rows) == (1, 2)


def test_shifts_but_not_spikes():
    rng = np.random.default_rng(0)
    for at in range(60, 240, 20):
        values = rng.normal(100, 15, 300)
        assert level_shifts.cuts(values, 28, 3.0) == []
        spiked = values.copy()
        spiked[at] *= 5
        assert level_shifts.cuts(spiked, 28, 3.0) == []
        values[at:] *= 2
        found = level_shifts.cuts(values, 28, 3.0)
        assert len(found) == 1 and abs(found[0] - at) <= 3
    assert level_shifts.cuts(np.ones(100), 28, 3.0) == [] and level_shifts.cuts(np.zeros(0), 28, 2.0) == []


def test_levels_are_medians_between_shifts(spark):
    days = [(k, START + dt.timedelta(days=d), (Decimal(10 + d % 3) if d < 50 else Decimal(40 + d % 3)) if d != 7 else None)
            for k in ("profit", "revenue") for d in range(100)]
    daily = spark.createDataFrame(days, "kpi_type string, metric_date date, value decimal(25,2)")
    rows = level_shifts.detect_level_shifts(daily).orderBy("kpi_type").collect()
    assert [tuple(r) for r in rows] == [(k, START + dt.timedelta(days=50), 11.0, 41.0) for k in ("profit", "revenue")]
    assert level_shifts.detect_level_shifts(daily.limit(0)).collect() == []


def test_replay_knows_only_what_had_arrived(spark):
    # the spike of day 20 arrives three days late, and a refund takes it back on day 30
    sales = [(d, 1, 1, 1, 100 + d % 2, 0) for d in range(35)] + [(20, 1, 1, 1, 5000, 3), (20, 1, 1, 1, -5000, 10)]
    facts = _facts(spark, sales)
    found = [r for r in replay.replay_detection(facts).collect() if r.kpi_type == "revenue"]
    spike, = [r for r in found if r.metric_date == START + dt.timedelta(days=20)]
    assert (spike.days_to_detect, spike.nights_flagged, spike.still_flagged, spike.final_value) == (3, 7, False, Decimal(100))
    current = {(r.kpi_type, r.metric_date) for r in detection.detect_anomalies(facts).collect()}
    assert {(r.kpi_type, r.metric_date) for r in replay.replay_detection(facts).where("still_flagged").collect()} == current
