"""Results worked out by hand on small made-up tables."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from kpiwatch.operators import detection, pricing, quality, reports, triage

DAY = dt.date(2024, 3, 5)
FACT = ("metric_id bigint, metric_date date, store_id bigint, product_id bigint, region_id bigint,"
        " revenue decimal(15,2), profit decimal(15,2), margin decimal(5,2), units_sold int, created_at timestamp_ntz")
LOG = ("anomaly_id bigint, detection_date timestamp_ntz, metric_date date, kpi_type string, anomaly_score decimal(10,4),"
       " expected_value decimal(15,2), actual_value decimal(15,2), deviation_percent decimal(10,2), severity string,"
       " status string, narrative string, assigned_to string, resolved_date timestamp_ntz, resolution_notes string")
DRIVER = ("driver_id bigint, anomaly_id bigint, driver_type string, driver_entity_id bigint, driver_entity_name string,"
          " contribution_percent decimal(10,2), impact_value decimal(15,2), created_at timestamp_ntz")


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_severity_floors_are_inclusive(spark):
    levels = [(0.0, "low"), (1.999, "low"), (2.0, "medium"), (2.999, "medium"), (3.0, "high"), (3.999, "high"),
              (4.0, "critical"), (90.0, "critical")]
    df = spark.createDataFrame(levels, "z double, expected string")
    assert df.where(detection.severity_of(F.col("z")) != F.col("expected")).collect() == []


def test_deviation_is_relative_to_the_mean(spark):
    flagged = spark.createDataFrame([(D("130.00"), 100.0), (D("70.00"), 100.0), (D("5.00"), 0.0), (D("-150.00"), -100.0)],
                                    "value decimal(25,2), rolling_mean double")
    flagged = flagged.selectExpr("'revenue' kpi_type", "current_date() metric_date", "*", "1D rolling_std", "-3D z_score")
    found = _rows(detection.describe_anomalies(flagged).select("deviation_percent", "anomaly_score", "severity"))
    assert found == [(30.0, 3.0, "high"), (-30.0, 3.0, "high"), (None, 3.0, "high"), (50.0, 3.0, "high")]


def test_price_band_edges(spark):
    # old price 100, so the new price less 100 is the percentage
    prices = [("79.99", 1), ("80.00", 2), ("89.99", 2), ("90.00", 3), ("99.99", 3), ("100.00", 4), ("100.01", 5),
              ("109.99", 5), ("110.00", 6), ("119.99", 6), ("120.00", 7), ("500.00", 7)]
    df = spark.createDataFrame([(D("100.00"), D(p)) for p, _ in prices] + [(D("0.00"), D("1.00")), (None, D("1.00"))],
                               "old_price decimal(10,2), new_price decimal(10,2)")
    expected = {b: sum(x == b for _, x in prices) for b in range(1, 8)}
    assert {r.band_order: r.change_count for r in pricing.price_change_histogram(df).collect()} == expected


@pytest.fixture(scope="module")
def facts(spark):
    """Two days; metric 3 was delivered twice."""
    early = DAY - dt.timedelta(days=1)
    rows = [(1, early, 10, 100, 1, D("10.00"), D("4.00"), D("40.00"), 1),
            (2, DAY, 10, 100, 1, D("20.00"), D("5.00"), D("25.00"), 2),
            (3, DAY, 11, 100, 1, D("30.00"), D("6.00"), D("20.00"), 3),
            (3, DAY, 11, 100, 1, D("30.00"), D("6.00"), D("20.00"), 3),
            (4, DAY, 10, 101, 2, None, D("0.00"), D("0.00"), 0)]
    return spark.createDataFrame([(*r, dt.datetime(2024, 3, 6)) for r in rows], FACT)


def test_daily_summary_and_latest_days(facts):
    summary = {r.metric_date: r for r in reports.daily_kpi_summary(facts).collect()}
    day = summary[DAY]
    assert (day.total_revenue, day.total_profit, day.active_stores, day.products_sold, day.transaction_count) == (
        D("50.00"), D("11.00"), 2, 2, 3)
    assert [r.metric_date for r in reports.latest_days(facts, 1).collect()] == [DAY]
    assert reports.latest_days(facts, 1).collect() == [day]
    assert [r.metric_id for r in reports.latest_facts(facts, 2).collect()] == [4, 3]
    assert [r.metric_id for r in reports.latest_facts(facts, 9).collect()] == [4, 3, 2, 1]


def test_fact_quality_counts(facts):
    counts = {v for r in quality.fact_quality_report(facts).collect() for v in r if isinstance(v, int)}
    assert counts <= {0, 1} and 1 in counts


@pytest.fixture(scope="module")
def found_drivers(spark):
    rows = [(1, 7, "store", 10, "Web Storefront", "18.04", "1.00"), (2, 7, "store", 11, "Westfold", "-9.45", "1.00"),
            (3, 7, "product", 100, "Lamp", "60.00", "1.00"), (4, 7, "region", 1, "North", "-70.00", "1.00"),
            (5, 8, "region", 2, "East", "0.00", "1.00")]
    return spark.createDataFrame([(*r[:5], D(r[5]), D(r[6]), None) for r in rows], DRIVER)


def _log_row(anomaly_id, day, deviation="41.25", kpi="revenue", narrative=None, found=1, status="new"):
    return (anomaly_id, dt.datetime(2025, 1, found), day, kpi, D("3.1"), D("100.00"), D("141.25"), D(deviation), "high",
            status, narrative, None, None, None)


def test_recheck_of_the_log(spark):
    later = DAY + dt.timedelta(days=1)
    log = spark.createDataFrame([_log_row(2, DAY, found=1, status=None), _log_row(1, DAY, found=2),
                                 _log_row(3, later)], LOG)
    current = spark.createDataFrame([(DAY, "revenue", "low"), (DAY, "profit", "high")],
                                    "metric_date date, kpi_type string, severity string")
    series = spark.createDataFrame([(DAY, "revenue", D("9.00")), (DAY, "profit", D("8.00"))],
                                   "metric_date date, kpi_type string, value decimal(25,2)")
    assert sorted(_rows(triage.recheck_anomaly_log(log, current, series))) == [
        (DAY, "profit", "missed", None, None, None, D("8.00"), None, "high"),
        (DAY, "revenue", "confirmed", 2, None, D("141.25"), D("9.00"), "high", "low"),
        (later, "revenue", "withdrawn", 3, "new", D("141.25"), None, "high", None)]
