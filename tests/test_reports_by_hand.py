"""Reports, price analyses and quality checks worked out by hand on one small made-up warehouse."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from kpiwatch.operators import pricing, quality, reports
from kpiwatch.plans import dashboard, monitoring
from kpiwatch.plans.views import reporting_views
from kpiwatch.schemas import ANOMALY_LOG, ROOT_CAUSE_DRIVERS
from kpiwatch.sources.tables import conform
from kpiwatch.sources.warehouse import Warehouse
from tests.test_by_hand import DAY, DRIVER, FACT, LOG, _log_row

EARLY, LATER = DAY - dt.timedelta(days=1), DAY + dt.timedelta(days=3)


def _fact(metric_id, day, store, product, region, revenue, profit, margin, units):
    return (metric_id, day, store, product, region, revenue and D(revenue), D(profit), D(margin), units, None)


def _set(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def _list(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def facts(spark):
    """Metric 3 came twice; metric 5 names a store and a product that are not defined."""
    again = _fact(3, DAY, 11, 100, 1, "30", "6", "19", 3)
    return spark.createDataFrame([
        _fact(1, EARLY, 10, 100, 1, "10", "4", "40", 1), _fact(2, DAY, 10, 100, 1, "20", "5", "25", 2), again, again,
        _fact(4, DAY, 10, 101, 2, None, "0", "0", 0), _fact(5, DAY, 99, 999, None, "-5", "-1", "10", -1)], FACT)


@pytest.fixture(scope="module")
def regions(spark):
    return spark.createDataFrame([(1, "North", "DE"), (2, "South", "DE")],
                                 "region_id bigint, region_name string, country string")


@pytest.fixture(scope="module")
def stores(spark):
    return spark.createDataFrame([(10, "Web", 1, "Online"), (11, "Arcade", 2, "Mall"), (12, "Stand", 8, "Kiosk")],
                                 "store_id bigint, store_name string, region_id bigint, store_type string")


@pytest.fixture(scope="module")
def products(spark):
    return spark.createDataFrame(
        [(100, "Lamp", "Home", "Light"), (101, "Mug", "Kitchen", None), (102, "Bowl", "Kitchen", None)],
        "product_id bigint, product_name string, category string, subcategory string")


@pytest.fixture(scope="module")
def changes(spark):
    """Percentages: 10, -5, 50, none (old price 0), -25."""
    rows = [(1, 100, DAY, "100", "110", "promo"), (2, 100, LATER, "100", "95", "promo"), (3, 101, DAY, "50", "75", None),
            (4, 999, DAY, "0", "5", "promo"), (5, 101, None, "8", "6", "cost")]
    return spark.createDataFrame([(*r[:3], D(r[3]), D(r[4]), r[5]) for r in rows],
                                 "change_id bigint, product_id bigint, change_date date, old_price decimal(10,2),"
                                 " new_price decimal(10,2), change_reason string")


@pytest.fixture(scope="module")
def log(spark):
    rows = [_log_row(1, DAY), _log_row(2, DAY, found=3, status="investigating"),
            _log_row(3, DAY, kpi="profit", status="resolved"), _log_row(7, EARLY, kpi="profit", status="false_positive")]
    return spark.createDataFrame(rows, LOG).withColumn("severity", F.expr("if(anomaly_id = 2, 'critical', 'low')"))


@pytest.fixture(scope="module")
def found_drivers(spark):
    rows = [(1, 7, "store", 10, "Web", "18.04", "1"), (2, 7, "store", 11, "Arcade", "-9.45", "2"),
            (3, 7, "region", 1, "North", "-70.00", "5"), (4, 2, "store", 10, "Web", "-2.04", "3")]
    return spark.createDataFrame([(*r[:5], D(r[5]), D(r[6]), None) for r in rows], DRIVER)


def test_store_and_product_performance(facts, stores, products, regions):
    # the region is the fact's, not the store's
    assert _set(reports.store_performance(facts, stores, regions)) == {
        (10, "Web", "Online", "North", EARLY, 10, 4, 40.0, 1), (10, "Web", "Online", "North", DAY, 20, 5, 25.0, 2),
        (11, "Arcade", "Mall", "North", DAY, 30, 6, 19.0, 3), (10, "Web", "Online", "South", DAY, None, 0, 0.0, 0)}
    assert _set(reports.product_performance(facts, products)) == {
        (100, "Lamp", "Home", "Light", EARLY, 10, 4, 40.0, 1), (100, "Lamp", "Home", "Light", DAY, 50, 11, 22.0, 5),
        (101, "Mug", "Kitchen", None, DAY, None, 0, 0.0, 0)}


def test_category_and_region_totals(facts, stores, products, regions):
    assert _list(reports.category_performance(facts, products)) == [("Home", 1, 60, 28.0), ("Kitchen", 1, None, 0.0)]
    assert _list(reports.regional_performance(facts, stores, regions)) == [("North", 2, 60, 28.0), ("South", 1, None, 0.0)]


def test_distributions_and_previews(stores, products, regions):
    assert _list(reports.store_distribution(stores, regions)) == [("North", "Online", 1), ("South", "Mall", 1)]
    assert _list(reports.product_distribution(products)) == [("Home", 1), ("Kitchen", 2)]
    assert _list(reports.store_preview(stores, regions)) == [(10, "Web", "Online", "North"), (11, "Arcade", "Mall", "South")]
    assert _list(reports.product_preview(products, 2)) == [(100, "Lamp", "Home", "Light"), (101, "Mug", "Kitchen", None)]
    assert _list(reports.region_list(regions)) == [(1, "North", "DE"), (2, "South", "DE")]


def test_rankings(facts, stores, products, regions):
    # Arcade and Web are level in the North, so the name decides
    assert _list(reports.top_stores(facts, stores, regions, 2)) == [("Arcade", "North", 30, 6, 19.0), ("Web", "North", 30, 9, 32.5)]
    assert _list(reports.top_products(facts, products)) == [("Lamp", "Home", 60, 15, 31.0), ("Mug", "Kitchen", None, 0, 0.0)]


def test_recent_days_are_formatted(facts):
    assert _list(reports.recent_days_report(facts, DAY, 1)) == [
        (DAY, "$45", "$10", "13.50%", "4", 4), (EARLY, "$10", "$4", "40.00%", "1", 1)]


def test_price_analyses(changes, products):
    assert _list(pricing.pricing_by_reason(changes)) == [
        ("promo", 3, 2.5, -5, 10), ("cost", 1, -25.0, -25, -25), (None, 1, 50.0, 50, 50)]
    latest = pricing.latest_price_changes(changes, products, 3).select("change_id", "product_name", "price_change_percent")
    assert _list(latest) == [(2, "Lamp", -5), (3, "Mug", 50), (1, "Lamp", 10)]
    assert _list(pricing.most_repriced_products(changes, products)) == [("Lamp", "Home", 2, 2.5), ("Mug", "Kitchen", 2, 12.5)]


def test_price_change_impact(changes, facts):
    found = pricing.price_change_impact(changes, facts).drop("product_id", "change_date", "price_change_percent")
    assert _set(found) == {(1, 10, 50, 1, 5, 400), (2, 60, 0, 6, 0, -100), (3, 0, 0, 0, 0, None), (4, 0, -5, 0, -1, None)}


def test_quality_reports(facts, stores, products, regions, changes, spark):
    assert _set(quality.fact_quality_report(facts)) == {("null_revenue", 1), ("negative_revenue", 1), ("zero_units", 1)}
    assert _set(quality.pricing_quality_report(changes, products)) == {
        ("null_values", 1), ("negative_prices", 0), ("zero_prices", 1), ("invalid_product", 1)}
    more = facts.union(spark.createDataFrame([_fact(6, DAY, 99, 101, 1, "-1", "0", "0", 1),
                                              _fact(7, DAY, None, 100, 1, None, "0", "0", 1)], FACT))
    issues = quality.integrity_report(regions, stores, products, more).select("check_name", "issues")
    assert _set(issues) == {("stores_without_region", 1), ("facts_without_store", 3), ("facts_without_product", 1),
                            ("negative_revenue", 2), ("null_revenue", 2)}
    assert _set(quality.integrity_report(regions, stores, products, facts.limit(0)).select("issues").distinct()) == {(0,), (1,)}
    assert _list(quality.date_coverage({"changes": (changes, "change_date")})) == [("changes", DAY, LATER, 4, 2)]


def test_views_have_as_many_rows_with_copies(facts, stores, products, regions, log, found_drivers):
    for unique in (False, True):
        views = reporting_views(facts, stores, products, regions, log, found_drivers, assume_unique=unique)
        counts = {r.view_name: r.row_count for r in quality.view_health_report(views).collect()}
        assert counts["vw_daily_kpi_summary"] == 2
        assert counts["vw_store_performance"] == 4
        assert counts["vw_product_performance"] == 3


def test_dashboard(facts, log, found_drivers):
    shown = dashboard.anomaly_dashboard(log, found_drivers).select(
        "anomaly_id", "root_causes", "primary_driver", "primary_contribution")
    assert _set(shown) == {
        (7, "region: North (-70.00%); store: Web (18.00%); store: Arcade (-9.50%)", "North", -70),
        (2, "store: Web (-2.00%)", "Web", D("-2.04")), (1, None, None, None), (3, None, None, None)}
    assert _set(dashboard.anomalies_by_severity(log)) == {
        ("revenue", "low", 1), ("revenue", "critical", 1), ("profit", "low", 2), (None, "low", 3), (None, "critical", 1)}
    assert _set(dashboard.anomalies_by_kpi(log)) == {("revenue", 2), ("profit", 2), (None, 4)}
    trend = dashboard.kpi_trend_with_anomalies(facts, log).where("kpi_type <> 'margin'")
    assert _set(trend) == {
        ("revenue", EARLY, 10, False, 0, None), ("revenue", DAY, 45, True, 2, "critical"),
        ("profit", EARLY, 4, True, 1, "low"), ("profit", DAY, 10, True, 1, "low")}
    assert _list(dashboard.triage_workload(log, "2025-01-11")) == [(None, 2, 1, 1, 1, DAY, 9.0)]


def test_logged_rows_are_rounded(spark):
    flagged = spark.createDataFrame([("revenue", DAY, D("130"), 3, D("300"), 3.14159)],
                                    "kpi_type string, metric_date date, value decimal(25,2), n_values bigint,"
                                    " window_sum decimal(25,2), z_score double")
    now = dt.datetime(2024, 3, 6)
    assert _list(monitoring.log_rows(flagged, now)) == [
        (now, DAY, "revenue", D("3.1416"), 100, 130, 30, "high", "new")]


def test_driver_ids_follow_anomaly_type_and_rank(spark, found_drivers):
    anomalies = spark.createDataFrame([(70_007, "revenue", DAY), (8, "revenue", DAY)],
                                      "anomaly_id bigint, kpi_type string, metric_date date")
    found = spark.createDataFrame(
        [("revenue", DAY, "region", 1, "North", D("2"), D("2"), D("3"), 1), ("revenue", DAY, "store", 11, "Arcade", D("1"), D("1"), D("3"), 2),
         ("revenue", DAY, "store", 10, "Web", D("-1"), D("-1"), D("3"), 1)],
        "kpi_type string, metric_date date, driver_type string, driver_entity_id bigint, driver_entity_name string,"
        " impact_value decimal(25,2), impact_x decimal(25,2), total_x decimal(25,2), driver_rank int")
    rows = _set(monitoring.driver_rows(found, anomalies, found_drivers))
    shares = [("store", 10, "Web", D("-33.33"), -1), ("store", 11, "Arcade", D("33.33"), 1), ("region", 1, "North", D("66.67"), 2)]
    assert rows == {(first + i, anomaly, *share) for first, anomaly in ((5, 8), (8, 70_007)) for i, share in enumerate(shares)}


def test_defaults_of_new_rows(spark):
    new = conform(spark.range(1).withColumnRenamed("id", "anomaly_id"), ANOMALY_LOG).first()
    assert new.status == "new" and new.detection_date is not None and new.narrative is None
    given = conform(spark.sql("select 1 driver_id, cast(null as timestamp_ntz) created_at"), ROOT_CAUSE_DRIVERS).first()
    assert given.created_at is None


def test_only_own_tables_are_discarded(spark, scratch):
    first, second = Warehouse(spark, scratch), Warehouse(spark, scratch)
    path = first.replace("working", spark.range(2))
    with pytest.raises(ValueError):
        second.discard(path)
    assert second.exists("working")
    first.discard(path)
    assert not second.exists("working")
