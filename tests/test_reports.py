"""Reports without a fixed statement: estimates, views and constraint checks."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from kpiwatch.operators import quality, reports
from kpiwatch.plans import jobs, views
from kpiwatch.schemas import ANOMALY_LOG, DIM_REGIONS, DIM_STORES, ROOT_CAUSE_DRIVERS
from kpiwatch.sources.tables import Tables


def test_approx_activity_within_five_percent(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        t = Tables(spark, str(data_dir / folder))
        est = reports.approx_daily_activity(t.facts)
        exact = reports.daily_kpi_summary(t.facts).select("metric_date", "active_stores", "products_sold")
        joined = exact.join(est, "metric_date", "full")
        assert joined.where(F.col("active_stores").isNull() | F.col("active_stores_est").isNull()).count() == 0
        bad = joined.where(
            (F.abs(F.col("active_stores_est") - F.col("active_stores")) > F.col("active_stores") * 0.05)
            | (F.abs(F.col("products_sold_est") - F.col("products_sold")) > F.col("products_sold") * 0.05))
        assert bad.count() == 0


def test_reporting_views_are_queryable(spark, data_dir):
    root = str(data_dir / "sf0.001")
    out = {r.view_name: r.row_count for r in jobs.register_reporting_views(spark, root).collect()}
    assert set(out) == set(views.VIEW_NAMES)
    assert spark.sql("SELECT count(*) FROM vw_daily_kpi_summary").first()[0] == \
        jobs.daily_kpi_summary(spark, root).count() == out["vw_daily_kpi_summary"]
    assert spark.sql("SELECT count(*) FROM vw_anomaly_dashboard").first()[0] == \
        Tables(spark, root).anomaly_log.count()


def test_constraint_violations_on_made_up_rows(spark):
    # Made-up tables breaking one rule each.
    regions = spark.createDataFrame([(1, "North", "Norvania", None, None), (1, "Dup", "X", None, None),
                                     (2, "R" * 101, "Y", None, None)], DIM_REGIONS)
    stores = spark.createDataFrame([(10, "A", 1, "Mall", None, None), (11, None, 8, "Kiosk", None, None)], DIM_STORES)
    d = dt.date(2024, 1, 2)
    log = spark.createDataFrame([
        (5, None, d, "revenue", Decimal("3.1"), Decimal("1"), Decimal("2"), Decimal("1"), "high", "open", None, None,
         None, None),
    ], ANOMALY_LOG)
    drivers = spark.createDataFrame([(70, 6, "store", 10, "A", Decimal("5"), Decimal("1"), None)], ROOT_CAUSE_DRIVERS)
    got = {(r.table_name, r.row_key, r.rule, r.column_name) for r in quality.constraint_violations(
        {"dim_regions": regions, "dim_stores": stores, "anomaly_log": log, "root_cause_drivers": drivers}).collect()}
    assert got == {
        ("dim_regions", 1, "duplicate_key", "region_id"),
        ("dim_regions", 2, "too_long", "region_name"),
        ("dim_stores", 11, "null_required", "store_name"),
        ("dim_stores", 11, "missing_reference", "region_id"),
        ("anomaly_log", 5, "bad_value", "status"),
        ("root_cause_drivers", 70, "missing_reference", "anomaly_id"),
    }


def test_latest_facts_ignore_copies(spark, data_dir):
    t = Tables(spark, str(data_dir / "odd"))
    got = reports.latest_facts(t.facts, 25).collect()
    ids = [r.metric_id for r in got]
    assert len(ids) == len(set(ids)) == 25
    keys = [(r.metric_date, r.metric_id) for r in got]
    assert keys == sorted(keys, reverse=True)


def test_orphans_include_null_references(spark):
    regions = spark.createDataFrame([(1, "North", "Norvania", None, None)], DIM_REGIONS)
    stores = spark.createDataFrame([(10, "A", 1, "Mall", None, None), (11, "B", None, "Mall", None, None),
                                    (12, "C", 8, "Mall", None, None)], DIM_STORES)
    out = quality.orphan_rows(regions, stores, spark.createDataFrame([], "product_id long"),
                              spark.createDataFrame([], "metric_id long, store_id long, product_id long"),
                              spark.createDataFrame([], "change_id long, product_id long"))
    assert sorted((r.child_id, r.ref_value) for r in out.collect()) == [(11, None), (12, 8)]


def test_recent_anomalies_through_the_view(spark, data_dir):
    from kpiwatch.plans import dashboard

    root = str(data_dir / "sf0.01")
    t = Tables(spark, root)
    views.register_reporting_views(t.facts, t.stores, t.products, t.regions, t.anomaly_log, t.drivers).collect()
    via_view = [tuple(r) for r in views.recent_anomalies_sql(spark, "2024-12-31", 60).collect()]
    direct = [tuple(r) for r in dashboard.recent_anomalies(t.anomaly_log, t.drivers, "2024-12-31", 60).collect()]
    assert via_view == direct and via_view


def test_command_line(capsys, data_dir, spark):
    from kpiwatch.__main__ import main

    assert main(["list"]) == 0
    assert "detect_anomalies" in capsys.readouterr().out.split()
    assert main(["region_list", str(data_dir / "sf0.001"), "--show", "3"]) == 0
    assert "region_name" in capsys.readouterr().out
