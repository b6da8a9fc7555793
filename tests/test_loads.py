"""Loads: reruns and resumes add nothing twice; every row is accepted or quarantined."""

from pyspark.sql import functions as F

from kpiwatch.plans import loads
from kpiwatch.sources.tables import Tables
from kpiwatch.sources.warehouse import Warehouse


def test_ingest_rerun_and_resume(spark, data_dir, scratch):
    t = Tables(spark, str(data_dir / "odd"))
    facts = t.facts
    wh = Warehouse(spark, f"{scratch}/wh")
    # A first, partial run (as if stopped after the 2023 part), then the full feed twice.
    loads.ingest_facts(wh, facts.where(F.year("metric_date") == 2023), t.regions, t.stores, t.products)
    first = loads.ingest_facts(wh, facts, t.regions, t.stores, t.products).count()
    second = loads.ingest_facts(wh, facts, t.regions, t.stores, t.products)
    assert second.count() == first
    assert second.select("metric_id").distinct().count() == first
    rejects = wh.read("fact_rejects")
    assert rejects.select("metric_id").distinct().count() == rejects.count()
    assert rejects.join(second, "metric_id", "left_semi").count() == 0
    assert first + rejects.count() == facts.select("metric_id").distinct().count()
    fresh = loads.classify_facts(facts, t.regions, t.stores, t.products)
    assert fresh.where(F.col("reason").isNull()).count() == first


def test_dimension_refresh_counts_add_up(spark, data_dir, scratch):
    t = Tables(spark, str(data_dir / "odd"))
    wh = Warehouse(spark, f"{scratch}/wh")
    report = {r.table_name: r for r in loads.refresh_dimensions(wh, t.regions, t.stores, t.products).collect()}
    for name, r in report.items():
        assert r.rows_read == r.rows_loaded + r.rows_rejected
        assert wh.read(name).count() == r.rows_loaded
    # A rerun writes the same tables.
    again = {r.table_name: r for r in loads.refresh_dimensions(wh, t.regions, t.stores, t.products).collect()}
    assert again == report
    loaded_regions = wh.read("dim_regions").select("region_id")
    assert wh.read("dim_stores").join(loaded_regions, "region_id", "left_anti").count() == 0


def test_dimension_rules_on_made_up_rows(spark):
    # Made-up extracts: one row per rule, plus clean rows.
    regions = spark.createDataFrame(
        [(1, "North", "Norvania", None, None), (2, "East", None, None, None), (3, "West", "Estmark", None, None)],
        "region_id long, region_name string, country string, created_at timestamp_ntz, updated_at timestamp_ntz")
    stores = spark.createDataFrame(
        [(10, "A", 1, "Mall", None, None), (11, "B", 2, "Mall", None, None), (12, "C", 9, "Kiosk", None, None),
         (13, "D" * 101, 1, "Mall", None, None), (14, "E", 1, "Mall", None, None),
         (14, "E", 1, "Mall", None, None), (None, "F", 1, "Mall", None, None), (15, "G", 3, None, None, None)],
        "store_id long, store_name string, region_id long, store_type string, created_at timestamp_ntz, "
        "updated_at timestamp_ntz")
    products = spark.createDataFrame(
        [(100, " Scarf\u00a0", "Apparel", "Knit", None, None), (101, "x" * 200, "Home", "Lamp", None, None)],
        "product_id long, product_name string, category string, subcategory string, created_at timestamp_ntz, "
        "updated_at timestamp_ntz")
    rejects = loads.dimension_rejects(regions, stores, products).collect()
    got = sorted(((r.table_name, r.row_key, r.reason) for r in rejects), key=lambda x: (x[0], x[1] or 0, x[2]))
    assert got == sorted([
        ("dim_regions", 2, "null_required"),
        ("dim_stores", 11, "unknown_region"), ("dim_stores", 12, "unknown_region"),
        ("dim_stores", 13, "too_long"), ("dim_stores", 14, "duplicate_key"), ("dim_stores", 14, "duplicate_key"),
        ("dim_stores", None, "null_key"), ("dim_stores", 15, "null_required"),
    ], key=lambda x: (x[0], x[1] or 0, x[2]))
    # Text is loaded as given: the leading blank and trailing no-break space stay.
    checked = loads.validate_dimensions(regions, stores, products)
    names = [r.product_name for r in checked["dim_products"][0].orderBy("product_id").collect()]
    assert names[0] == " Scarf\u00a0"
    assert checked["dim_stores"][0].count() == 1


def test_price_load_rejects_and_percent(spark, data_dir, scratch):
    t = Tables(spark, str(data_dir / "odd"))
    wh = Warehouse(spark, f"{scratch}/wh")
    loaded = loads.load_price_changes(wh, t.price_changes, t.products)
    rejected = wh.read("pricing_rejects")
    assert loaded.count() + rejected.count() == t.price_changes.count()
    assert loaded.where((F.col("old_price") <= 0) & F.col("price_change_percent").isNotNull()).count() == 0
