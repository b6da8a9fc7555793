"""Plan checks: the jobs stay in the JVM and never fall back to nested loops."""

import uuid

import pytest

from kpiwatch.plans import jobs

# Jobs whose plans are checked (the ones that do not write).
READ_ONLY_JOBS = [
    "daily_kpi_totals", "rolling_baseline", "detect_anomalies", "sensitivity_sweep", "find_root_causes",
    "find_root_causes_mean_baseline", "kpi_trend_with_anomalies", "headline_drivers", "root_cause_text",
    "primary_driver", "driver_breakdown", "anomaly_dashboard", "anomaly_drilldown", "recent_anomalies",
    "recent_anomaly_log", "slice_anomalies", "anomaly_trends", "anomalies_by_severity", "anomalies_by_kpi",
    "dimension_rejects", "fact_rejects", "status_update_rejects", "pricing_by_reason", "price_change_histogram",
    "latest_price_changes", "most_repriced_products", "daily_kpi_summary", "approx_daily_activity",
    "store_performance", "product_performance", "category_performance", "regional_performance",
    "store_distribution", "product_distribution", "latest_days", "recent_days_report", "top_stores",
    "top_products", "latest_facts", "store_preview", "product_preview", "region_list", "backfill_measures",
    "orphan_rows", "integrity_report", "fact_quality_report", "pricing_quality_report", "view_health_report",
    "constraint_violations", "date_coverage", "kpi_data",
]

# Single-row global aggregates may be combined with a nested-loop join.
ONE_ROW_CROSS_JOINS = {"kpi_cards", "readiness_report"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_and_no_nested_loops(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, str(data_dir / "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct"):
        assert bad not in plan, f"{name}: {bad}"
    if name not in ONE_ROW_CROSS_JOINS:
        assert "BroadcastNestedLoopJoin" not in plan, name


def _scan_lines(plan: str):
    return [line for line in plan.splitlines() if "FileScan" in line]


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.daily_kpi_totals(spark, str(data_dir / "sf0.001")))
    read_schema = _scan_lines(plan)[0].split("ReadSchema:")[1]
    assert "metric_date" in read_schema and "revenue" in read_schema
    for unused in ("store_id", "product_id", "units_sold", "created_at"):
        assert unused not in read_schema


def test_filters_reach_the_scan(spark, data_dir):
    plan = _plan(jobs.recent_days_report(spark, str(data_dir / "sf0.001")))
    assert "GreaterThanOrEqual(metric_date" in _scan_lines(plan)[0].split("PushedFilters:")[1]


def _window_partition_sizes(df):
    """Number of partition keys of every Window node of the physical plan."""
    sizes = []
    stack = [df._jdf.queryExecution().sparkPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Window":
            sizes.append(node.partitionSpec().size())
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))
    return sizes


@pytest.mark.parametrize("name", ["find_root_causes", "find_root_causes_mean_baseline", "detect_anomalies",
                                  "headline_drivers", "anomaly_drilldown"])
def test_windows_are_partitioned(spark, data_dir, name):
    sizes = _window_partition_sizes(getattr(jobs, name)(spark, str(data_dir / "sf0.001")))
    assert sizes and min(sizes) > 0


def test_window_check_sees_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(3).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert _window_partition_sizes(df) == [0]


def _job_count(spark, run) -> int:
    group = f"count-{uuid.uuid4().hex}"
    spark.sparkContext.setJobGroup(group, "job count")
    try:
        run()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_attribution_job_count_does_not_grow_with_anomalies(spark, data_dir):
    from kpiwatch.config import DetectionConfig
    from kpiwatch.operators import attribution, detection
    from kpiwatch.sources.tables import Tables

    def run_for(folder, sensitivity):
        t = Tables(spark, str(data_dir / folder))
        cfg = DetectionConfig(sensitivity=sensitivity)
        daily = detection.daily_kpi_totals(t.facts)
        flagged = detection.flag(detection.rolling_baseline(daily, cfg), cfg.threshold)
        n = flagged.count()
        jobs_run = _job_count(spark, lambda: attribution.find_root_causes(
            t.facts, daily, flagged, t.stores, t.products, t.regions, cfg).write.format("noop").mode(
            "overwrite").save())
        return n, jobs_run

    few, jobs_few = run_for("sf0.001", "low")
    many, jobs_many = run_for("sf0.001", "high")
    assert many > 5 * few
    # Adaptive execution may add or drop a stage; a loop per anomaly would
    # launch at least one job per anomaly.
    assert 0 < jobs_few and jobs_many <= jobs_few + 3 and jobs_many < many // 3


def test_landed_facts_are_not_held_in_hash_tables(spark, data_dir):
    """Copies are found by sorting; hash tables of whole facts took three times the memory of a task."""
    assert "HashAggregate" not in _plan(jobs.fact_rejects(spark, str(data_dir / "sf0.001")))
