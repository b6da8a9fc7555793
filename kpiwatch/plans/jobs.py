"""Runnable jobs over a folder of extracts.

Each function takes a session and the folder holding the extracts
(``<root>/<table>.parquet``) and returns the job's result as a DataFrame.
Jobs that write (loads, monitoring runs, triage, streams) keep their tables
in a new warehouse folder under the session's checkpoint root, seeded from
the extracts where the job changes an existing table, and return what they
read back from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.config import DetectionConfig
from kpiwatch.operators import (attribution, combinations, detection, drivers, duplicates, learned, level_shifts,
                                list_prices, pricing, quality, replay, reports, triage)
from kpiwatch.plans import (activity, dashboard, loads, maintenance, monitoring, nightly, repricing, series, sql_reports,
                            views)
from kpiwatch.schemas import ANOMALY_LOG
from kpiwatch.sources.tables import Tables, table_path
from kpiwatch.sources.warehouse import Warehouse, run_folder
from kpiwatch.streaming import alerts, escalations
from kpiwatch.streaming import ingest as streaming

# The last business date of the extracts; reports measured "up to today"
# default to it so that results do not depend on the wall clock.
DEFAULT_AS_OF = "2024-12-31"
DEFAULT_START = "2023-01-01"


def _now_after(as_of: str) -> dt.datetime:
    """The detection time of a run for ``as_of``: midnight after it."""
    return dt.datetime.combine(dt.date.fromisoformat(as_of) + dt.timedelta(days=1), dt.time())


def _warehouse(spark: SparkSession, purpose: str, seed: Tables | None = None, tables=()) -> Warehouse:
    """A new warehouse folder, with ``tables`` copied in from the extracts."""
    wh = Warehouse(spark, run_folder(spark, purpose))
    for name in tables:
        wh.replace(name, seed(name))
    return wh


# -- detection --------------------------------------------------------------
def daily_kpi_totals(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue, profit and margin totals as one long series per KPI: the detector's input."""
    return detection.daily_kpi_totals(Tables(spark, root).facts)


def rolling_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Every point of each KPI series with its rolling 28-point mean, deviation and z-score, for trend
    charts and threshold tuning.
    """
    return detection.rolling_baseline_report(Tables(spark, root).facts)


def detect_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Days whose KPI total leaves its rolling baseline by more than the medium threshold, over the whole
    history.
    """
    return detection.detect_anomalies(Tables(spark, root).facts)


def sensitivity_sweep(spark: SparkSession, root: str) -> DataFrame:
    """How many days each sensitivity level would flag, per KPI and severity, to choose a threshold."""
    return detection.sensitivity_sweep(Tables(spark, root).facts)


def _root_causes(spark: SparkSession, root: str, baseline: str) -> DataFrame:
    t = Tables(spark, root)
    config = DetectionConfig()
    # One pass over the facts: their sums per member and day, a table that
    # both the detection and the attribution read.
    wh = _warehouse(spark, "find_root_causes")
    sums = attribution.member_day_sums(t.facts, config.kpis, with_totals=True)
    wh.replace("member_days", sums, partition_by=["driver_type"])
    sums = wh.read("member_days", sums.schema)
    # One row per KPI and date, used for both the anomalies and the day totals.
    scored = detection.rolling_baseline(attribution.day_totals(sums, config.kpis), config).checkpoint()
    daily = scored.select("kpi_type", "metric_date", "value")
    anomalies = detection.flag(scored, config.threshold)
    changes = attribution.member_changes(sums, daily, anomalies, config, baseline)
    names = attribution.member_names(t.stores, t.products, t.regions)
    return attribution.strongest_members(changes, names, config, baseline).drop("impact_x", "total_x")


def find_root_causes(spark: SparkSession, root: str) -> DataFrame:
    """For every detected anomaly, the stores, products and regions that explain most of the day's move
    against the 28 days before.
    """
    return _root_causes(spark, root, "sum")


def find_root_causes_mean_baseline(spark: SparkSession, root: str) -> DataFrame:
    """The same attribution against each member's mean day over the baseline instead of the baseline's sum."""
    return _root_causes(spark, root, "mean")


def find_combined_causes(spark: SparkSession, root: str) -> DataFrame:
    """For every detected anomaly, the combinations of store type, category and region that explain the move."""
    t = Tables(spark, root)
    config = DetectionConfig()
    wh = _warehouse(spark, "find_combined_causes")
    # One pass over the facts serves the detection and the attribution.
    wh.replace("label_days", combinations.label_day_sums(t.facts, t.stores, t.products, config))
    sums = wh.read("label_days")
    scored = detection.rolling_baseline(detection.daily_kpi_totals(
        sums.withColumn("metric_id", F.lit(0)), config.kpis, assume_unique=True), config).checkpoint()
    return combinations.find_combined_causes(
        sums, scored.select("kpi_type", "metric_date", "value"), detection.flag(scored, config.threshold), config)


def detect_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Dates from which a daily KPI runs at a lastingly different level, apart from single spikes."""
    return level_shifts.detect_level_shifts(detection.daily_kpi_totals(Tables(spark, root).facts))


def replay_detection(spark: SparkSession, root: str) -> DataFrame:
    """When each anomaly would first have been flagged, had the detector run every night."""
    return replay.replay_detection(Tables(spark, root).facts)


def forecast_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily KPI forecasts four weeks ahead, with those of the past year beside what really happened."""
    wh = _warehouse(spark, "forecast_kpis")
    wh.replace("daily_series", detection.daily_kpi_totals(Tables(spark, root).facts))
    return learned.forecast_kpis(wh.read("daily_series"), DEFAULT_AS_OF)


def score_store_days(spark: SparkSession, root: str) -> DataFrame:
    """How unusual each store's day is, to find local faults that company totals hide."""
    wh = _warehouse(spark, "score_store_days")
    wh.replace("store_days", learned.store_days(Tables(spark, root).facts))
    return learned.score_store_days(wh.read("store_days"))


# -- anomaly log and drivers ------------------------------------------------
def kpi_trend_with_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """The daily KPI series with the logged anomalies (count and worst severity) marked on it."""
    t = Tables(spark, root)
    return dashboard.kpi_trend_with_anomalies(t.facts, t.anomaly_log)


def headline_drivers(spark: SparkSession, root: str) -> DataFrame:
    """The three drivers shown in a run summary per logged anomaly: stores first, then products, then
    regions.
    """
    return drivers.headline_drivers(Tables(spark, root).drivers)


def root_cause_text(spark: SparkSession, root: str) -> DataFrame:
    """Each logged anomaly's drivers as one readable line, largest contribution first."""
    return drivers.root_cause_text(Tables(spark, root).drivers)


def primary_driver(spark: SparkSession, root: str) -> DataFrame:
    """Each logged anomaly's single largest driver across all driver types."""
    return drivers.primary_driver(Tables(spark, root).drivers)


def driver_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """How often and how strongly each store, product and region drives anomalies (the treemap's table)."""
    return drivers.driver_breakdown(Tables(spark, root).drivers)


def anomaly_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Every logged anomaly with its root-cause line and primary driver."""
    t = Tables(spark, root)
    return dashboard.anomaly_dashboard(t.anomaly_log, t.drivers)


def anomaly_drilldown(spark: SparkSession, root: str) -> DataFrame:
    """Every driver of the logged anomalies, ranked within its type, for drilling down from the dashboard."""
    t = Tables(spark, root)
    return drivers.anomaly_drilldown(t.anomaly_log, t.drivers)


def recent_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard rows dated within 30 days of the last business date, newest first."""
    t = Tables(spark, root)
    return dashboard.recent_anomalies(t.anomaly_log, t.drivers, DEFAULT_AS_OF, 30)


def recent_anomaly_log(spark: SparkSession, root: str) -> DataFrame:
    """Log rows whose date is within 30 days before a moment (noon of the last business date)."""
    # Noon on the last business date: the boundary date 30 days back is excluded.
    return dashboard.recent_anomaly_log(Tables(spark, root).anomaly_log, f"{DEFAULT_AS_OF} 12:00:00", 30)


def slice_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard slicers' result; with no slicer set, every logged anomaly."""
    return dashboard.slice_anomalies(Tables(spark, root).anomaly_log)


def anomaly_trends(spark: SparkSession, root: str) -> DataFrame:
    """Monthly anomaly counts, mean absolute deviation and resolution speed per KPI, severity and status."""
    return dashboard.anomaly_trends(Tables(spark, root).anomaly_log)


def anomalies_by_severity(spark: SparkSession, root: str) -> DataFrame:
    """Anomaly counts per KPI and severity, plus per severity overall."""
    return dashboard.anomalies_by_severity(Tables(spark, root).anomaly_log)


def anomalies_by_kpi(spark: SparkSession, root: str) -> DataFrame:
    """Anomaly counts per KPI, plus the total."""
    return dashboard.anomalies_by_kpi(Tables(spark, root).anomaly_log)


def kpi_cards(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's headline numbers for the whole two-year range."""
    t = Tables(spark, root)
    return dashboard.kpi_cards(t.facts, t.anomaly_log, DEFAULT_START, DEFAULT_AS_OF)


# -- loads ------------------------------------------------------------------
def refresh_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh of the three dimensions into a new warehouse, with counts of rows read, loaded and
    rejected.
    """
    t = Tables(spark, root)
    wh = _warehouse(spark, "refresh_dimensions")
    return loads.refresh_dimensions(wh, t.regions, t.stores, t.products)


def dimension_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every dimension row the refresh refuses, with the first rule it breaks."""
    t = Tables(spark, root)
    return loads.dimension_rejects(t.regions, t.stores, t.products)


def ingest_facts(spark: SparkSession, root: str) -> DataFrame:
    """The landed fact feed appended once per metric_id into a month-partitioned warehouse table; returns
    the table.
    """
    t = Tables(spark, root)
    wh = _warehouse(spark, "ingest_facts")
    return loads.ingest_facts(wh, t.facts, t.regions, t.stores, t.products)


def fact_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every landed fact the ingest refuses, with the first rule it breaks."""
    t = Tables(spark, root)
    return loads.fact_rejects(t.facts, t.regions, t.stores, t.products)


def load_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh of the price-change table with each change's percentage; rejected rows are quarantined."""
    t = Tables(spark, root)
    wh = _warehouse(spark, "load_price_changes")
    return loads.load_price_changes(wh, t.price_changes, t.products)


def _feed_glob(root: str) -> str:
    # A file stream source needs a folder or a glob; the glob matches the
    # landed feed whether it is one file or a folder of files.
    return table_path(root, "fact_kpi_metrics") + "*"


def stream_ingest_facts(spark: SparkSession, root: str) -> DataFrame:
    """The fact ingest run as a checkpointed stream over the landed feed; returns the resulting table."""
    t = Tables(spark, root)
    wh = _warehouse(spark, "stream_ingest_facts")
    q = streaming.stream_ingest_facts(
        spark, _feed_glob(root), wh, f"{wh.root}/_checkpoint",
        t.regions, t.stores, t.products,
    )
    q.awaitTermination()
    return wh.read("fact_kpi_metrics").select(*loads.FACT_COLUMNS)


def stream_daily_kpi_totals(spark: SparkSession, root: str) -> DataFrame:
    """Daily totals kept current by a checkpointed stream over the landed feed; returns the latest totals."""
    wh = _warehouse(spark, "stream_daily_kpi_totals")
    q = streaming.stream_daily_kpi_totals(
        spark, _feed_glob(root), wh, f"{wh.root}/_checkpoint"
    )
    q.awaitTermination()
    return streaming.current_daily_totals(wh)


def stream_anomaly_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts on anomalous days kept current by a checkpointed stream over the landed feed; returns the open
    ones.
    """
    wh = _warehouse(spark, "stream_anomaly_alerts")
    alerts.stream_anomaly_alerts(spark, _feed_glob(root), wh, f"{wh.root}/_checkpoint").awaitTermination()
    return wh.read("open_alerts")


def escalate_untouched_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Escalations of anomalies still new after three days, by a checkpointed stream over the log and the requests;
    returns the open ones.
    """
    wh = _warehouse(spark, "escalate_untouched_anomalies")
    feeds = (table_path(root, name) + "*" for name in ("anomaly_log", "status_updates"))
    escalations.stream_escalations(spark, *feeds, wh, f"{wh.root}/_checkpoint").awaitTermination()
    return escalations.open_escalations(wh)


def refresh_kpi_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily sums, overall and per store, product and region, brought up to date with the landed feed."""
    return series.refresh_kpi_series(_warehouse(spark, "refresh_kpi_series"), Tables(spark, root).facts)


# -- monitoring and triage --------------------------------------------------
def run_detection(spark: SparkSession, root: str) -> DataFrame:
    """The monitoring run for the last 90 days: logs anomalies not logged yet and their drivers; returns
    the new anomalies.
    """
    t = Tables(spark, root)
    wh = _warehouse(spark, "run_detection", t, ("anomaly_log", "root_cause_drivers"))
    out = monitoring.run_detection(
        wh, t.facts, t.stores, t.products, t.regions, DEFAULT_AS_OF, _now_after(DEFAULT_AS_OF)
    )
    return out["anomalies"]


def nightly_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole night in one run: loads, detection, attribution and narratives; returns each stage's row counts."""
    t = Tables(spark, root)
    return nightly.nightly_run(_warehouse(spark, "nightly_run", t, ("anomaly_log", "root_cause_drivers")), t, DEFAULT_AS_OF)


def repair_missing_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Drivers for every logged anomaly that has none, appended to the driver table; returns the appended
    rows.
    """
    t = Tables(spark, root)
    wh = _warehouse(spark, "repair_missing_drivers", t, ("anomaly_log", "root_cause_drivers"))
    return monitoring.repair_missing_drivers(
        wh, t.facts, t.stores, t.products, t.regions, now=_now_after(DEFAULT_AS_OF)
    )


def pricing_drivers(spark: SparkSession, root: str) -> DataFrame:
    """'pricing' drivers for the logged anomalies that follow a price change, appended to the driver table;
    returns the appended rows.
    """
    t = Tables(spark, root)
    wh = _warehouse(spark, "pricing_drivers", t, ("anomaly_log", "root_cause_drivers"))
    return repricing.add_pricing_drivers(wh, t.facts, t.price_changes, t.products, _now_after(DEFAULT_AS_OF))


def apply_status_updates(spark: SparkSession, root: str) -> DataFrame:
    """The triage batch applied in order to a new log snapshot; returns each changed anomaly's final state."""
    t = Tables(spark, root)
    wh = _warehouse(spark, "apply_status_updates", t, ("anomaly_log",))
    return maintenance.apply_status_updates(wh, t.status_updates)


def status_update_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every refused triage request with its reason."""
    t = Tables(spark, root)
    return triage.status_update_rejects(t.anomaly_log, t.status_updates)


def dedupe_anomaly_log(spark: SparkSession, root: str) -> DataFrame:
    """The log collapsed to its first row per date and KPI, with only those rows' drivers kept."""
    t = Tables(spark, root)
    wh = _warehouse(spark, "dedupe_anomaly_log", t, ("anomaly_log", "root_cause_drivers"))
    return maintenance.dedupe_anomaly_log(wh)


def anomaly_narratives(spark: SparkSession, root: str) -> DataFrame:
    """The log with a readable summary of each anomaly that had none."""
    t = Tables(spark, root)
    return maintenance.write_narratives(
        _warehouse(spark, "anomaly_narratives", t, ("anomaly_log", "root_cause_drivers")))


def recheck_anomaly_log(spark: SparkSession, root: str) -> DataFrame:
    """Which logged anomalies today's facts confirm or withdraw, and which flagged days were never logged."""
    t = Tables(spark, root)
    # One reduction of the facts serves the detection and the current values.
    wh = _warehouse(spark, "recheck_anomaly_log")
    wh.replace("daily_series", detection.daily_kpi_totals(t.facts))
    daily = wh.read("daily_series")
    config = DetectionConfig()
    current = detection.describe_anomalies(
        detection.flag(detection.rolling_baseline(daily, config), config.threshold))
    return triage.recheck_anomaly_log(t.anomaly_log, current, daily)


def group_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Each logged anomaly's incident: what happened on neighbouring days under one KPI or with shared drivers."""
    t = Tables(spark, root)
    return maintenance.group_incidents(_warehouse(spark, "group_incidents", t, ("anomaly_log", "root_cause_drivers")))


def standardise_labels(spark: SparkSession, root: str) -> DataFrame:
    """One label for each group of spellings, put in place in copies of the tables; returns the labels."""
    tables = ("dim_stores", "dim_products", "pricing_changes")
    return maintenance.standardise_labels(_warehouse(spark, "standardise_labels", Tables(spark, root), tables))


def purge_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Purges the anomalies triaged as false positives."""
    t = Tables(spark, root)
    wh = _warehouse(spark, "purge_anomalies", t, ("anomaly_log", "root_cause_drivers"))
    ids = wh.read("anomaly_log", ANOMALY_LOG).where(F.col("status") == "false_positive").select("anomaly_id")
    return maintenance.purge_anomalies(wh, ids)


def register_reporting_views(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the reporting views as SQL temp views; returns each view's column and row count."""
    t = Tables(spark, root)
    return views.register_reporting_views(t.facts, t.stores, t.products, t.regions, t.anomaly_log, t.drivers)


def publish_sql_reports(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the reports as SQL views and table functions; returns how many rows another session gets."""
    tables = ("fact_kpi_metrics", "dim_stores", "dim_products", "dim_regions", "anomaly_log", "root_cause_drivers")
    sql_reports.publish_sql_reports(spark, {name: table_path(root, name) for name in tables})
    return sql_reports.count_published(spark.newSession(), {
        "kpi_data": "DATE'2024-12-01', DATE'2024-12-31'", "recent_anomalies": f"30, DATE'{DEFAULT_AS_OF}'"})


# -- pricing ----------------------------------------------------------------
def pricing_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Price-change counts and percentage statistics per change reason, most frequent first."""
    return pricing.pricing_by_reason(Tables(spark, root).price_changes)


def price_change_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Price changes per percentage band, from large decrease to large increase."""
    return pricing.price_change_histogram(Tables(spark, root).price_changes)


def latest_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """The ten most recent price changes of known products."""
    t = Tables(spark, root)
    return pricing.latest_price_changes(t.price_changes, t.products)


def most_repriced_products(spark: SparkSession, root: str) -> DataFrame:
    """Product names repriced more than once, most repriced first."""
    t = Tables(spark, root)
    return pricing.most_repriced_products(t.price_changes, t.products)


def facts_at_list_price(spark: SparkSession, root: str) -> DataFrame:
    """Every fact beside the list price that was valid on its day."""
    t = Tables(spark, root)
    return list_prices.facts_at_list_price(t.facts, t.price_changes)


# -- reporting --------------------------------------------------------------
def triage_workload(spark: SparkSession, root: str) -> DataFrame:
    """Per assignee, anomalies by triage state and the age of the open ones."""
    return dashboard.triage_workload(Tables(spark, root).anomaly_log, DEFAULT_AS_OF)


def price_change_impact(spark: SparkSession, root: str) -> DataFrame:
    """A product's revenue and units in the week before each price change and from it on."""
    t = Tables(spark, root)
    return pricing.price_change_impact(t.price_changes, t.facts, 7)


def kpi_data(spark: SparkSession, root: str) -> DataFrame:
    """Every fact with its store, product and region attributes (left joins)."""
    t = Tables(spark, root)
    return reports.kpi_data(t.facts, t.stores, t.products, t.regions)


def daily_kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """The reporting layer's daily view: sums, mean margin, units, active stores, products sold and
    transactions.
    """
    return reports.daily_kpi_summary(Tables(spark, root).facts)


def approx_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Daily active stores and products sold, estimated by sketches for a cheap refresh at scale."""
    return reports.approx_daily_activity(Tables(spark, root).facts)


def active_counts_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active stores and products over the last 7, 28, 90 and 365 days of each date, from daily summaries."""
    wh = _warehouse(spark, "active_counts_by_period")
    activity.refresh_activity(wh, Tables(spark, root).facts)
    return activity.active_counts_by_period(wh)


def store_performance(spark: SparkSession, root: str) -> DataFrame:
    """Daily measures per store and the region its facts were booked to."""
    t = Tables(spark, root)
    return reports.store_performance(t.facts, t.stores, t.regions)


def product_performance(spark: SparkSession, root: str) -> DataFrame:
    """Daily measures per product with its name, category and subcategory."""
    t = Tables(spark, root)
    return reports.product_performance(t.facts, t.products)


def category_performance(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, mean margin and selling products per category, largest revenue first."""
    t = Tables(spark, root)
    return reports.category_performance(t.facts, t.products)


def regional_performance(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, mean margin and selling stores per region, largest revenue first."""
    t = Tables(spark, root)
    return reports.regional_performance(t.facts, t.stores, t.regions)


def store_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Stores per region and store type."""
    t = Tables(spark, root)
    return reports.store_distribution(t.stores, t.regions)


def product_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Products per category."""
    return reports.product_distribution(Tables(spark, root).products)


def latest_days(spark: SparkSession, root: str) -> DataFrame:
    """The seven most recent days of the daily summary."""
    return reports.latest_days(Tables(spark, root).facts, 7)


def recent_days_report(spark: SparkSession, root: str) -> DataFrame:
    """Formatted totals of the last days before the last business date, newest first."""
    return reports.recent_days_report(Tables(spark, root).facts, DEFAULT_AS_OF, 5)


def top_stores(spark: SparkSession, root: str) -> DataFrame:
    """The five store names (per region) with the highest revenue."""
    t = Tables(spark, root)
    return reports.top_stores(t.facts, t.stores, t.regions, 5)


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """The five product names (per category) with the highest revenue."""
    t = Tables(spark, root)
    return reports.top_products(t.facts, t.products, 5)


def latest_facts(spark: SparkSession, root: str) -> DataFrame:
    """The five newest facts, to eyeball the last load."""
    return reports.latest_facts(Tables(spark, root).facts, 5)


def store_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first ten stores with their region's name, to check a dimension load."""
    t = Tables(spark, root)
    return reports.store_preview(t.stores, t.regions, 10)


def product_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first ten products, to check a dimension load."""
    return reports.product_preview(Tables(spark, root).products, 10)


def region_list(spark: SparkSession, root: str) -> DataFrame:
    """All regions, to check the region load."""
    return reports.region_list(Tables(spark, root).regions)


def backfill_measures(spark: SparkSession, root: str) -> DataFrame:
    """Profit and units refilled on facts that arrived with either at zero (unit price 100.00)."""
    return reports.backfill_measures(Tables(spark, root).facts, "100.00")


# -- quality ----------------------------------------------------------------
def find_duplicate_members(spark: SparkSession, root: str) -> DataFrame:
    """Stores and products that were probably entered twice, for a data steward to merge."""
    t = Tables(spark, root)
    return duplicates.find_duplicate_members(t.stores, t.products)


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every broken reference: stores without a region, facts without a store or product, price changes
    without a product.
    """
    t = Tables(spark, root)
    return quality.orphan_rows(t.regions, t.stores, t.products, t.facts, t.price_changes)


def row_count_report(spark: SparkSession, root: str) -> DataFrame:
    """Table row counts against the seeded warehouse's expected sizes."""
    t = Tables(spark, root)
    names = ("dim_regions", "dim_stores", "dim_products", "fact_kpi_metrics", "pricing_changes", "anomaly_log")
    return quality.row_count_report({n: t(n) for n in names})


def readiness_report(spark: SparkSession, root: str) -> DataFrame:
    """Whether each load stage's input tables hold enough rows."""
    t = Tables(spark, root)
    names = ("dim_regions", "dim_stores", "dim_products", "fact_kpi_metrics")
    return quality.readiness_report({n: t(n) for n in names})


def integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Five integrity issue counts, each passing at zero."""
    t = Tables(spark, root)
    return quality.integrity_report(t.regions, t.stores, t.products, t.facts)


def fact_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts of facts with null or negative revenue or zero units."""
    return quality.fact_quality_report(Tables(spark, root).facts)


def pricing_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts of price changes with missing values, bad prices or unknown products."""
    t = Tables(spark, root)
    return quality.pricing_quality_report(t.price_changes, t.products)


def view_health_report(spark: SparkSession, root: str) -> DataFrame:
    """Whether the three fact-based reporting views return rows."""
    t = Tables(spark, root)
    return quality.view_health_report({
        # Repeated facts change sums, not the number of rows, so they needn't be removed.
        "daily_kpi_summary": reports.daily_kpi_summary(t.facts, assume_unique=True),
        "store_performance": reports.store_performance(t.facts, t.stores, t.regions, assume_unique=True),
        "product_performance": reports.product_performance(t.facts, t.products, assume_unique=True),
    })


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every declared-constraint violation of every table, before a write."""
    t = Tables(spark, root)
    names = ("dim_regions", "dim_stores", "dim_products", "fact_kpi_metrics", "pricing_changes",
             "anomaly_log", "root_cause_drivers")
    return quality.constraint_violations({n: t(n) for n in names})


def date_coverage(spark: SparkSession, root: str) -> DataFrame:
    """First and last date, span and distinct dates of each dated table."""
    t = Tables(spark, root)
    return quality.date_coverage({
        "fact_kpi_metrics.metric_date": (t.facts, "metric_date"),
        "pricing_changes.change_date": (t.price_changes, "change_date"),
        "anomaly_log.metric_date": (t.anomaly_log, "metric_date"),
    })
