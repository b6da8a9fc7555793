"""Learned models, incremental series, alerts and pricing drivers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kpiwatch.operators import detection, learned
from kpiwatch.plans import jobs, repricing, series
from kpiwatch.sources.tables import Tables
from kpiwatch.sources.warehouse import Warehouse
from kpiwatch.streaming import alerts
from tests.compare import diff


@pytest.fixture(scope="module")
def root(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def facts(spark, root):
    return Tables(spark, root).facts


def test_forecasts_beat_the_recent_mean_and_ignore_the_future(spark, root, facts):
    found = jobs.forecast_kpis(spark, root).toPandas()
    assert len(found) == 3 * 13 * 28 and found.forecast.notna().all()
    daily = detection.daily_kpi_totals(facts).toPandas().sort_values("metric_date")
    found = found.dropna(subset="actual_value").astype({"actual_value": float})
    for kpi, rows in found.groupby("kpi_type"):
        history = daily[daily.kpi_type == kpi].astype({"value": float})
        recent = {o: history[history.metric_date <= o].value[-28:].mean() for o in rows.origin_date.unique()}
        plain = (rows.actual_value - rows.origin_date.map(recent)).abs().mean()
        assert (rows.actual_value - rows.forecast).abs().mean() <= 0.95 * plain, kpi

    origin = dt.date(2024, 12, 3)
    changed = detection.daily_kpi_totals(facts).withColumn(
        "value", F.when(F.col("metric_date") > origin, 7).otherwise(F.col("value")).cast("decimal(25,2)"))
    again = learned.forecast_kpis(changed, "2024-12-31").where(F.col("origin_date") == origin).toPandas()
    before = found[found.origin_date == origin].set_index(["kpi_type", "metric_date"]).forecast
    after = again.set_index(["kpi_type", "metric_date"]).forecast.reindex(before.index)
    assert (before - after).abs().max() < 1e-6


def test_forecasts_of_short_and_empty_series(spark):
    kind = "kpi_type string, metric_date date, value decimal(25,2)"
    assert learned.forecast_kpis(spark.createDataFrame([], kind), "2024-12-31").count() == 0
    few = spark.createDataFrame([("revenue", dt.date(2024, 12, 30), None), ("profit", dt.date(2024, 12, 31), 5)],
                                "kpi_type string, metric_date date, value int").withColumn("value", F.expr("cast(value as decimal(25,2))"))
    found = learned.forecast_kpis(few, "2024-12-31").groupBy("kpi_type").agg(F.min("forecast"), F.max("forecast"), F.count("*"))
    assert {tuple(r) for r in found.collect()} == {("revenue", 0.0, 0.0, 28), ("profit", 5.0, 5.0, 28)}


def test_inflated_store_days_score_highest(spark, facts, scratch):
    # a made-up fault: one store-day in a hundred reports 50 times its revenue and profit
    faulty = F.expr("pmod(xxhash64(store_id, metric_date, 3), 100) = 0")
    changed = facts.withColumns({c: F.when(faulty, F.col(c) * 50).otherwise(F.col(c)) for c in ("revenue", "profit")})
    days = learned.store_days(changed)
    found = learned.score_store_days(days).withColumn("faulty", faulty).toPandas()
    assert found.anomaly_score.notna().all()
    assert len(found) == facts.select("store_id", "metric_date").distinct().count()
    top = found.nlargest(len(found) * 3 // 100, "anomaly_score")
    assert top.faulty.sum() >= 0.9 * found.faulty.sum()


def test_one_store_day_has_a_score(spark):
    one = spark.createDataFrame([(1, dt.date(2024, 1, 1), None, 2.0, 3.0, 4.0)],
                                "store_id bigint, metric_date date, revenue double, profit double, units_sold double, margin double")
    assert learned.score_store_days(one).first().anomaly_score == 0


def _rows(df):
    return sorted(map(str, df.collect()))


def test_series_do_not_depend_on_the_refreshes(spark, root, facts, scratch):
    whole = series.refresh_kpi_series(Warehouse(spark, f"{scratch}/whole"), facts)
    assert diff(whole, root, series.KPI_SERIES_SQL) == []
    parts = Warehouse(spark, f"{scratch}/parts")
    for part in (2, 0, 1):
        series.refresh_kpi_series(parts, facts.where(F.col("metric_id") % 3 >= part))  # later parts repeat earlier facts
    assert _rows(series.refresh_kpi_series(parts, facts.limit(0))) == _rows(whole)


def test_a_stopped_refresh_is_mended_by_the_next(spark, facts, scratch):
    wh = Warehouse(spark, scratch)
    early = facts.where("metric_date < '2024-01-01'")
    series.refresh_kpi_series(wh, early)
    replace, wh.replace = wh.replace, lambda *_, **__: 1 / 0
    with pytest.raises(ZeroDivisionError):
        series.refresh_kpi_series(wh, facts)
    wh.replace = replace
    found = series.refresh_kpi_series(wh, facts).where("dimension = 'all'").agg(F.sum("fact_count")).first()[0]
    assert found == facts.select("metric_id").distinct().count()


def test_alerts_follow_the_facts(spark, facts, scratch):
    wh = Warehouse(spark, scratch)
    wanted = detection.detect_anomalies(facts).select(*alerts.ALERT_COLUMNS)
    alerts.alert_batch(wh, facts.where("metric_id % 2 = 0"), 0)
    alerts.alert_batch(wh, facts.where("metric_id % 2 = 1"), 1)
    once = wh.read("alert_history").count()
    alerts.alert_batch(wh, facts.where("metric_id % 2 = 1"), 1)  # replayed after a stop
    history = wh.read("alert_history")
    assert history.count() == once and history.where("event = 'withdrawn'").count() > 0
    assert _rows(alerts.open_in_history(history)) == _rows(wanted.select("kpi_type", "metric_date"))
    assert _rows(wh.read("open_alerts").select("kpi_type", "metric_date", "actual_value", "severity")) == \
        _rows(wanted.select("kpi_type", "metric_date", "actual_value", "severity"))


def test_pricing_drivers(spark, root, scratch):
    assert diff(jobs.pricing_drivers(spark, root), root, repricing.PRICING_DRIVERS_SQL) == []


def test_pricing_drivers_are_added_once(spark, root, scratch):
    t, wh = Tables(spark, root), Warehouse(spark, scratch)
    wh.replace("anomaly_log", t.anomaly_log)
    wh.replace("root_cause_drivers", t.drivers)
    now = dt.datetime(2025, 1, 1)
    first = repricing.add_pricing_drivers(wh, t.facts, t.price_changes, t.products, now)
    assert first.count() > 0
    assert repricing.add_pricing_drivers(wh, t.facts, t.price_changes, t.products, now).count() == 0
    ids = wh.read("root_cause_drivers").select("driver_id")
    assert ids.count() == ids.distinct().count() == t.drivers.count() + first.count()
