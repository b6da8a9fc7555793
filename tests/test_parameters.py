"""Non-default parameters of the dashboard reads, against plain-Python filters."""

import datetime as dt
from decimal import Decimal
from kpiwatch.operators import reports
from kpiwatch.plans import dashboard
from kpiwatch.sources.tables import Tables


def _log(spark, data_dir):
    t = Tables(spark, str(data_dir / "sf0.01"))
    return t, [r.asDict() for r in t.anomaly_log.collect()]


def test_slicers(spark, data_dir):
    t, rows = _log(spark, data_dir)
    start, end = dt.date(2023, 6, 1), dt.date(2024, 6, 30)
    got = {r.anomaly_id for r in dashboard.slice_anomalies(
        t.anomaly_log, start, end, ["profit", "margin"], ["critical", "Critical"]).collect()}
    want = {r["anomaly_id"] for r in rows if start <= r["metric_date"] <= end
            and r["kpi_type"] in ("profit", "margin") and r["severity"] in ("critical", "Critical")}
    assert got == want and got
    assert dashboard.slice_anomalies(t.anomaly_log, kpi_types=[]).count() == 0


def test_recent_reads_and_the_midnight_boundary(spark, data_dir):
    t, rows = _log(spark, data_dir)
    as_of, days = dt.date(2024, 9, 30), 120
    got = [r.anomaly_id for r in dashboard.recent_anomalies(t.anomaly_log, t.drivers, as_of, days).collect()]
    cutoff = as_of - dt.timedelta(days=days)
    keep = [r for r in rows if r["metric_date"] >= cutoff]
    keep.sort(key=lambda r: r["anomaly_id"])
    keep.sort(key=lambda r: r["severity"], reverse=True)
    keep.sort(key=lambda r: r["metric_date"], reverse=True)
    assert got == [r["anomaly_id"] for r in keep] and got
    # A log row exactly `days` before `now`'s date is kept at midnight and dropped at noon.
    boundary = max(r["metric_date"] for r in rows)
    now_midnight = dt.datetime.combine(boundary + dt.timedelta(days=10), dt.time())
    at_midnight = {r.metric_date for r in dashboard.recent_anomaly_log(t.anomaly_log, now_midnight, 10).collect()}
    at_noon = {r.metric_date for r in dashboard.recent_anomaly_log(
        t.anomaly_log, now_midnight + dt.timedelta(hours=12), 10).collect()}
    assert boundary in at_midnight and boundary not in at_noon


def test_cards_for_a_sub_range(spark, data_dir):
    t = Tables(spark, str(data_dir / "odd"))
    start, end = dt.date(2024, 3, 1), dt.date(2024, 3, 31)
    card = dashboard.kpi_cards(t.facts, t.anomaly_log, start, end).first()
    facts = {r.metric_id: r for r in t.facts.collect() if start <= r.metric_date <= end}
    assert card.total_revenue == sum((r.revenue for r in facts.values() if r.revenue is not None), Decimal(0))
    assert abs(card.avg_margin - float(sum(r.margin for r in facts.values())) / len(facts)) < 1e-9
    assert card.anomaly_count == sum(1 for r in t.anomaly_log.collect() if start <= r.metric_date <= end)
    empty = dashboard.kpi_cards(t.facts, t.anomaly_log, dt.date(2030, 1, 1), dt.date(2030, 1, 2)).first()
    assert empty.total_revenue is None and empty.avg_margin is None and empty.anomaly_count == 0


def test_star_join_extract_for_a_range(spark, data_dir):
    t = Tables(spark, str(data_dir / "sf0.01"))
    start, end = dt.date(2024, 12, 1), dt.date(2024, 12, 31)
    got = reports.kpi_data(t.facts, t.stores, t.products, t.regions, start, end)
    ids = {r.metric_id for r in t.facts.collect() if start <= r.metric_date <= end}
    assert {r.metric_id for r in got.collect()} == ids and got.count() == len(ids)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "LessThanOrEqual(metric_date" in plan


def test_other_window_sizes_match_pandas(spark):
    import math

    import pandas as pd

    from kpiwatch.config import DetectionConfig
    from kpiwatch.operators import detection

    # Made-up series with gaps between dates.
    rows = [("revenue", dt.date(2024, 1, 1) + dt.timedelta(days=3 * i), Decimal(100 + (i * 37) % 23))
            for i in range(40)]
    cfg = DetectionConfig(window=10, min_periods=3)
    got = detection.rolling_baseline(
        spark.createDataFrame(rows, "kpi_type string, metric_date date, value decimal(25,2)"), cfg
    ).orderBy("metric_date").collect()
    s = pd.Series([float(v) for _, _, v in rows])
    mean, std = s.rolling(10, min_periods=3).mean(), s.rolling(10, min_periods=3).std()
    for r, m, sd in zip(got, mean, std):
        if math.isnan(m):
            assert r.rolling_mean is None
        else:
            assert math.isclose(r.rolling_mean, m, rel_tol=1e-12)
            assert math.isclose(r.rolling_std, sd, rel_tol=1e-9)
    assert max(r.n_obs for r in got) == 10


def test_backfill_with_another_unit_price(spark, data_dir):
    from decimal import ROUND_DOWN, ROUND_HALF_UP

    t = Tables(spark, str(data_dir / "odd"))
    got = {r.metric_id: r for r in reports.backfill_measures(t.facts, "37.50").collect()}
    price = Decimal("37.50")
    for r in {x.metric_id: x for x in t.facts.collect()}.values():
        g = got[r.metric_id]
        reset = r.profit == 0 or r.units_sold == 0
        assert g.backfilled == reset
        if not reset:
            assert (g.profit, g.units_sold) == (r.profit, r.units_sold)
        elif r.revenue is None:
            assert g.profit is None and g.units_sold is None
        else:
            assert g.profit == (r.revenue * r.margin / 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            assert g.units_sold == int((r.revenue / price).to_integral_value(rounding=ROUND_DOWN))


def test_smaller_n_is_a_prefix(spark, data_dir):
    from kpiwatch.operators import pricing

    t = Tables(spark, str(data_dir / "odd"))
    pairs = [
        (lambda n: reports.top_stores(t.facts, t.stores, t.regions, n), 5),
        (lambda n: reports.top_products(t.facts, t.products, n), 5),
        (lambda n: reports.latest_days(t.facts, n), 7),
        (lambda n: reports.latest_facts(t.facts, n), 5),
        (lambda n: reports.store_preview(t.stores, t.regions, n), 10),
        (lambda n: reports.product_preview(t.products, n), 10),
        (lambda n: pricing.latest_price_changes(t.price_changes, t.products, n), 10),
        (lambda n: pricing.most_repriced_products(t.price_changes, t.products, n), 5),
    ]
    for make, n in pairs:
        full = [tuple(r) for r in make(n).collect()]
        assert len(full) == n
        assert [tuple(r) for r in make(2).collect()] == full[:2]


def test_custom_expectations_and_stages(spark, data_dir):
    from kpiwatch.operators import quality

    t = Tables(spark, str(data_dir / "sf0.01"))
    names = ("dim_regions", "dim_stores", "dim_products", "fact_kpi_metrics", "pricing_changes", "anomaly_log")
    tables = {n: t(n) for n in names}
    counts = {n: df.count() for n, df in tables.items()}
    expect = (("dim_regions", "==", 7), ("dim_stores", ">=", counts["dim_stores"] + 1))
    got = {r.table_name: (r.row_count, r.status) for r in quality.row_count_report(
        tables, expect, always_ready=("anomaly_log",)).collect()}
    assert got == {"dim_regions": (7, "PASS"), "dim_stores": (counts["dim_stores"], "FAIL"),
                   "anomaly_log": (counts["anomaly_log"], "READY")}
    stages = (("small", (("dim_regions", 1), ("dim_stores", 1))),
              ("big", (("dim_stores", 1), ("fact_kpi_metrics", counts["fact_kpi_metrics"] + 1))))
    rows = {(r.stage, r.table_name): (r.passed, r.stage_ready) for r in quality.readiness_report(
        tables, stages).collect()}
    assert rows == {("small", "dim_regions"): (True, True), ("small", "dim_stores"): (True, True),
                    ("big", "dim_stores"): (True, False), ("big", "fact_kpi_metrics"): (False, False)}


def test_trends_truncate_the_mean_resolution_time(spark):
    from kpiwatch.schemas import ANOMALY_LOG

    # Made-up log rows: three resolved anomalies taking 1, 2 and 2 calendar
    # days, one resolved without a date, and one with no status.
    d = dt.date(2024, 5, 10)

    def row(i, status, detected, resolved):
        return (i, detected, d, "revenue", Decimal("3.1"), Decimal("1"), Decimal("2"), Decimal("-4.5"), "high",
                status, None, None, resolved, None)

    t0 = dt.datetime(2024, 5, 11, 23, 59)
    rows = [
        row(1, "resolved", t0, dt.datetime(2024, 5, 12, 0, 1)),
        row(2, "resolved", t0, dt.datetime(2024, 5, 13, 8, 0)),
        row(3, "resolved", t0, dt.datetime(2024, 5, 13, 9, 0)),
        row(4, "resolved", t0, None),
        row(5, None, t0, None),
    ]
    got = {r.status: r for r in dashboard.anomaly_trends(spark.createDataFrame(rows, ANOMALY_LOG)).collect()}
    assert (got["resolved"].anomaly_count, got["resolved"].resolved_count, got["resolved"].avg_resolution_days) == \
        (4, 4, 1)
    assert (got[None].anomaly_count, got[None].resolved_count, got[None].avg_resolution_days) == (1, 0, None)
    assert got["resolved"].avg_deviation == 4.5


def test_sweep_with_custom_levels(spark, data_dir):
    from kpiwatch.config import DetectionConfig
    from kpiwatch.operators import detection

    facts = Tables(spark, str(data_dir / "sf0.01")).facts
    levels = {"strict": 4.0, "loose": 1.5}
    sweep = {}
    for r in detection.sensitivity_sweep(facts, levels=levels).collect():
        sweep[(r.sensitivity, r.kpi_type, r.severity)] = r.anomaly_count
    scored = detection.rolling_baseline(detection.daily_kpi_totals(facts), DetectionConfig()).collect()
    for name, threshold in levels.items():
        want = {}
        for r in scored:
            if r.z_score is not None and abs(r.z_score) > threshold:
                a = abs(r.z_score)
                sev = "critical" if a >= 4 else "high" if a >= 3 else "medium" if a >= 2 else "low"
                want[(name, r.kpi_type, sev)] = want.get((name, r.kpi_type, sev), 0) + 1
        assert {k: v for k, v in sweep.items() if k[0] == name} == want
    assert any(k[2] == "low" for k in sweep)
