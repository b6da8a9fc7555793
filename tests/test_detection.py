"""Rolling baseline and detection: differential against pandas, laws, hand cases."""

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kpiwatch.config import DetectionConfig
from kpiwatch.operators import detection
from kpiwatch.plans import jobs

SERIES_SCHEMA = "kpi_type string, metric_date date, value decimal(25,2)"


def _random_series(seed: int, n: int):
    rng = np.random.default_rng(seed)
    start = dt.date(2023, 1, 1)
    # Irregular dates: the window counts points, not days.
    offsets = np.cumsum(rng.integers(1, 4, size=n))
    rows = []
    for kpi in ("revenue", "profit"):
        for off in offsets:
            v = Decimal(int(rng.normal(1000, 200) * 100)).scaleb(-2)
            if rng.random() < 0.05:
                v = v * 5
            rows.append((kpi, start + dt.timedelta(days=int(off)), v))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_rolling_baseline_matches_pandas(spark, seed):
    rows = _random_series(seed, 120)
    got = detection.rolling_baseline(spark.createDataFrame(rows, SERIES_SCHEMA)).toPandas()
    pdf = pd.DataFrame(rows, columns=["kpi_type", "metric_date", "value"])
    pdf["v"] = pdf["value"].astype(float)
    pdf = pdf.sort_values(["kpi_type", "metric_date"])
    roll = pdf.groupby("kpi_type")["v"].rolling(28, min_periods=7)
    pdf["mean"] = roll.mean().reset_index(level=0, drop=True)
    pdf["std"] = roll.std().reset_index(level=0, drop=True)
    merged = got.merge(pdf, on=["kpi_type", "metric_date"])
    assert len(merged) == len(rows)
    for _, r in merged.iterrows():
        if math.isnan(r["mean"]):
            assert r["rolling_mean"] is None or math.isnan(r["rolling_mean"])
        else:
            assert math.isclose(r["rolling_mean"], r["mean"], rel_tol=1e-9)
            assert math.isclose(r["rolling_std"], r["std"], rel_tol=1e-7)


def test_z_score_bound_and_window_size(spark, data_dir):
    df = jobs.rolling_baseline(spark, str(data_dir / "sf0.001"))
    bad = df.where(
        F.col("z_score").isNotNull()
        & (F.abs("z_score") > (F.col("n_obs") - 1) / F.sqrt(F.col("n_obs")) + F.lit(1e-9))
    ).count()
    assert bad == 0
    assert df.agg(F.max("n_obs")).first()[0] <= 28
    assert df.where((F.col("n_obs") < 7) & F.col("rolling_mean").isNotNull()).count() == 0


def test_sensitivity_levels_nest(spark, data_dir):
    facts = spark.read.parquet(str(data_dir / "sf0.001" / "fact_kpi_metrics.parquet"))
    keys = {}
    for level in ("low", "medium", "high"):
        d = detection.detect_anomalies(facts, DetectionConfig(sensitivity=level))
        keys[level] = {(r.kpi_type, r.metric_date) for r in d.select("kpi_type", "metric_date").collect()}
    assert keys["low"] <= keys["medium"] <= keys["high"]
    sweep = {(r.sensitivity, r.kpi_type, r.severity): r.anomaly_count
             for r in detection.sensitivity_sweep(facts).collect()}
    for level in ("low", "medium", "high"):
        assert sum(v for (s, _, _), v in sweep.items() if s == level) == len(keys[level])


def test_constant_window_and_warm_up_are_never_flagged(spark):
    # Made-up series: 10 equal days then a jump; the equal days have zero
    # deviation and the first six have too few points.
    rows = [("revenue", dt.date(2024, 1, d), Decimal("100.00")) for d in range(1, 11)]
    rows.append(("revenue", dt.date(2024, 1, 11), Decimal("900.00")))
    s = detection.rolling_baseline(spark.createDataFrame(rows, SERIES_SCHEMA)).orderBy("metric_date").collect()
    assert all(r.z_score is None for r in s[:10])
    assert all(r.rolling_mean is None for r in s[:6])
    assert s[10].z_score is not None and s[10].z_score > 2.5


def test_daily_totals_count_a_metric_id_once_and_keep_orphans(spark):
    # Made-up facts: metric 1 delivered twice; metric 3 names an unknown store.
    cols = ("metric_id long, metric_date date, store_id long, product_id long, region_id long, "
            "revenue decimal(15,2), profit decimal(15,2), margin decimal(5,2), units_sold int, "
            "created_at timestamp_ntz")
    d = dt.date(2024, 3, 1)
    ts = dt.datetime(2024, 3, 2)
    rows = [
        (1, d, 1001, 5, 1, Decimal("10.00"), Decimal("2.00"), Decimal("20.00"), 1, ts),
        (1, d, 1001, 5, 1, Decimal("10.00"), Decimal("2.00"), Decimal("20.00"), 1, ts),
        (2, d, 1002, 6, 2, None, Decimal("3.00"), Decimal("30.00"), 2, ts),
        (3, d, 99999, 6, 2, Decimal("5.00"), Decimal("1.00"), Decimal("25.00"), 1, ts),
    ]
    out = {r.kpi_type: r.value for r in detection.daily_kpi_totals(spark.createDataFrame(rows, cols)).collect()}
    assert out == {"revenue": Decimal("15.00"), "profit": Decimal("6.00"), "margin": Decimal("75.00")}


def test_a_null_day_counts_as_a_point(spark):
    # Made-up series: the third day's KPI is null on every row.
    rows = [("revenue", dt.date(2024, 2, d), None if d == 3 else Decimal(100 + d)) for d in range(1, 9)]
    s = detection.rolling_baseline(spark.createDataFrame(rows, SERIES_SCHEMA)).orderBy("metric_date").collect()
    assert [r.n_obs for r in s] == [1, 2, 3, 4, 5, 6, 7, 8]
    assert s[5].rolling_mean is None
    # Day 7: seven points, six values (101, 102, 104, 105, 106, 107).
    assert math.isclose(s[6].rolling_mean, (101 + 102 + 104 + 105 + 106 + 107) / 6)
    assert s[2].z_score is None
