"""Attribution against a plain-Python brute force on small made-up facts."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kpiwatch.config import DetectionConfig
from kpiwatch.operators import attribution, detection

FACT_COLS = ("metric_id long, metric_date date, store_id long, product_id long, region_id long, "
             "revenue decimal(15,2), profit decimal(15,2), margin decimal(5,2), units_sold int, "
             "created_at timestamp_ntz")
START = dt.date(2024, 1, 1)


def _facts(seed: int):
    rnd = random.Random(seed)
    rows, mid = [], 0
    for day in range(40):
        if day in (5, 17):
            continue  # dates without facts
        for _ in range(rnd.randint(3, 9)):
            mid += 1
            store = rnd.choice([1001, 1002, 1003, 1004, 77777])  # 77777: no dimension row
            product = rnd.choice([11, 12, 13, 14])
            region = rnd.choice([1, 2, 3, None])
            rev = Decimal(rnd.randint(-500, 90000)).scaleb(-2)
            row = (mid, START + dt.timedelta(days=day), store, product, region, rev,
                   Decimal(rnd.randint(0, 9000)).scaleb(-2), Decimal(rnd.randint(0, 4000)).scaleb(-2),
                   rnd.randint(0, 5), dt.datetime(2024, 3, 1))
            rows.append(row)
            if rnd.random() < 0.1:
                rows.append(row)  # a re-delivered copy
    return rows


def _dims(spark):
    stores = spark.createDataFrame(
        [(1001, "Web Storefront", 1, "Online"), (1002, "Mall One", 2, "Mall"), (1003, None, 2, "Kiosk"),
         (1004, "Mall One", 3, "Mall")],
        "store_id long, store_name string, region_id long, store_type string")
    products = spark.createDataFrame(
        [(11, "Scarf", "Apparel", "A"), (12, "Hose", "Garden", "B"), (13, "Pen", "Office", "C"),
         (14, "Lamp", "Home", "D")],
        "product_id long, product_name string, category string, subcategory string")
    regions = spark.createDataFrame(
        [(1, "Northreach", "Norvania"), (2, "Westfold", "Multi-Country"), (3, "Southmarch", "Estmark")],
        "region_id long, region_name string, country string")
    return stores, products, regions


NAMES = {
    "store": {1001: "Web Storefront", 1002: "Mall One", 1004: "Mall One"},
    "product": {11: "Scarf", 12: "Hose", 13: "Pen", 14: "Lamp"},
    "region": {1: "Northreach", 2: "Westfold", 3: "Southmarch"},
}
COL = {"store": 2, "product": 3, "region": 4}
KPI = {"revenue": 5, "profit": 6, "margin": 7}


def _value(row, col):
    return row[col] if row[col] is not None else Decimal(0)


def brute_force(rows, anomalies, baseline, min_c=Decimal("2.0"), top=5):
    unique = {r[0]: r for r in rows}.values()
    out = []
    for kpi, d in anomalies:
        base = [r for r in unique if d - dt.timedelta(days=28) <= r[1] < d]
        day = [r for r in unique if r[1] == d]
        if not base or not day:
            continue
        k = len({r[1] for r in base})
        col_k = KPI[kpi]
        total_base = sum(_value(r, col_k) for r in base)
        total_day = sum(_value(r, col_k) for r in day)
        for dim, col in COL.items():
            normal, anomaly = defaultdict(Decimal), defaultdict(Decimal)
            for r in base:
                normal[r[col]] += _value(r, col_k)
            for r in day:
                anomaly[r[col]] += _value(r, col_k)
            cands = []
            for m in set(normal) | set(anomaly):
                if m is None or m not in NAMES[dim]:
                    continue
                if baseline == "sum":
                    impact, total = anomaly[m] - normal[m], total_day - total_base
                else:
                    impact, total = anomaly[m] * k - normal[m], total_day * k - total_base
                if total == 0:
                    pct = Decimal(0)
                else:
                    pct = impact * 100 / total
                if abs(pct) >= min_c:
                    cands.append((-abs(impact), m, float(pct)))
            for rank, (_, m, pct) in enumerate(sorted(cands)[:top], start=1):
                out.append((kpi, d, dim, m, rank, pct))
    return sorted(out)


@pytest.mark.parametrize("seed", [7, 8])
@pytest.mark.parametrize("baseline", ["sum", "mean"])
def test_attribution_matches_brute_force(spark, seed, baseline):
    rows = _facts(seed)
    facts = spark.createDataFrame(rows, FACT_COLS)
    stores, products, regions = _dims(spark)
    days = [START + dt.timedelta(days=n) for n in (0, 10, 17, 29, 39)]
    wanted = [(k, d) for k in ("revenue", "profit", "margin") for d in days]
    anomalies = spark.createDataFrame(wanted, "kpi_type string, metric_date date")
    daily = detection.daily_kpi_totals(facts)
    got = attribution.find_root_causes(facts, daily, anomalies, stores, products, regions,
                                       DetectionConfig(), baseline=baseline)
    got_rows = sorted((r.kpi_type, r.metric_date, r.driver_type, r.driver_entity_id, r.driver_rank,
                       r.contribution_percent) for r in got.collect())
    want = brute_force(rows, wanted, baseline)
    assert [g[:5] for g in got_rows] == [w[:5] for w in want]
    for g, w in zip(got_rows, want):
        assert abs(g[5] - w[5]) <= 1e-9 * max(1.0, abs(w[5]))


def test_mean_baseline_contributions_sum_to_100(spark):
    rows = [r for r in _facts(9) if r[2] != 77777 and r[4] is not None]
    facts = spark.createDataFrame(rows, FACT_COLS)
    stores, products, regions = _dims(spark)
    # Every member named: give store 1003 a name for this law.
    stores = stores.withColumn("store_name", F.coalesce("store_name", F.lit("Kiosk Three")))
    last_day = max(r[1] for r in rows)
    anomalies = spark.createDataFrame([("revenue", last_day)], "kpi_type string, metric_date date")
    cfg = DetectionConfig(min_contribution=-1.0, top_n=1000)
    got = attribution.find_root_causes(facts, detection.daily_kpi_totals(facts), anomalies,
                                       stores, products, regions, cfg, baseline="mean")
    sums = {r.driver_type: r.s for r in got.groupBy("driver_type").agg(F.sum("contribution_percent").alias("s")).collect()}
    assert set(sums) == {"store", "product", "region"}
    for v in sums.values():
        assert abs(v - 100.0) < 1e-6


@pytest.mark.parametrize("min_contribution", [0.0, 2.0, 30.0])
def test_only_large_members_are_compared_and_none_is_lost(spark, min_contribution):
    config = DetectionConfig(min_contribution=min_contribution, lookback_days=6)
    # Around a new year: a hot store, many small ones, and some with refunds.
    sums = spark.range(60 * 40).selectExpr(
        "date_add(date'2023-12-01', int(id % 60)) as metric_date", "'store' as driver_type", "id div 60 as member_id",
        *[f"cast(case when id div 60 = 7 then 5000 when id % 11 = {i} then -3 else id % 5 end as decimal(25,2)) as {k}"
          for i, k in enumerate(config.kpis)]).where(
        "not (metric_date = date'2024-01-02' and member_id = 7)")
    daily = sums.groupBy("metric_date").agg(*[F.sum(k).alias(k) for k in config.kpis]).unpivot(
        "metric_date", list(config.kpis), "kpi_type", "value")
    anomalies = spark.createDataFrame(
        [(k, dt.date(2024, 1, d)) for k in config.kpis for d in (1, 2, 20)], "kpi_type string, metric_date date")
    large = attribution.large_members(sums, daily, anomalies, config)
    everyone = attribution.member_changes(sums, daily, anomalies, config)
    chosen = attribution.member_changes(sums, daily, anomalies, config, among=large)
    columns = everyone.columns
    assert sorted(chosen.select(columns).collect()) == sorted(everyone.collect()) != []
    if min_contribution == 2.0:
        assert {r.member_id for r in large.collect()} == {7}
