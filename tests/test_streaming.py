"""Streaming jobs give the batch result across batch sizes, restarts and replays."""

from pathlib import Path

from pyspark.sql import functions as F

from kpiwatch.operators import reports
from kpiwatch.plans import loads
from kpiwatch.sources.tables import Tables
from kpiwatch.sources.warehouse import Warehouse
from kpiwatch.streaming import alerts, ingest


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_ingest_equals_batch_across_restart(spark, data_dir, scratch):
    t = Tables(spark, str(data_dir / "odd"))
    landing = f"{scratch}/landing"
    # First half of the files lands, the query runs and stops; the rest lands and it restarts.
    numbered = t.facts.withColumn("_part", F.pmod(F.xxhash64("metric_id"), F.lit(6)))
    for p in range(3):
        numbered.where(F.col("_part") == p).drop("_part").write.parquet(f"{landing}/part={p}")
    wh = Warehouse(spark, f"{scratch}/wh")
    ckpt = f"{scratch}/ckpt"
    ingest.stream_ingest_facts(spark, f"{landing}/*", wh, ckpt, t.regions, t.stores, t.products,
                               max_files=2).awaitTermination()
    # Re-sent copies of already-ingested rows arrive later too.
    numbered.where(F.col("_part") == 0).drop("_part").limit(50).write.parquet(f"{landing}/part=9")
    for p in range(3, 6):
        numbered.where(F.col("_part") == p).drop("_part").write.parquet(f"{landing}/part={p}")
    ingest.stream_ingest_facts(spark, f"{landing}/*", wh, ckpt, t.regions, t.stores, t.products,
                               max_files=3).awaitTermination()
    got = wh.read("fact_kpi_metrics").select(*loads.FACT_COLUMNS)
    want = loads.classify_facts(t.facts, t.regions, t.stores, t.products).where(
        F.col("reason").isNull()).select(*loads.FACT_COLUMNS)
    assert _rows(got) == _rows(want)
    rejects = wh.read("fact_rejects")
    assert rejects.count() == rejects.select("metric_id").distinct().count()


def test_replayed_batch_adds_nothing(spark, data_dir, scratch):
    t = Tables(spark, str(data_dir / "sf0.001"))
    wh = Warehouse(spark, f"{scratch}/wh")
    batch = t.facts
    ingest.ingest_batch(wh, batch, t.regions, t.stores, t.products)
    n = wh.read("fact_kpi_metrics").count()
    ingest.ingest_batch(wh, batch, t.regions, t.stores, t.products)
    assert wh.read("fact_kpi_metrics").count() == n
    ingest.totals_batch(wh, batch, 0)
    ingest.totals_batch(wh, batch, 0)  # the same batch replayed
    ingest.totals_batch(wh, batch, 1)  # the same rows re-sent later
    got = ingest.current_daily_totals(wh)
    want = reports.daily_kpi_summary(batch).select(
        "metric_date", "total_revenue", "total_profit", "total_units", "transaction_count")
    assert _rows(got) == _rows(want)


def test_stream_daily_totals_equal_batch(spark, data_dir, scratch):
    t = Tables(spark, str(data_dir / "odd"))
    landing = f"{scratch}/landing"
    numbered = t.facts.withColumn("_part", F.pmod(F.xxhash64("metric_id", "created_at"), F.lit(5)))
    for p in range(5):
        numbered.where(F.col("_part") == p).drop("_part").write.parquet(f"{landing}/part={p}")
    wh = Warehouse(spark, f"{scratch}/wh")
    ingest.stream_daily_kpi_totals(spark, f"{landing}/*", wh, f"{scratch}/ckpt", max_files=2).awaitTermination()
    got = ingest.current_daily_totals(wh)
    want = reports.daily_kpi_summary(t.facts).select(
        "metric_date", "total_revenue", "total_profit", "total_units", "transaction_count")
    assert _rows(got) == _rows(want)


def test_continuous_trigger_then_stop(spark, data_dir, scratch):
    t = Tables(spark, str(data_dir / "sf0.001"))
    landing = f"{scratch}/landing"
    t.facts.write.parquet(f"{landing}/part=0")
    wh = Warehouse(spark, f"{scratch}/wh")
    q = ingest.stream_daily_kpi_totals(spark, f"{landing}/*", wh, f"{scratch}/ckpt", available_now=False,
                                       interval="1 second")
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    want = reports.daily_kpi_summary(t.facts).select(
        "metric_date", "total_revenue", "total_profit", "total_units", "transaction_count")
    assert _rows(ingest.current_daily_totals(wh)) == _rows(want)


def test_many_batches_leave_few_snapshots(spark, data_dir, scratch):
    facts = Tables(spark, str(data_dir / "sf0.001")).facts
    wh = Warehouse(spark, f"{scratch}/wh")
    for batch_id in range(4):
        batch = facts.where(F.pmod("metric_id", F.lit(4)) == batch_id)
        alerts.alert_batch(wh, batch, batch_id)
        ingest.totals_batch(wh, batch, batch_id)
    left = {t: len([p for p in Path(scratch, "wh", t).iterdir() if p.is_dir()])
            for t in ("open_alerts", "kpi_series", "new_alert_events", "daily_totals")}
    assert left == {"open_alerts": 2, "kpi_series": 2, "new_alert_events": 0, "daily_totals": 2}
    want = reports.daily_kpi_summary(facts).select(
        "metric_date", "total_revenue", "total_profit", "total_units", "transaction_count")
    assert _rows(ingest.current_daily_totals(wh)) == _rows(want)
    # another run deletes nothing that it didn't write
    Warehouse(spark, wh.root).retire("kpi_series", keep=1)
    assert wh.read("kpi_series").where("dimension = 'all'").count() == facts.select("metric_date").distinct().count()
    assert len(list(Path(scratch, "wh", "kpi_series").iterdir())) == 2
