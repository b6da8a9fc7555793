"""Jobs that write two tables, stopped between the writes and run again; odd batches; extreme values."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kpiwatch.operators import pricing
from kpiwatch.plans import loads, maintenance, monitoring
from kpiwatch.schemas import ANOMALY_LOG, ROOT_CAUSE_DRIVERS
from kpiwatch.sources.tables import Tables
from kpiwatch.sources.warehouse import Warehouse
from kpiwatch.streaming import ingest


class Stopped(Exception):
    pass


class StoppingWarehouse(Warehouse):
    """Fails before the given write, as if the process had died there."""

    stop_before = None

    def _check(self, write, name):
        if (write, name) == self.stop_before:
            self.stop_before = None
            raise Stopped

    def append(self, name, *args, **kwargs):
        self._check("append", name)
        return super().append(name, *args, **kwargs)

    def replace(self, name, *args, **kwargs):
        self._check("replace", name)
        return super().replace(name, *args, **kwargs)


def _seeded(spark, t, root):
    wh = StoppingWarehouse(spark, root)
    wh.replace("anomaly_log", t.anomaly_log)
    wh.replace("root_cause_drivers", t.drivers)
    return wh


def _tables(wh):
    log = wh.read("anomaly_log", ANOMALY_LOG).collect()
    drivers = wh.read("root_cause_drivers", ROOT_CAUSE_DRIVERS).collect()
    return sorted(map(str, log)), sorted(map(str, drivers))


def test_a_stopped_monitoring_run_is_finished_by_the_next(spark, data_dir, scratch):
    t = Tables(spark, str(data_dir / "sf0.01"))
    run = lambda wh: monitoring.run_detection(wh, t.facts, t.stores, t.products, t.regions, now=dt.datetime(2025, 1, 1))
    whole, stopped = _seeded(spark, t, f"{scratch}/whole"), _seeded(spark, t, f"{scratch}/stopped")
    run(whole)
    stopped.stop_before = ("append", "root_cause_drivers")
    with pytest.raises(Stopped):
        run(stopped)
    assert run(stopped)["anomalies"].count() == 0
    assert _tables(stopped) == _tables(whole)


@pytest.mark.parametrize("job", ["purge", "dedupe"])
def test_a_stopped_clean_up_leaves_no_orphans(spark, data_dir, scratch, job):
    t = Tables(spark, str(data_dir / "sf0.01"))

    def run(wh):
        if job == "dedupe":
            return maintenance.dedupe_anomaly_log(wh)
        ids = wh.read("anomaly_log", ANOMALY_LOG).where("status = 'false_positive'").select("anomaly_id")
        return maintenance.purge_anomalies(wh, ids)

    whole, stopped = _seeded(spark, t, f"{scratch}/whole"), _seeded(spark, t, f"{scratch}/stopped")
    run(whole)
    stopped.stop_before = ("replace", "anomaly_log")
    with pytest.raises(Stopped):
        run(stopped)
    orphans = stopped.read("root_cause_drivers").join(stopped.read("anomaly_log"), "anomaly_id", "left_anti")
    assert orphans.count() == 0
    run(stopped)
    assert _tables(stopped) == _tables(whole)


def test_a_first_batch_of_rejects_does_not_stop_the_ingest(spark, data_dir, scratch):
    t = Tables(spark, str(data_dir / "sf0.001"))
    wh = Warehouse(spark, f"{scratch}/wh")
    bad = t.facts.limit(50).withColumn("revenue", F.lit(None).cast("decimal(15,2)")).withColumn(
        "metric_id", -F.col("metric_id"))
    assert loads.ingest_facts(wh, bad, t.regions, t.stores, t.products).count() == 0
    good = loads.ingest_facts(wh, t.facts, t.regions, t.stores, t.products)
    expected = loads.classify_facts(t.facts, t.regions, t.stores, t.products).where("reason is null").count()
    assert good.count() == expected
    assert wh.read("fact_rejects").where(F.col("metric_id") < 0).count() == bad.select("metric_id").distinct().count()


def test_day_totals_survive_empty_and_many_batches(spark, data_dir, scratch):
    facts = Tables(spark, str(data_dir / "sf0.001")).facts
    wh = Warehouse(spark, f"{scratch}/wh")
    ingest.totals_batch(wh, facts.limit(0), 0)
    for i in range(1, 4):
        ingest.totals_batch(wh, facts.where(F.col("metric_id") % 3 == i - 1), i)
        ingest.totals_batch(wh, facts.where(F.col("metric_id") % 3 == i - 1), i)  # replayed
    total = ingest.current_daily_totals(wh).agg(F.sum("total_revenue"), F.sum("transaction_count")).first()
    once = facts.dropDuplicates(["metric_id"]).agg(F.sum("revenue"), F.count("*")).first()
    assert tuple(total) == tuple(once)
    folders = {r[0].split("metric_month=")[1].split("/")[0] + str(r[0].count("=")) for r in
               wh.read("counted_facts").select(F.input_file_name()).distinct().collect()}
    assert len(folders) == facts.select(F.trunc("metric_date", "month")).distinct().count()


def test_an_extreme_price_change_stops_nothing(spark, scratch):
    # Made-up price changes: one of two hundred million percent, one ordinary.
    changes = spark.createDataFrame(
        [(1, 7, dt.date(2024, 1, 1), Decimal("0.01"), Decimal("20000.00"), "typo", None),
         (2, 7, dt.date(2024, 1, 2), Decimal("10.00"), Decimal("11.00"), "typo", None)],
        "change_id bigint, product_id bigint, change_date date, old_price decimal(10,2), new_price decimal(10,2),"
        " change_reason string, created_at timestamp_ntz")
    products = spark.createDataFrame([(7, "Lamp", "Home")], "product_id bigint, product_name string, category string")
    bands = {r.band_order: r.change_count for r in pricing.price_change_histogram(changes).collect()}
    assert bands == {6: 1, 7: 1}
    mean = (199_999_900 + 10) / 2
    assert pricing.most_repriced_products(changes, products).first().avg_change == mean
    reason = pricing.pricing_by_reason(changes).first()
    assert (reason.avg_price_change, reason.min_change, reason.max_change) == (mean, Decimal("10.00"), None)
    assert [r.price_change_percent for r in pricing.latest_price_changes(changes, products).collect()] == [Decimal("10.00"), None]
    loaded = loads.load_price_changes(Warehouse(spark, f"{scratch}/wh"), changes, products)
    assert {r.change_id: r.price_change_percent for r in loaded.collect()} == {1: None, 2: Decimal("10.00")}
