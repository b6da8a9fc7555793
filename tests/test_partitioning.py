"""Results do not depend on how the input is split or shuffled."""

import pytest
from pyspark.sql import functions as F

from kpiwatch.config import DetectionConfig
from kpiwatch.operators import attribution, detection, reports, triage
from kpiwatch.sources.tables import Tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def shuffled_tables(spark, data_dir):
    t = Tables(spark, str(data_dir / "odd"))
    # The same rows, split into 13 partitions in a random order.
    facts = t.facts.repartition(13, F.rand(5)).sortWithinPartitions(F.rand(7))
    return t, facts


def test_detection_and_attribution_ignore_partitioning(spark, shuffled_tables):
    t, shuffled = shuffled_tables
    cfg = DetectionConfig()

    def run(facts):
        daily = detection.daily_kpi_totals(facts)
        flagged = detection.flag(detection.rolling_baseline(daily, cfg), cfg.threshold)
        return (_rows(detection.describe_anomalies(flagged)),
                _rows(attribution.find_root_causes(facts, daily, flagged, t.stores, t.products, t.regions, cfg)))

    base = run(t.facts)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert run(shuffled) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_reports_and_triage_ignore_partitioning(spark, shuffled_tables):
    t, shuffled = shuffled_tables
    assert _rows(reports.daily_kpi_summary(shuffled)) == _rows(reports.daily_kpi_summary(t.facts))
    assert _rows(reports.latest_facts(shuffled, 9)) == _rows(reports.latest_facts(t.facts, 9))
    updates = t.status_updates.repartition(7, F.rand(3))
    assert _rows(triage.apply_status_updates(t.anomaly_log, updates)[1]) == \
        _rows(triage.apply_status_updates(t.anomaly_log, t.status_updates)[1])
