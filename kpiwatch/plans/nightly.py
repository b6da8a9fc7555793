"""The whole nightly job: load, detect, attribute, tell, and report what each stage did.

Each stage reads only what the stages before it accepted and wrote.  Every
stage can be repeated, so a night that stopped halfway is finished by running it again.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiwatch.config import DetectionConfig
from kpiwatch.functions.exact import ntz_literal
from kpiwatch.operators import drivers
from kpiwatch.plans import loads, monitoring
from kpiwatch.schemas import ANOMALY_LOG, ROOT_CAUSE_DRIVERS
from kpiwatch.sources.tables import Tables
from kpiwatch.sources.warehouse import Warehouse

RUN_STAGES = "stage string, rows_read bigint, rows_accepted bigint, rows_rejected bigint"


def _stage(name: str, read: DataFrame, rejected: DataFrame) -> DataFrame:
    """A stage's counts; what was read and not rejected was accepted."""
    counts = [df.agg(F.count("*").alias(n)) for df, n in ((read, "rows_read"), (rejected, "rows_rejected"))]
    return counts[0].crossJoin(counts[1]).select(
        F.lit(name).alias("stage"), "rows_read", (F.col("rows_read") - F.col("rows_rejected")).alias("rows_accepted"),
        "rows_rejected")


def nightly_run(warehouse: Warehouse, landed: Tables, as_of, config: DetectionConfig = DetectionConfig()) -> DataFrame:
    """One run over the landed tables; returns rows read, accepted and rejected per table filled.

    Rejected rows are in ``dimension_rejects``, ``fact_rejects``, ``pricing_rejects`` and ``anomaly_rejects``,
    each with its reason.  Facts count once per metric_id, anomalies are the flagged days that the log
    lacked, drivers those of the new anomalies.
    """
    now = dt.datetime.combine(dt.date.fromisoformat(str(as_of)) + dt.timedelta(days=1), dt.time())
    report = [loads.refresh_dimensions(warehouse, landed.regions, landed.stores, landed.products).toDF(
        "stage", "rows_read", "rows_accepted", "rows_rejected")]
    regions, stores, products = (warehouse.read(f"dim_{n}") for n in ("regions", "stores", "products"))

    loads.append_new_facts(warehouse, landed.facts, regions, stores, products)
    ids = landed.facts.select("metric_id").distinct()
    report.append(_stage("fact_kpi_metrics", ids, ids.join(warehouse.read("fact_rejects"), "metric_id", "left_semi")))
    loads.load_price_changes(warehouse, landed.price_changes, products)
    report.append(_stage("pricing_changes", landed.price_changes, warehouse.read("pricing_rejects")))

    found = monitoring.run_detection(warehouse, warehouse.read("fact_kpi_metrics", loads.STORED_FACTS), stores, products,
                                     regions, as_of, now, config, assume_unique=True)
    warehouse.replace("anomaly_rejects", found["rejected"].withColumn("reason", F.when(F.expr("expected_value is null or actual_value is null"), "too_large").otherwise("undefined_deviation")))
    report.append(_stage("anomaly_log", found["anomalies"].select("kpi_type").union(found["rejected"].select("kpi_type")),
                         found["rejected"]))
    report.append(_stage("root_cause_drivers", found["drivers"], found["drivers"].limit(0)))

    log = warehouse.read("anomaly_log", ANOMALY_LOG)
    new = F.col("detection_date") == ntz_literal(now)
    told = drivers.anomaly_narratives(log.where(new), warehouse.read("root_cause_drivers", ROOT_CAUSE_DRIVERS))
    warehouse.replace("anomaly_log", log.where(~new).unionByName(told))
    warehouse.replace("run_report", reduce(DataFrame.unionByName, report))
    return warehouse.read("run_report", RUN_STAGES)
