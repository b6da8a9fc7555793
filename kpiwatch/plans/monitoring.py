"""The monitoring run and its repair job.

``run_detection`` scores the trailing period, logs anomalies that are not
logged yet, attributes them and logs their drivers.  It is idempotent: the
new anomalies are keyed by (metric_date, kpi_type) against the log and the
drivers by anomaly_id against the driver table, so a rerun appends nothing
and a rerun after a crash between the two writes finishes the second one
(``repair_missing_drivers`` does the same for any logged anomaly).

New ids continue after the largest id in the table.  New anomalies are at most
one per KPI and day of the period, so one ordered pass numbers them; their
drivers are numbered in blocks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from kpiwatch.config import KPI_TYPES, DetectionConfig
from kpiwatch.functions.exact import div_half_up, ntz_literal
from kpiwatch.functions.sql import DAILY_SERIES, SCORED_SERIES, SEVERITY
from kpiwatch.functions.sql import div_half_up as sql_div_half_up
from kpiwatch.operators import attribution, detection
from kpiwatch.operators.attribution import driver_type_position, root_cause_base_sql
from kpiwatch.operators.facts import in_date_range, unique_facts
from kpiwatch.schemas import ANOMALY_LOG, ROOT_CAUSE_DRIVERS
from kpiwatch.sources.tables import conform
from kpiwatch.sources.warehouse import Warehouse

RUN_COLUMNS = (
    "anomaly_id", "detection_date", "metric_date", "kpi_type", "anomaly_score", "expected_value",
    "actual_value", "deviation_percent", "severity", "status",
)
# Fact columns a monitoring run reads.
RUN_FACT_COLUMNS = (
    "metric_date", "store_id", "product_id", "region_id", "revenue", "profit", "margin",
)
DRIVER_COLUMNS = (
    "driver_id", "anomaly_id", "driver_type", "driver_entity_id", "driver_entity_name",
    "contribution_percent", "impact_value",
)


# Anomalies whose drivers are numbered together.
ANOMALIES_PER_BLOCK = 10_000


def _kpi_position():
    expr = None
    for i, k in enumerate(KPI_TYPES, start=1):
        expr = F.when(F.col("kpi_type") == k, i) if expr is None else expr.when(F.col("kpi_type") == k, i)
    return expr


def _next_ids(df: DataFrame, existing_ids: DataFrame, id_col: str, order) -> DataFrame:
    """Number ``df``'s rows after the largest id in ``existing_ids`` (ordered by ``order``)."""
    base = existing_ids.agg(F.coalesce(F.max(id_col), F.lit(0)).cast(LongType()).alias("_base"))
    # ``df`` is the small set of a run's new rows; see the module docstring.
    w = Window.orderBy(*order)
    return df.crossJoin(base).withColumn(
        id_col, F.col("_base") + F.row_number().over(w).cast(LongType())
    ).drop("_base")


def period_bounds(as_of, period_days: int):
    end = dt.date.fromisoformat(str(as_of))
    return end - dt.timedelta(days=period_days), end


def score_period(facts: DataFrame, as_of, config: DetectionConfig,
                 assume_unique: bool = False) -> tuple[DataFrame, DataFrame]:
    """(period facts, scored daily series) for the trailing period ending ``as_of``."""
    start, end = period_bounds(as_of, config.period_days)
    period = in_date_range(facts, start, end)
    daily = detection.daily_kpi_totals(period, config.kpis, assume_unique)
    return period, detection.rolling_baseline(daily, config)


def log_rows(flagged: DataFrame, now) -> DataFrame:
    """Flagged points shaped as log rows, rounded exactly.

    The deviation is null when the mean is 0 or too near it, and so are values too large for the log.
    """
    n = F.col("n_values")
    return flagged.select(
        ntz_literal(now).alias("detection_date"),
        "metric_date", "kpi_type",
        F.round(F.col("z_score"), 4).cast(DecimalType(10, 4)).alias("anomaly_score"),
        div_half_up(F.col("window_sum"), n, 2).try_cast(DecimalType(15, 2)).alias("expected_value"),
        F.col("value").try_cast(DecimalType(15, 2)).alias("actual_value"),
        F.when(F.col("window_sum") != 0, div_half_up(
            (F.col("value") * n - F.col("window_sum")) * F.lit(100), F.col("window_sum"), 2,
        ).try_cast(DecimalType(10, 2))).alias("deviation_percent"),
        detection.severity_of(F.abs(F.col("z_score"))).alias("severity"),
        F.lit("new").alias("status"),
    )


def new_anomalies(scored: DataFrame, log: DataFrame, now,
                  config: DetectionConfig = DetectionConfig()) -> DataFrame:
    """Flagged points of ``scored`` not yet in ``log``, shaped as log rows.

    Rows with all values get the next anomaly ids; rows with an undefined
    deviation (a zero mean) or a value too large for the log keep a null id
    and are the run's rejects.
    """
    rows = log_rows(detection.flag(scored, config.threshold), now)
    fresh = rows.join(log.select("metric_date", "kpi_type"), ["metric_date", "kpi_type"], "left_anti")
    whole = F.expr("deviation_percent is not null and expected_value is not null and actual_value is not null")
    accepted = fresh.where(whole)
    rejected = fresh.where(~whole).withColumn("anomaly_id", F.lit(None).cast(LongType()))
    with_ids = _next_ids(accepted, log, "anomaly_id", [F.col("metric_date"), _kpi_position()])
    return with_ids.select(*RUN_COLUMNS).unionByName(rejected.select(*RUN_COLUMNS))


def rounded_drivers(candidates: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Attribution candidates matched to anomaly ids, rounded as the driver table stores them."""
    matched = candidates.join(
        anomalies.select("anomaly_id", "kpi_type", "metric_date"), ["kpi_type", "metric_date"], "inner"
    )
    contribution = F.when(F.col("total_x") == 0, F.lit(0).cast(DecimalType(10, 2))).otherwise(
        # Null when the total is so near zero that the column can't hold the share.
        div_half_up(F.col("impact_x") * F.lit(100), F.col("total_x"), 2).try_cast(DecimalType(10, 2))
    )
    return matched.select(
        "anomaly_id", "driver_type", "driver_entity_id", "driver_entity_name",
        contribution.alias("contribution_percent"),
        F.round(F.col("impact_value"), 2).try_cast(DecimalType(15, 2)).alias("impact_value"),
        "driver_rank",
    )


def driver_rows(candidates: DataFrame, anomalies: DataFrame, existing_drivers: DataFrame, now=None) -> DataFrame:
    """Attribution candidates as rows of the driver table, with new driver ids.

    Ids continue after the largest in use, in the order of anomaly, driver
    type and rank.  Rows are numbered within blocks of anomalies, each block
    after the rows of those before it, so no task has to sort them all.
    """
    found = rounded_drivers(candidates, anomalies).withColumn(
        "block", F.floor(F.col("anomaly_id") / ANOMALIES_PER_BLOCK)).checkpoint()
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = found.groupBy("block").agg(F.count(F.lit(1)).alias("n")).select(
        "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    last = existing_drivers.agg(F.coalesce(F.max("driver_id"), F.lit(0)).alias("last"))
    within = Window.partitionBy("block").orderBy(
        "anomaly_id", driver_type_position(F.col("driver_type")), "driver_rank")
    out = found.join(blocks, "block").crossJoin(last).withColumn(
        "driver_id", (F.col("last") + F.col("before") + F.row_number().over(within)).cast(LongType())
    ).select(*DRIVER_COLUMNS)
    if now is not None:
        out = out.withColumn("created_at", ntz_literal(now))
    return out


def run_detection(warehouse: Warehouse, facts: DataFrame, stores: DataFrame, products: DataFrame,
                  regions: DataFrame, as_of="2024-12-31", now=None,
                  config: DetectionConfig = DetectionConfig(), assume_unique: bool = False) -> dict:
    """One monitoring run against the warehouse's anomaly_log and root_cause_drivers.

    The period's facts are de-duplicated and staged once; the daily series
    and the member-day sums of attribution both read that snapshot.  The
    scored series (one row per KPI and date) and the run's new rows are
    staged as small tables too, so every later step reads them instead of
    recomputing them, and the log is never appended to by a job that reads
    it.  Returns ``{"anomalies", "drivers",
    "rejected", "summary"}`` read back from what the run wrote.  Pass
    ``assume_unique=True`` when ``facts`` is the warehouse fact table written
    by the ingest (one row per metric_id): the de-duplication shuffles are
    skipped and the period prunes month partitions.
    """
    if now is None:
        now = dt.datetime.combine(dt.date.fromisoformat(str(as_of)) + dt.timedelta(days=1), dt.time())
    if not assume_unique:
        # Stage the period's facts once, de-duplicated: scoring and
        # attribution both read this snapshot, so the feed is scanned and
        # shuffled once and both passes see exactly the same rows.
        start, end = period_bounds(as_of, config.period_days)
        staged_facts = warehouse.replace("run_facts", unique_facts(in_date_range(facts, start, end), RUN_FACT_COLUMNS))
        facts, assume_unique = warehouse.read("run_facts"), True
    else:
        staged_facts = None
    period, scored = score_period(facts, as_of, config, assume_unique)
    warehouse.replace("run_scored", scored)
    scored = warehouse.read("run_scored")
    if scored.limit(1).count() == 0:
        raise ValueError(f"no facts in the {config.period_days} days up to {as_of}")

    log = warehouse.read("anomaly_log")
    warehouse.replace("run_flagged", new_anomalies(scored, log, now, config))
    flagged = warehouse.read("run_flagged")
    staged = flagged.where(F.col("anomaly_id").isNotNull())
    warehouse.append("anomaly_log", conform(staged, ANOMALY_LOG))

    # Taken from the log, so that a rerun also finishes the anomalies of a run
    # that stopped before its drivers were written.
    drivers = warehouse.read("root_cause_drivers")
    todo = (warehouse.read("anomaly_log", ANOMALY_LOG).where(F.col("detection_date") == ntz_literal(now))
            .select("anomaly_id", "kpi_type", "metric_date")
            .join(drivers.select("anomaly_id"), "anomaly_id", "left_anti"))
    daily = scored.select("kpi_type", "metric_date", "value")
    cand = attribution.root_cause_candidates(period, daily, todo, stores, products, regions, config,
                                             assume_unique=assume_unique)
    warehouse.replace("run_drivers", driver_rows(cand, todo, drivers, now))
    run_drivers = warehouse.read("run_drivers")
    warehouse.append("root_cause_drivers", conform(run_drivers, ROOT_CAUSE_DRIVERS))
    if staged_facts:
        warehouse.discard(staged_facts)
    return {
        "anomalies": staged,
        "drivers": run_drivers,
        "rejected": flagged.where(F.col("anomaly_id").isNull()),
        "summary": staged.rollup("kpi_type").agg(F.count(F.lit(1)).alias("anomaly_count")),
    }


def repair_missing_drivers(warehouse: Warehouse, facts: DataFrame, stores: DataFrame,
                           products: DataFrame, regions: DataFrame, now=None,
                           config: DetectionConfig = DetectionConfig()) -> DataFrame:
    """Append drivers for logged anomalies that have none; returns the appended rows.

    The facts around those anomalies are read once and reduced to sums per
    member and day, which also give the days' totals.  Only members large
    enough to explain an anomaly are compared with it.
    """
    log = warehouse.read("anomaly_log")
    drivers = warehouse.read("root_cause_drivers")
    todo = log.select("anomaly_id", "kpi_type", "metric_date").join(
        drivers.select("anomaly_id"), "anomaly_id", "left_anti")
    sums = attribution.member_day_sums(attribution.facts_in_windows(facts, todo, config.lookback_days), config.kpis,
                                       with_totals=True)
    staged_sums = warehouse.replace("member_days", sums)
    sums = warehouse.read("member_days", sums.schema)
    daily = attribution.day_totals(sums, config.kpis)
    staged_pairs = warehouse.replace("large_members", attribution.large_members(sums, daily, todo, config))
    changes = attribution.member_changes(sums, daily, todo, config, among=warehouse.read("large_members"))
    found = attribution.strongest_members(changes, attribution.member_names(stores, products, regions), config)
    rows = driver_rows(found, todo, drivers)
    stamp = ntz_literal(now) if now is not None else F.localtimestamp()
    warehouse.replace("repair_drivers", rows.withColumn("created_at", stamp))
    warehouse.discard(staged_sums)
    warehouse.discard(staged_pairs)
    staged = warehouse.read("repair_drivers")
    warehouse.append("root_cause_drivers", conform(staged, ROOT_CAUSE_DRIVERS))
    return staged.select(*DRIVER_COLUMNS)


# -- DuckDB statements of the results ----------------------------------------
RUN_DETECTION_SQL = f"""
WITH facts AS (
  SELECT DISTINCT * FROM fact_kpi_metrics
  WHERE metric_date BETWEEN DATE '2024-12-31' - 90 AND DATE '2024-12-31'
), {DAILY_SERIES}, {SCORED_SERIES},
flagged AS (
  SELECT * FROM scored WHERE abs(z_score) > 2.5
    AND NOT EXISTS (SELECT 1 FROM anomaly_log l WHERE l.metric_date = scored.metric_date
                                               AND l.kpi_type = scored.kpi_type)
    AND wsum <> 0
)
SELECT (SELECT coalesce(max(anomaly_id), 0) FROM anomaly_log)
         + row_number() OVER (ORDER BY metric_date,
             CASE kpi_type WHEN 'revenue' THEN 1 WHEN 'profit' THEN 2 ELSE 3 END) AS anomaly_id,
       TIMESTAMP '2025-01-01 00:00:00' AS detection_date, metric_date, kpi_type,
       CAST(round(z_score, 4) AS DECIMAL(10,4)) AS anomaly_score,
       {sql_div_half_up('wsum', 'n_val', 2, 15)} AS expected_value,
       CAST(value AS DECIMAL(15,2)) AS actual_value,
       {sql_div_half_up('(value * n_val - wsum) * 100', 'wsum', 2, 10)} AS deviation_percent,
       {SEVERITY} AS severity, 'new' AS status
FROM flagged
"""

_MISSING = """SELECT DISTINCT kpi_type, metric_date FROM anomaly_log l
  WHERE NOT EXISTS (SELECT 1 FROM root_cause_drivers d WHERE d.anomaly_id = l.anomaly_id)"""

REPAIR_MISSING_DRIVERS_SQL = root_cause_base_sql(_MISSING) + f""",
f AS (
  SELECT *, anomaly_value - normal_sum AS impact, day_total - base_total AS total,
         CASE WHEN day_total - base_total = 0 THEN 0.0
              ELSE CAST(anomaly_value - normal_sum AS DOUBLE) / CAST(day_total - base_total AS DOUBLE) * 100 END AS pct
  FROM c
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY kpi_type, d, driver_type ORDER BY abs(pct) DESC, member_id) AS rk
  FROM f WHERE abs(pct) >= 2.0
),
m AS (
  SELECT l.anomaly_id, r.* FROM r JOIN anomaly_log l ON l.kpi_type = r.kpi_type AND l.metric_date = r.d
  WHERE r.rk <= 5 AND NOT EXISTS (SELECT 1 FROM root_cause_drivers x WHERE x.anomaly_id = l.anomaly_id)
)
SELECT (SELECT coalesce(max(driver_id), 0) FROM root_cause_drivers)
         + row_number() OVER (ORDER BY anomaly_id,
             CASE driver_type WHEN 'store' THEN 1 WHEN 'product' THEN 2 WHEN 'region' THEN 3 END, rk) AS driver_id,
       anomaly_id, driver_type, member_id AS driver_entity_id, name AS driver_entity_name,
       CASE WHEN total = 0 THEN CAST(0 AS DECIMAL(10,2)) ELSE {sql_div_half_up('impact * 100', 'total', 2, 10)} END
         AS contribution_percent,
       CAST(impact AS DECIMAL(15,2)) AS impact_value
FROM m
"""
