"""Daily KPI series, rolling baselines and anomaly flags.

The fact feed is reduced once to one row per date with the three KPI sums
(a partial aggregate per map task, then a shuffle of at most one row per date
per task), and only then turned into a long ``(kpi_type, metric_date, value)``
series.  The rolling statistics run over that small series: one window
partition per KPI holding one row per date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, IntegerType

from kpiwatch.config import KPI_TYPES, SENSITIVITY_THRESHOLDS, SEVERITY_FLOORS, DetectionConfig
from kpiwatch.functions.sql import DAILY_SERIES, SCORED_SERIES, SEVERITY, UNIQUE_FACTS
from kpiwatch.operators.facts import unique_facts

TOTAL = DecimalType(25, 2)


def daily_kpi_totals(facts: DataFrame, kpis=KPI_TYPES, assume_unique: bool = False) -> DataFrame:
    """``(kpi_type, metric_date, value)``: each KPI column summed per date.

    Margin is summed like the others, so it grows with the day's row count.
    Dates without facts have no rows.
    """
    kpis = list(kpis)
    base = unique_facts(facts, ["metric_date", *kpis], assume_unique)
    daily = base.groupBy("metric_date").agg(
        *[F.sum(k).cast(TOTAL).alias(k) for k in kpis]
    )
    return daily.unpivot("metric_date", kpis, "kpi_type", "value").select(
        "kpi_type", "metric_date", "value"
    )


def severity_of(abs_z: Column) -> Column:
    """critical / high / medium from inclusive floors on abs(z); low otherwise."""
    expr = None
    for name, floor in SEVERITY_FLOORS:
        expr = F.when(abs_z >= floor, name) if expr is None else expr.when(abs_z >= floor, name)
    return expr.otherwise("low")


def rolling_baseline(daily: DataFrame, config: DetectionConfig = DetectionConfig(),
                     by=("kpi_type",)) -> DataFrame:
    """Every point with its rolling mean, sample deviation and z-score.

    The window is the last ``config.window`` points of the series, the current
    point included; dates without facts are not filled.  Below
    ``config.min_periods`` points the statistics are null, and so is z when
    the deviation is 0.  Null values (a day whose KPI is null on every row)
    count as points but are skipped by the mean and deviation.  Also carries the window's exact decimal sum
    (``window_sum``) so that stored values can be rounded exactly.  The columns
    ``by`` name a series.
    """
    w = (
        Window.partitionBy(*by)
        .orderBy("metric_date")
        .rowsBetween(-(config.window - 1), Window.currentRow)
    )
    v = F.col("value").cast(DoubleType())
    enough = F.count(F.lit(1)).over(w) >= config.min_periods
    scored = daily.select(
        *by,
        "metric_date",
        "value",
        F.count(F.lit(1)).over(w).cast(IntegerType()).alias("n_obs"),
        F.count("value").over(w).alias("n_values"),
        F.when(enough, F.sum("value").over(w)).alias("window_sum"),
        F.when(enough, F.avg(v).over(w)).alias("rolling_mean"),
        F.when(enough, F.stddev_samp(v).over(w)).alias("rolling_std"),
    )
    z = F.when(
        F.col("rolling_std").isNotNull() & (F.col("rolling_std") != 0),
        (F.col("value").cast(DoubleType()) - F.col("rolling_mean")) / F.col("rolling_std"),
    )
    return scored.withColumn("z_score", z)


def _scored(facts: DataFrame, config: DetectionConfig, assume_unique: bool) -> DataFrame:
    daily = daily_kpi_totals(facts, config.kpis, assume_unique)
    return rolling_baseline(daily, config)


def flag(scored: DataFrame, threshold: float) -> DataFrame:
    """Points whose abs(z) is strictly above ``threshold``."""
    return scored.where(F.abs(F.col("z_score")) > F.lit(threshold))


def describe_anomalies(flagged: DataFrame) -> DataFrame:
    """Shape flagged points into the detector's result columns."""
    mean = F.col("rolling_mean")
    deviation = F.when(
        mean != 0, (F.col("value").cast(DoubleType()) - mean) / mean * F.lit(100.0)
    )
    return flagged.select(
        "kpi_type",
        "metric_date",
        F.col("value").alias("actual_value"),
        mean.alias("expected_value"),
        "rolling_std",
        "z_score",
        F.abs("z_score").alias("anomaly_score"),
        deviation.alias("deviation_percent"),
        severity_of(F.abs(F.col("z_score"))).alias("severity"),
    )


def detect_anomalies(facts: DataFrame, config: DetectionConfig = DetectionConfig(),
                     assume_unique: bool = False) -> DataFrame:
    """Days whose KPI total departs from its rolling baseline beyond the threshold."""
    return describe_anomalies(flag(_scored(facts, config, assume_unique), config.threshold))


def rolling_baseline_report(facts: DataFrame, config: DetectionConfig = DetectionConfig(),
                            assume_unique: bool = False) -> DataFrame:
    """Every point of every KPI series with its rolling statistics."""
    return _scored(facts, config, assume_unique).select(
        "kpi_type", "metric_date", "value", "n_obs", "rolling_mean", "rolling_std", "z_score"
    )


def sensitivity_sweep(facts: DataFrame, config: DetectionConfig = DetectionConfig(),
                      levels=SENSITIVITY_THRESHOLDS, assume_unique: bool = False) -> DataFrame:
    """How many points each sensitivity level flags, per KPI and severity.

    The points are scored once; each is paired with the levels whose threshold
    it exceeds, so lower thresholds flag supersets by construction.
    """
    lowest = min(levels.values())
    flagged = flag(_scored(facts, config, assume_unique), lowest).select(
        "kpi_type", F.abs("z_score").alias("abs_z")
    )
    level_rows = F.array(
        *[F.struct(F.lit(name).alias("sensitivity"), F.lit(float(t)).alias("threshold"))
          for name, t in levels.items()]
    )
    paired = flagged.select("kpi_type", "abs_z", F.explode(level_rows).alias("level")).where(
        F.col("abs_z") > F.col("level.threshold")
    )
    return paired.groupBy(
        F.col("level.sensitivity").alias("sensitivity"),
        "kpi_type",
        severity_of(F.col("abs_z")).alias("severity"),
    ).agg(F.count(F.lit(1)).alias("anomaly_count"))


# -- DuckDB statements of the results ----------------------------------------

DAILY_KPI_TOTALS_SQL = f"""
WITH {UNIQUE_FACTS}, {DAILY_SERIES}
SELECT kpi_type, metric_date, value FROM series
"""

ROLLING_BASELINE_SQL = f"""
WITH {UNIQUE_FACTS}, {DAILY_SERIES}, {SCORED_SERIES}
SELECT kpi_type, metric_date, value, CAST(n_obs AS INTEGER) AS n_obs, rolling_mean, rolling_std, z_score
FROM scored
"""

DETECT_ANOMALIES_SQL = f"""
WITH {UNIQUE_FACTS}, {DAILY_SERIES}, {SCORED_SERIES}
SELECT kpi_type, metric_date, value AS actual_value, rolling_mean AS expected_value, rolling_std,
       z_score, abs(z_score) AS anomaly_score,
       CASE WHEN rolling_mean <> 0 THEN (CAST(value AS DOUBLE) - rolling_mean) / rolling_mean * 100 END
         AS deviation_percent,
       {SEVERITY} AS severity
FROM scored WHERE abs(z_score) > 2.5
"""

SENSITIVITY_SWEEP_SQL = f"""
WITH {UNIQUE_FACTS}, {DAILY_SERIES}, {SCORED_SERIES}
SELECT l.sensitivity, s.kpi_type, {SEVERITY} AS severity, count(*) AS anomaly_count
FROM scored s JOIN (VALUES ('low', 3.0), ('medium', 2.5), ('high', 2.0)) AS l(sensitivity, t)
  ON abs(s.z_score) > l.t
GROUP BY ALL
"""
