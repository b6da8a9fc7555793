"""The monitoring dashboard's tables, read from the anomaly log and drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

from kpiwatch.functions.exact import mean_of, ntz_literal
from kpiwatch.functions.sql import DAILY_SERIES, UNIQUE_FACTS
from kpiwatch.operators.detection import daily_kpi_totals
from kpiwatch.operators.drivers import PRIMARY_DRIVER_SQL, ROOT_CAUSE_TEXT_SQL, driver_summaries
from kpiwatch.operators.facts import in_date_range, unique_facts

DASHBOARD_COLUMNS = (
    "anomaly_id", "detection_date", "metric_date", "kpi_type", "severity", "status",
    "expected_value", "actual_value", "deviation_percent", "anomaly_score", "assigned_to",
    "narrative", "resolved_date", "root_causes", "primary_driver", "primary_contribution",
)

# Severities from the most to the least severe.
SEVERITY_ORDER = ("critical", "high", "medium", "low")


def anomaly_dashboard(log: DataFrame, drivers: DataFrame) -> DataFrame:
    """Every log row with its root-cause line and primary driver (null without drivers)."""
    summaries = driver_summaries(drivers).drop("primary_driver_id")
    return log.join(summaries, "anomaly_id", "left").select(*DASHBOARD_COLUMNS)


def _by_recency(df: DataFrame) -> DataFrame:
    # Severity compares as text, descending: medium, low, high, critical.
    return df.orderBy(F.col("metric_date").desc(), F.col("severity").desc(), F.col("anomaly_id").asc())


def recent_anomalies(log: DataFrame, drivers: DataFrame, as_of="2024-12-31", days_back: int = 30) -> DataFrame:
    """Dashboard rows dated on or after ``as_of - days_back``, newest first."""
    cutoff = F.date_sub(F.lit(as_of).cast("date"), days_back)
    recent_log = log.where(F.col("metric_date") >= cutoff)
    return _by_recency(anomaly_dashboard(recent_log, drivers))


def recent_anomaly_log(log: DataFrame, now, days: int = 30) -> DataFrame:
    """Log rows whose date, taken as its midnight, is at or after ``now - days``."""
    cutoff = ntz_literal(now) - F.expr(f"INTERVAL {int(days)} DAYS")
    rows = log.where(F.col("metric_date").cast("timestamp_ntz") >= cutoff).select(
        "anomaly_id", "metric_date", "kpi_type", "severity", "deviation_percent",
        "actual_value", "expected_value", "anomaly_score",
    )
    return _by_recency(rows)


def slice_anomalies(log: DataFrame, start=None, end=None, kpi_types=None, severities=None) -> DataFrame:
    """The dashboard slicers; an absent parameter does not filter."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("metric_date") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("metric_date") <= F.lit(end).cast("date"))
    if kpi_types is not None:
        cond = cond & F.col("kpi_type").isin(list(kpi_types))
    if severities is not None:
        cond = cond & F.col("severity").isin(list(severities))
    return log.where(cond).select(
        "anomaly_id", "detection_date", "metric_date", "kpi_type", "severity", "status",
        "anomaly_score", "expected_value", "actual_value", "deviation_percent",
    )


def anomaly_trends(log: DataFrame) -> DataFrame:
    """Monthly counts, mean absolute deviation and resolution speed."""
    resolved = F.col("status") == "resolved"
    days = F.when(
        resolved & F.col("resolved_date").isNotNull(),
        F.datediff(F.to_date("resolved_date"), F.to_date("detection_date")),
    )
    agg = log.groupBy(
        F.year("metric_date").alias("year"), F.month("metric_date").alias("month"),
        "kpi_type", "severity", "status",
    ).agg(
        F.count(F.lit(1)).alias("anomaly_count"),
        mean_of(F.abs(F.col("deviation_percent"))).alias("avg_deviation"),
        F.count(F.when(resolved, F.lit(1))).alias("resolved_count"),
        F.sum(days).alias("_days"),
        F.count(days).alias("_n"),
    )
    # Integer average truncated toward zero; null when no resolved row has a date.
    avg_days = F.when(F.col("_n") > 0, F.expr("_days div _n")).cast(IntegerType())
    return agg.select(
        "year", "month", "kpi_type", "severity", "status", "anomaly_count",
        "avg_deviation", "resolved_count", avg_days.alias("avg_resolution_days"),
    )


def anomalies_by_severity(log: DataFrame) -> DataFrame:
    """Counts per (kpi_type, severity) plus per severity over all KPIs (kpi_type null)."""
    rolled = log.rollup("severity", "kpi_type").agg(
        F.count(F.lit(1)).alias("anomaly_count"), F.grouping_id().alias("_g")
    )
    return rolled.where(F.col("_g") < 3).select("kpi_type", "severity", "anomaly_count")


def anomalies_by_kpi(log: DataFrame) -> DataFrame:
    """Count per kpi_type and the total (kpi_type null)."""
    return log.rollup("kpi_type").agg(F.count(F.lit(1)).alias("anomaly_count"))


def kpi_cards(facts: DataFrame, log: DataFrame, start="2023-01-01", end="2024-12-31",
              assume_unique: bool = False) -> DataFrame:
    """One row of headline numbers for a date range."""
    f = unique_facts(in_date_range(facts, start, end), ["revenue", "profit", "margin"], assume_unique)
    totals = f.agg(
        F.sum("revenue").cast(DecimalType(25, 2)).alias("total_revenue"),
        F.sum("profit").cast(DecimalType(25, 2)).alias("total_profit"),
        mean_of("margin").alias("avg_margin"),
    )
    count = in_date_range(log, start, end).agg(F.count(F.lit(1)).alias("anomaly_count"))
    # Both sides are single-row global aggregates.
    return totals.crossJoin(count)


def kpi_trend_with_anomalies(facts: DataFrame, log: DataFrame, assume_unique: bool = False) -> DataFrame:
    """The daily KPI series with the logged anomalies marked on it."""
    rank = F.when(F.col("severity") == "critical", 1).when(F.col("severity") == "high", 2) \
        .when(F.col("severity") == "medium", 3).when(F.col("severity") == "low", 4)
    marks = log.groupBy("kpi_type", "metric_date").agg(
        F.count(F.lit(1)).alias("log_rows"),
        F.min(F.struct(F.coalesce(rank, F.lit(5)).alias("r"), F.col("severity").alias("s"))).alias("top"),
    )
    series = daily_kpi_totals(facts, assume_unique=assume_unique)
    joined = series.join(marks, ["kpi_type", "metric_date"], "left")
    log_rows = F.coalesce(F.col("log_rows"), F.lit(0)).cast("bigint")
    return joined.select(
        "kpi_type", "metric_date", "value",
        (log_rows > 0).alias("is_anomaly"),
        log_rows.alias("log_rows"),
        F.col("top.s").alias("top_severity"),
    )


def triage_workload(log: DataFrame, as_of="2024-12-31") -> DataFrame:
    """Per assignee (null: unassigned): anomalies by triage state and the age of open ones.

    Open means status new, investigating or null.  Age is whole days from the
    detection date to ``as_of``.
    """
    status = F.col("status")
    is_open = status.isNull() | status.isin("new", "investigating")
    age = F.datediff(F.lit(as_of).cast("date"), F.to_date("detection_date"))
    return log.groupBy("assigned_to").agg(
        F.count(F.when(is_open, F.lit(1))).alias("open_count"),
        F.count(F.when(status == "investigating", F.lit(1))).alias("investigating_count"),
        F.count(F.when(status == "resolved", F.lit(1))).alias("resolved_count"),
        F.count(F.when(status == "false_positive", F.lit(1))).alias("false_positive_count"),
        F.min(F.when(is_open, F.col("metric_date"))).alias("oldest_open_date"),
        mean_of(F.when(is_open, age)).alias("mean_open_age_days"),
    )


# -- DuckDB statements of the results ----------------------------------------
_DASHBOARD_BODY = f"""
summ AS (
  SELECT t.anomaly_id, t.root_causes, p.primary_driver, p.primary_contribution
  FROM ({ROOT_CAUSE_TEXT_SQL}) t JOIN ({PRIMARY_DRIVER_SQL}) p USING (anomaly_id)
)"""

ANOMALY_DASHBOARD_SQL = f"""
WITH {_DASHBOARD_BODY}
SELECT l.anomaly_id, l.detection_date, l.metric_date, l.kpi_type, l.severity, l.status, l.expected_value,
       l.actual_value, l.deviation_percent, l.anomaly_score, l.assigned_to, l.narrative, l.resolved_date,
       s.root_causes, s.primary_driver, s.primary_contribution
FROM anomaly_log l LEFT JOIN summ s USING (anomaly_id)
"""

RECENT_ANOMALIES_SQL = f"""
SELECT * FROM ({ANOMALY_DASHBOARD_SQL})
WHERE metric_date >= DATE '2024-12-31' - 30
ORDER BY metric_date DESC, severity DESC, anomaly_id ASC
"""

RECENT_ANOMALY_LOG_SQL = """
SELECT anomaly_id, metric_date, kpi_type, severity, deviation_percent, actual_value, expected_value, anomaly_score
FROM anomaly_log
WHERE CAST(metric_date AS TIMESTAMP) >= TIMESTAMP '2024-12-31 12:00:00' - INTERVAL 30 DAY
ORDER BY metric_date DESC, severity DESC, anomaly_id ASC
"""

SLICE_ANOMALIES_SQL = """
SELECT anomaly_id, detection_date, metric_date, kpi_type, severity, status, anomaly_score, expected_value,
       actual_value, deviation_percent
FROM anomaly_log
"""

ANOMALY_TRENDS_SQL = """
SELECT CAST(year(metric_date) AS INTEGER) AS year, CAST(month(metric_date) AS INTEGER) AS month,
       kpi_type, severity, status, count(*) AS anomaly_count,
       avg(abs(CAST(deviation_percent AS DOUBLE))) AS avg_deviation,
       count(*) FILTER (WHERE status = 'resolved') AS resolved_count,
       CAST(trunc(avg(date_diff('day', CAST(detection_date AS DATE), CAST(resolved_date AS DATE)))
                  FILTER (WHERE status = 'resolved' AND resolved_date IS NOT NULL)) AS INTEGER)
         AS avg_resolution_days
FROM anomaly_log GROUP BY ALL
"""

ANOMALIES_BY_SEVERITY_SQL = """
SELECT kpi_type, severity, count(*) AS anomaly_count FROM anomaly_log GROUP BY kpi_type, severity
UNION ALL
SELECT NULL, severity, count(*) FROM anomaly_log GROUP BY severity
"""

ANOMALIES_BY_KPI_SQL = """
SELECT kpi_type, count(*) AS anomaly_count FROM anomaly_log GROUP BY kpi_type
UNION ALL SELECT NULL, count(*) FROM anomaly_log
"""

KPI_CARDS_SQL = f"""
WITH {UNIQUE_FACTS}
SELECT CAST(sum(revenue) AS DECIMAL(25,2)) AS total_revenue, CAST(sum(profit) AS DECIMAL(25,2)) AS total_profit,
       avg(CAST(margin AS DOUBLE)) AS avg_margin,
       (SELECT count(*) FROM anomaly_log WHERE metric_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31')
         AS anomaly_count
FROM facts WHERE metric_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
"""

KPI_TREND_WITH_ANOMALIES_SQL = f"""
WITH {UNIQUE_FACTS}, {DAILY_SERIES},
marks AS (
  SELECT kpi_type, metric_date, count(*) AS log_rows,
         min(CASE severity WHEN 'critical' THEN 1 WHEN 'high' THEN 2 WHEN 'medium' THEN 3
                           WHEN 'low' THEN 4 ELSE 5 END) AS r
  FROM anomaly_log GROUP BY ALL
)
SELECT s.kpi_type, s.metric_date, s.value, coalesce(m.log_rows, 0) > 0 AS is_anomaly,
       coalesce(m.log_rows, 0) AS log_rows,
       CASE m.r WHEN 1 THEN 'critical' WHEN 2 THEN 'high' WHEN 3 THEN 'medium' WHEN 4 THEN 'low' END
         AS top_severity
FROM series s LEFT JOIN marks m USING (kpi_type, metric_date)
"""

TRIAGE_WORKLOAD_SQL = """
SELECT assigned_to,
       count(*) FILTER (WHERE status IS NULL OR status IN ('new', 'investigating')) AS open_count,
       count(*) FILTER (WHERE status = 'investigating') AS investigating_count,
       count(*) FILTER (WHERE status = 'resolved') AS resolved_count,
       count(*) FILTER (WHERE status = 'false_positive') AS false_positive_count,
       min(metric_date) FILTER (WHERE status IS NULL OR status IN ('new', 'investigating')) AS oldest_open_date,
       avg(CAST(date_diff('day', CAST(detection_date AS DATE), DATE '2024-12-31') AS DOUBLE))
         FILTER (WHERE status IS NULL OR status IN ('new', 'investigating')) AS mean_open_age_days
FROM anomaly_log GROUP BY assigned_to
"""
