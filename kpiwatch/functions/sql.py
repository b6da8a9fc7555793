"""Fragments of the DuckDB statements that state what queries return.

The statements are independent descriptions of each query's result, used to
test the Spark jobs; they run over the extracts registered as views under
their table names.
"""

# Facts with each repeated metric_id once (copies are identical rows).
UNIQUE_FACTS = "facts AS (SELECT DISTINCT * FROM fact_kpi_metrics)"

# The long daily KPI series over ``facts``.
DAILY_SERIES = """
daily AS (
  SELECT metric_date, sum(revenue) AS r, sum(profit) AS p, sum(margin) AS m
  FROM facts GROUP BY metric_date
),
series AS (
  SELECT 'revenue' AS kpi_type, metric_date, CAST(r AS DECIMAL(25,2)) AS value FROM daily
  UNION ALL SELECT 'profit', metric_date, CAST(p AS DECIMAL(25,2)) FROM daily
  UNION ALL SELECT 'margin', metric_date, CAST(m AS DECIMAL(25,2)) FROM daily
)"""

# Rolling 28-point statistics over ``series`` (at least 7 points).
SCORED_SERIES = """
win AS (
  SELECT kpi_type, metric_date, value,
         count(*) OVER w AS n_obs, count(value) OVER w AS n_val,
         sum(value) OVER w AS wsum,
         avg(CAST(value AS DOUBLE)) OVER w AS m,
         stddev_samp(CAST(value AS DOUBLE)) OVER w AS sd
  FROM series
  WINDOW w AS (PARTITION BY kpi_type ORDER BY metric_date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW)
),
scored AS (
  SELECT kpi_type, metric_date, value, n_obs, n_val,
         CASE WHEN n_obs >= 7 THEN wsum END AS wsum,
         CASE WHEN n_obs >= 7 THEN m END AS rolling_mean,
         CASE WHEN n_obs >= 7 THEN sd END AS rolling_std,
         CASE WHEN n_obs >= 7 AND sd <> 0 THEN (CAST(value AS DOUBLE) - m) / sd END AS z_score
  FROM win
)"""

SEVERITY = """CASE WHEN abs(z_score) >= 4 THEN 'critical' WHEN abs(z_score) >= 3 THEN 'high'
     WHEN abs(z_score) >= 2 THEN 'medium' ELSE 'low' END"""


def div_half_up(num: str, den: str, scale: int, precision: int = 25) -> str:
    """SQL for num / den rounded half away from zero, exactly, on integers."""
    a = f"CAST(({num}) * {10 ** (4 + scale)} AS HUGEINT)"
    b = f"CAST(({den}) * 10000 AS HUGEINT)"
    q = f"((2 * abs({a}) + abs({b})) // (2 * abs({b})))"
    signed = f"(CASE WHEN ({a} < 0) <> ({b} < 0) THEN -{q} ELSE {q} END)"
    return (f"(CASE WHEN {b} <> 0 THEN CAST(CAST({signed} AS DECIMAL(38,0)) * "
            f"CAST(0.{'0' * (scale - 1)}1 AS DECIMAL(18,{scale})) AS DECIMAL({precision},{scale})) END)")
