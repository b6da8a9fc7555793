"""The reports as SQL views and table functions that every session of an application can query.

Definitions are SQL text over the tables' folders, kept in the catalog, so each
query reads what the folders hold at that time, and its filters and columns reach the
scan.  ``kpi_data(start, end)`` and ``recent_anomalies(days_back, as_of)`` take their
arguments in plain SQL::

    SELECT category, sum(revenue) FROM kpi_data(DATE'2024-12-01', DATE'2024-12-31') GROUP BY category
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

_MEASURES = """CAST(sum(revenue) AS DECIMAL(25,2)) AS revenue, CAST(sum(profit) AS DECIMAL(25,2)) AS profit,
       CAST(sum(margin) AS DOUBLE) / count(margin) AS avg_margin, sum(units_sold) AS units_sold"""

#: Views by name; {table} stands for a table's folder.
VIEWS = {
    "daily_kpi_summary": """
SELECT metric_date, CAST(sum(revenue) AS DECIMAL(25,2)) AS total_revenue, CAST(sum(profit) AS DECIMAL(25,2)) AS total_profit,
       CAST(sum(margin) AS DOUBLE) / count(margin) AS avg_margin, sum(units_sold) AS total_units,
       count(DISTINCT store_id) AS active_stores, count(DISTINCT product_id) AS products_sold,
       count(*) AS transaction_count
FROM (SELECT DISTINCT metric_id, metric_date, store_id, product_id, revenue, profit, margin, units_sold
      FROM {fact_kpi_metrics})
GROUP BY metric_date""",
    "store_performance": f"""
SELECT f.store_id, any_value(store_name) AS store_name, any_value(store_type) AS store_type, region_name, metric_date,
       {_MEASURES}
FROM (SELECT DISTINCT metric_id, metric_date, store_id, region_id, revenue, profit, margin, units_sold
      FROM {{fact_kpi_metrics}}) f
JOIN (SELECT store_id, store_name, store_type FROM {{dim_stores}}) s ON s.store_id = f.store_id
JOIN {{dim_regions}} r ON r.region_id = f.region_id
GROUP BY f.store_id, region_name, metric_date""",
    "product_performance": f"""
SELECT f.product_id, any_value(product_name) AS product_name, any_value(category) AS category,
       any_value(subcategory) AS subcategory, metric_date, {_MEASURES}
FROM (SELECT DISTINCT metric_id, metric_date, product_id, revenue, profit, margin, units_sold FROM {{fact_kpi_metrics}}) f
JOIN {{dim_products}} p ON p.product_id = f.product_id
GROUP BY f.product_id, metric_date""",
    "anomaly_trends": """
SELECT year(metric_date) AS year, month(metric_date) AS month, kpi_type, severity, status, count(*) AS anomaly_count,
       CAST(sum(abs(deviation_percent)) AS DOUBLE) / count(deviation_percent) AS avg_deviation,
       count_if(status = 'resolved') AS resolved_count,
       CAST(sum(datediff(resolved_date, detection_date)) FILTER (WHERE status = 'resolved')
            div nullif(count(resolved_date) FILTER (WHERE status = 'resolved'), 0) AS INT) AS avg_resolution_days
FROM {anomaly_log}
GROUP BY year(metric_date), month(metric_date), kpi_type, severity, status""",
    "anomaly_dashboard": """
SELECT l.anomaly_id, detection_date, metric_date, kpi_type, severity, status, expected_value, actual_value,
       deviation_percent, anomaly_score, assigned_to, narrative, resolved_date,
       array_join(lines.line, '; ') AS root_causes, lines[0].driver_entity_name AS primary_driver,
       lines[0].contribution_percent AS primary_contribution
FROM {anomaly_log} l LEFT JOIN (
  SELECT anomaly_id, sort_array(collect_list(named_struct(
           'place', -abs(contribution_percent), 'driver_id', driver_id, 'driver_entity_name', driver_entity_name,
           'contribution_percent', contribution_percent,
           'line', concat(driver_type, ': ', driver_entity_name, ' (',
                          CAST(CAST(round(contribution_percent, 1) AS DECIMAL(10,2)) AS STRING), '%)')))) AS lines
  FROM {root_cause_drivers} GROUP BY anomaly_id
) d ON d.anomaly_id = l.anomaly_id""",
}

#: Table functions by name: parameters, and the query they return.
FUNCTIONS = {
    "kpi_data": ("start_date DATE, end_date DATE", """
SELECT f.*, store_name, store_type, product_name, category, region_name
FROM (SELECT DISTINCT metric_id, metric_date, store_id, product_id, region_id, revenue, profit, margin, units_sold
      FROM {fact_kpi_metrics} WHERE metric_date BETWEEN kpi_data.start_date AND kpi_data.end_date) f
LEFT JOIN (SELECT store_id, store_name, store_type FROM {dim_stores}) s ON s.store_id = f.store_id
LEFT JOIN (SELECT product_id, product_name, category FROM {dim_products}) p ON p.product_id = f.product_id
LEFT JOIN (SELECT region_id, region_name FROM {dim_regions}) r ON r.region_id = f.region_id"""),
    "recent_anomalies": ("days_back INT, as_of DATE", """
SELECT * FROM anomaly_dashboard
WHERE metric_date >= date_sub(recent_anomalies.as_of, recent_anomalies.days_back)"""),
}


def publish_sql_reports(spark: SparkSession, folders: dict[str, str]) -> list[str]:
    """Create or replace all views and functions over the Parquet ``folders`` of the tables; returns their names.

    They go to the session's current database.  SQL cuts no rows' order into a view: sort what you read.
    """
    tables = {name: f"parquet.`{path}`" for name, path in folders.items()}
    for name, query in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query.format(**tables)}")
    for name, (parameters, query) in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE FUNCTION {name}({parameters}) RETURNS TABLE RETURN {query.format(**tables)}")
    return [*VIEWS, *FUNCTIONS]


def count_published(spark: SparkSession, examples: dict[str, str]) -> DataFrame:
    """How many rows each published name gives; ``examples`` has the arguments of the functions."""
    def rows(name: str) -> DataFrame:
        source = f"{name}({examples[name]})" if name in FUNCTIONS else name
        return spark.sql(f"SELECT '{name}' AS object_name, {name in FUNCTIONS} AS takes_arguments, count(*) AS row_count"
                         f" FROM {source}")
    return reduce(DataFrame.unionByName, map(rows, [*VIEWS, *FUNCTIONS]))
