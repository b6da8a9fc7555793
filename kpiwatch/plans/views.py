"""Publishing the reporting views to SQL users.

Views are session temp views over lazy DataFrames: nothing is materialized,
and a query against a view is optimized together with its definition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiwatch.operators import reports
from kpiwatch.plans import dashboard

VIEW_NAMES = (
    "vw_daily_kpi_summary", "vw_anomaly_dashboard", "vw_store_performance",
    "vw_product_performance", "vw_anomaly_trends",
)


def reporting_views(facts: DataFrame, stores: DataFrame, products: DataFrame, regions: DataFrame,
                    log: DataFrame, drivers: DataFrame, assume_unique: bool = False) -> dict:
    """The five reporting views as lazy DataFrames, by view name.

    Each fact view cuts the facts to its own columns before it removes copies.
    Copies change its sums but not its number of rows, so with
    ``assume_unique`` the rows of any feed can be counted.
    """
    return {
        "vw_daily_kpi_summary": reports.daily_kpi_summary(facts, assume_unique),
        "vw_anomaly_dashboard": dashboard.anomaly_dashboard(log, drivers),
        "vw_store_performance": reports.store_performance(facts, stores, regions, assume_unique),
        "vw_product_performance": reports.product_performance(facts, products, assume_unique),
        "vw_anomaly_trends": dashboard.anomaly_trends(log),
    }


def register_reporting_views(facts: DataFrame, stores: DataFrame, products: DataFrame, regions: DataFrame,
                             log: DataFrame, drivers: DataFrame, assume_unique: bool = False) -> DataFrame:
    """Register (or replace) the views; returns each view's name, column count and row count."""
    views = reporting_views(facts, stores, products, regions, log, drivers, assume_unique)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("view_name"), F.lit(len(df.columns)).alias("column_count"), "row_count")
        for name, df in reporting_views(facts, stores, products, regions, log, drivers, assume_unique=True).items()
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)


# The recent-anomalies read as SQL over the published dashboard view, with
# named parameters (the reporting procedure's SQL form).
RECENT_ANOMALIES_VIEW_SQL = """
SELECT * FROM vw_anomaly_dashboard
WHERE metric_date >= date_sub(CAST(:as_of AS DATE), :days_back)
ORDER BY metric_date DESC, severity DESC, anomaly_id ASC
"""


def recent_anomalies_sql(spark, as_of="2024-12-31", days_back: int = 30) -> DataFrame:
    """Dashboard rows dated on or after ``as_of - days_back``, read through the view.

    Needs ``register_reporting_views`` to have run in this session.
    """
    return spark.sql(RECENT_ANOMALIES_VIEW_SQL, args={"as_of": str(as_of), "days_back": int(days_back)})
