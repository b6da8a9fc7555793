"""The reporting layer: daily summary, store and product performance, rankings.

Joins to dimensions come *after* the facts are aggregated to the report's
grain, so the join sees one row per (member, date) instead of one per sale
line, and a hot member (the web storefront) is pre-combined map-side rather
than skewing a join partition.  Means are carried as (sum, count) through the
pre-aggregation and divided at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, LongType

from kpiwatch.functions.exact import div_half_up, mean_of
from kpiwatch.functions.formatting import currency_whole, grouped_integer, percent_text
from kpiwatch.functions.sql import UNIQUE_FACTS, div_half_up as sql_div_half_up
from kpiwatch.operators.facts import unique_facts

TOTAL = DecimalType(25, 2)


def _measures():
    return [
        F.sum("revenue").cast(TOTAL).alias("revenue"),
        F.sum("profit").cast(TOTAL).alias("profit"),
        F.sum("margin").alias("margin_sum"),
        F.count("margin").alias("margin_n"),
        F.sum("units_sold").cast(LongType()).alias("units_sold"),
    ]


def _remeasure():
    return [
        F.sum("revenue").cast(TOTAL).alias("revenue"),
        F.sum("profit").cast(TOTAL).alias("profit"),
        F.sum("margin_sum").alias("margin_sum"),
        F.sum("margin_n").alias("margin_n"),
        F.sum("units_sold").cast(LongType()).alias("units_sold"),
    ]


def _mean(sum_col: str = "margin_sum", n_col: str = "margin_n"):
    return F.when(F.col(n_col) > 0, F.col(sum_col).cast(DoubleType()) / F.col(n_col).cast(DoubleType()))


def daily_kpi_summary(facts: DataFrame, assume_unique: bool = False) -> DataFrame:
    """One row per date: sums, mean margin, units, distinct stores and products, rows.

    Stores are counted from their day sums.  Products are counted on the side, from
    their dates alone: two distinct counts in one aggregation would triple its rows.
    """
    f = unique_facts(facts, ["metric_date", "store_id", "revenue", "profit", "margin", "units_sold"], assume_unique)
    products = facts.select("metric_date", "product_id").distinct().groupBy("metric_date").agg(
        F.count("product_id").alias("products_sold"))
    by_store = f.groupBy("metric_date", "store_id").agg(
        *[F.sum(c).alias(c) for c in ("revenue", "profit", "margin", "units_sold")],
        F.count("margin").alias("margins"), F.count(F.lit(1)).alias("facts"))
    margin = F.sum("margin").cast(DoubleType()) / F.nullif(F.sum("margins"), F.lit(0)).cast(DoubleType())
    return by_store.groupBy("metric_date").agg(
        F.sum("revenue").cast(TOTAL).alias("total_revenue"),
        F.sum("profit").cast(TOTAL).alias("total_profit"),
        margin.alias("avg_margin"),
        F.sum("units_sold").cast(LongType()).alias("total_units"),
        F.count("store_id").alias("active_stores"),
        F.sum("facts").alias("transaction_count"),
    ).join(products, "metric_date").select(
        "metric_date", "total_revenue", "total_profit", "avg_margin", "total_units", "active_stores", "products_sold",
        "transaction_count")


def latest_days(facts: DataFrame, n: int = 7, assume_unique: bool = False) -> DataFrame:
    """The daily summary of the ``n`` latest dates; only their facts are de-duplicated and summed."""
    return daily_kpi_summary(_of_latest_dates(facts, n), assume_unique).orderBy(F.col("metric_date").desc())


def _of_latest_dates(facts: DataFrame, n: int) -> DataFrame:
    """The facts of the ``n`` latest dates (at most ``n`` rows are broadcast)."""
    dates = facts.select("metric_date").distinct().orderBy(F.col("metric_date").desc()).limit(n)
    return facts.join(F.broadcast(dates), "metric_date", "left_semi")


def approx_daily_activity(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Daily distinct stores and products by HyperLogLog++.

    Distinct counts are unchanged by repeated rows, so this skips the
    metric_id de-duplication and its shuffle: one scan, a map-side sketch per
    (task, date) and a tiny merge.  ``rsd=0.01`` keeps a 5 % error beyond five
    standard errors.
    """
    return facts.groupBy("metric_date").agg(
        F.approx_count_distinct("store_id", rsd).alias("active_stores_est"),
        F.approx_count_distinct("product_id", rsd).alias("products_sold_est"),
    )


def store_performance(facts: DataFrame, stores: DataFrame, regions: DataFrame,
                      assume_unique: bool = False) -> DataFrame:
    """Daily measures per store and the region its facts were booked to."""
    f = unique_facts(
        facts, ["metric_date", "store_id", "region_id", "revenue", "profit", "margin", "units_sold"],
        assume_unique,
    )
    pre = f.groupBy("store_id", "region_id", "metric_date").agg(*_measures())
    joined = (
        pre.join(stores.select("store_id", "store_name", "store_type"), "store_id", "inner")
        .join(regions.select("region_id", "region_name"), "region_id", "inner")
    )
    out = joined.groupBy("store_id", "region_name", "metric_date").agg(
        F.first("store_name").alias("store_name"), F.first("store_type").alias("store_type"), *_remeasure()
    )
    return out.select(
        "store_id", "store_name", "store_type", "region_name", "metric_date",
        "revenue", "profit", _mean().alias("avg_margin"), "units_sold",
    )


def product_performance(facts: DataFrame, products: DataFrame, assume_unique: bool = False) -> DataFrame:
    """Daily measures per product with its name, category and subcategory."""
    f = unique_facts(
        facts, ["metric_date", "product_id", "revenue", "profit", "margin", "units_sold"], assume_unique
    )
    pre = f.groupBy("product_id", "metric_date").agg(*_measures())
    joined = pre.join(
        products.select("product_id", "product_name", "category", "subcategory"), "product_id", "inner"
    )
    return joined.select(
        "product_id", "product_name", "category", "subcategory", "metric_date",
        "revenue", "profit", _mean().alias("avg_margin"), "units_sold",
    )


def category_performance(facts: DataFrame, products: DataFrame, assume_unique: bool = False) -> DataFrame:
    """Per category as stored: selling products, revenue, mean margin; largest revenue first."""
    f = unique_facts(facts, ["product_id", "revenue", "margin"], assume_unique)
    pre = f.groupBy("product_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("margin").alias("margin_sum"), F.count("margin").alias("margin_n"),
    )
    joined = pre.join(products.select("product_id", "category"), "product_id", "inner")
    out = joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.sum("revenue").cast(TOTAL).alias("total_revenue"),
        F.sum("margin_sum").alias("margin_sum"),
        F.sum("margin_n").alias("margin_n"),
    )
    return out.select(
        "category", "product_count", "total_revenue", _mean().alias("avg_margin")
    ).orderBy(F.col("total_revenue").desc_nulls_last(), F.col("category").asc_nulls_last())


def regional_performance(facts: DataFrame, stores: DataFrame, regions: DataFrame,
                         assume_unique: bool = False) -> DataFrame:
    """Per region (the fact's): selling stores, revenue, mean margin; largest revenue first."""
    f = unique_facts(facts, ["store_id", "region_id", "revenue", "margin"], assume_unique)
    pre = f.groupBy("region_id", "store_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("margin").alias("margin_sum"), F.count("margin").alias("margin_n"),
    )
    joined = pre.join(stores.select("store_id"), "store_id", "inner").join(
        regions.select("region_id", "region_name"), "region_id", "inner"
    )
    out = joined.groupBy("region_name").agg(
        F.countDistinct("store_id").alias("store_count"),
        F.sum("revenue").cast(TOTAL).alias("total_revenue"),
        F.sum("margin_sum").alias("margin_sum"),
        F.sum("margin_n").alias("margin_n"),
    )
    return out.select(
        "region_name", "store_count", "total_revenue", _mean().alias("avg_margin")
    ).orderBy(F.col("total_revenue").desc_nulls_last(), F.col("region_name").asc_nulls_last())


def store_distribution(stores: DataFrame, regions: DataFrame) -> DataFrame:
    """Stores per (region, store type as stored), stores without a defined region left out."""
    joined = stores.select("region_id", "store_type").join(
        regions.select("region_id", "region_name"), "region_id", "inner"
    )
    return joined.groupBy("region_name", "store_type").agg(
        F.count(F.lit(1)).alias("store_count")
    ).orderBy(F.col("region_name").asc_nulls_first(), F.col("store_type").asc_nulls_first())


def product_distribution(products: DataFrame) -> DataFrame:
    return products.groupBy("category").agg(F.count(F.lit(1)).alias("product_count")).orderBy(
        F.col("category").asc_nulls_first()
    )


def top_stores(facts: DataFrame, stores: DataFrame, regions: DataFrame, n: int = 5,
               assume_unique: bool = False) -> DataFrame:
    """Top (store_name, region_name) by revenue; margin is a mean of daily means."""
    perf = store_performance(facts, stores, regions, assume_unique)
    g = perf.groupBy("store_name", "region_name").agg(
        F.sum("revenue").cast(TOTAL).alias("total_revenue"),
        F.sum("profit").cast(TOTAL).alias("total_profit"),
        mean_of("avg_margin").alias("avg_margin"),
    )
    return g.orderBy(
        F.col("total_revenue").desc_nulls_last(), F.col("store_name").asc_nulls_first(),
        F.col("region_name").asc_nulls_first(),
    ).limit(n)


def top_products(facts: DataFrame, products: DataFrame, n: int = 5, assume_unique: bool = False) -> DataFrame:
    """Top (product_name, category) by revenue; margin is a mean of daily means."""
    perf = product_performance(facts, products, assume_unique)
    g = perf.groupBy("product_name", "category").agg(
        F.sum("revenue").cast(TOTAL).alias("total_revenue"),
        F.sum("profit").cast(TOTAL).alias("total_profit"),
        mean_of("avg_margin").alias("avg_margin"),
    )
    return g.orderBy(
        F.col("total_revenue").desc_nulls_last(), F.col("product_name").asc_nulls_first(),
        F.col("category").asc_nulls_first(),
    ).limit(n)


def latest_facts(facts: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest facts, a repeated metric_id once.

    The ``n`` latest dates hold at least ``n`` facts, so only their keys are
    ranked, and only the rows of the newest ``n`` keys are de-duplicated.
    """
    keys = (
        _of_latest_dates(facts, n).select("metric_date", "metric_id").distinct()
        .orderBy(F.col("metric_date").desc(), F.col("metric_id").desc()).limit(n)
    )
    # ``keys`` holds at most n rows.
    rows = facts.join(F.broadcast(keys), ["metric_date", "metric_id"], "left_semi").dropDuplicates(["metric_id"])
    return rows.select(
        "metric_id", "metric_date", "store_id", "product_id", "region_id",
        "revenue", "profit", "margin", "units_sold", "created_at",
    ).orderBy(F.col("metric_date").desc(), F.col("metric_id").desc())


def recent_days_report(facts: DataFrame, as_of="2024-12-31", days: int = 5,
                       assume_unique: bool = False) -> DataFrame:
    """Formatted totals per date from ``as_of - days`` on, newest first."""
    since = F.date_sub(F.lit(as_of).cast("date"), days)
    f = unique_facts(
        facts.where(F.col("metric_date") >= since),
        ["metric_date", "revenue", "profit", "margin", "units_sold"], assume_unique,
    )
    g = f.groupBy("metric_date").agg(
        F.sum("revenue").alias("rev"), F.sum("profit").alias("prof"),
        F.sum("margin").alias("msum"), F.count("margin").alias("mn"),
        F.sum("units_sold").cast(LongType()).alias("units"), F.count(F.lit(1)).alias("transaction_count"),
    )
    return g.select(
        "metric_date",
        currency_whole(F.col("rev")).alias("total_revenue"),
        currency_whole(F.col("prof")).alias("total_profit"),
        percent_text(div_half_up(F.col("msum"), F.col("mn"), 2)).alias("avg_margin"),
        grouped_integer(F.col("units")).alias("total_units"),
        "transaction_count",
    ).orderBy(F.col("metric_date").desc())


def backfill_measures(facts: DataFrame, unit_price="100.00", assume_unique: bool = False) -> DataFrame:
    """Reset profit and units on rows where either arrived as zero.

    profit = revenue * margin / 100 (half away from zero, 2 places) and
    units_sold = revenue / unit_price truncated toward zero; both null when
    revenue is null.
    """
    f = unique_facts(facts, ["revenue", "margin", "profit", "units_sold"], assume_unique)
    price = F.lit(str(unit_price)).cast(DecimalType(15, 2))
    reset = (F.col("profit") == 0) | (F.col("units_sold") == 0)
    new_profit = div_half_up(F.col("revenue") * F.col("margin"), F.lit(100), 2, precision=15)
    new_units = F.when(price != 0, F.col("revenue") / price).cast("int")
    return f.select(
        "metric_id", "revenue", "margin",
        F.when(reset, new_profit).otherwise(F.col("profit")).cast(DecimalType(15, 2)).alias("profit"),
        F.when(reset, new_units).otherwise(F.col("units_sold")).cast("int").alias("units_sold"),
        F.coalesce(reset, F.lit(False)).alias("backfilled"),
    )


def store_preview(stores: DataFrame, regions: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` stores by id that have a defined region, with its name."""
    joined = stores.select("store_id", "store_name", "store_type", "region_id").join(
        regions.select("region_id", "region_name"), "region_id", "inner")
    return joined.select("store_id", "store_name", "store_type", "region_name").orderBy("store_id").limit(n)


def product_preview(products: DataFrame, n: int = 10) -> DataFrame:
    return products.select("product_id", "product_name", "category", "subcategory").orderBy("product_id").limit(n)


def region_list(regions: DataFrame) -> DataFrame:
    return regions.select("region_id", "region_name", "country").orderBy("region_id")


def kpi_data(facts: DataFrame, stores: DataFrame, products: DataFrame, regions: DataFrame,
             start=None, end=None, assume_unique: bool = False) -> DataFrame:
    """Facts dated ``start`` to ``end`` with their store, product and region attributes.

    Left joins, so a fact whose store, product or region is not defined keeps
    its measures with null attributes.  The region is the fact's own.  The
    date filter reaches the Parquet scan; rows are not sorted.
    """
    from kpiwatch.operators.facts import in_date_range

    f = unique_facts(in_date_range(facts, start, end), [
        "metric_date", "store_id", "product_id", "region_id", "revenue", "profit", "margin", "units_sold",
    ], assume_unique)
    joined = (
        f.join(stores.select("store_id", "store_name", "store_type"), "store_id", "left")
        .join(products.select("product_id", "product_name", "category"), "product_id", "left")
        .join(regions.select("region_id", "region_name"), "region_id", "left")
    )
    return joined.select(
        "metric_id", "metric_date", "store_id", "product_id", "region_id", "revenue", "profit", "margin",
        "units_sold", "store_name", "store_type", "product_name", "category", "region_name",
    )


# -- DuckDB statements of the results ----------------------------------------
DAILY_KPI_SUMMARY_SQL = f"""
WITH {UNIQUE_FACTS}
SELECT metric_date, CAST(sum(revenue) AS DECIMAL(25,2)) AS total_revenue,
       CAST(sum(profit) AS DECIMAL(25,2)) AS total_profit, avg(CAST(margin AS DOUBLE)) AS avg_margin,
       CAST(sum(units_sold) AS BIGINT) AS total_units, count(DISTINCT store_id) AS active_stores,
       count(DISTINCT product_id) AS products_sold, count(*) AS transaction_count
FROM facts GROUP BY metric_date
"""

LATEST_DAYS_SQL = f"SELECT * FROM ({DAILY_KPI_SUMMARY_SQL}) ORDER BY metric_date DESC LIMIT 7"

STORE_PERFORMANCE_SQL = f"""
WITH {UNIQUE_FACTS}
SELECT f.store_id, any_value(s.store_name) AS store_name, any_value(s.store_type) AS store_type, r.region_name,
       f.metric_date, CAST(sum(f.revenue) AS DECIMAL(25,2)) AS revenue, CAST(sum(f.profit) AS DECIMAL(25,2)) AS profit,
       avg(CAST(f.margin AS DOUBLE)) AS avg_margin, CAST(sum(f.units_sold) AS BIGINT) AS units_sold
FROM facts f JOIN dim_stores s ON s.store_id = f.store_id JOIN dim_regions r ON r.region_id = f.region_id
GROUP BY f.store_id, r.region_name, f.metric_date
"""

PRODUCT_PERFORMANCE_SQL = f"""
WITH {UNIQUE_FACTS}
SELECT f.product_id, any_value(p.product_name) AS product_name, any_value(p.category) AS category,
       any_value(p.subcategory) AS subcategory, f.metric_date,
       CAST(sum(f.revenue) AS DECIMAL(25,2)) AS revenue, CAST(sum(f.profit) AS DECIMAL(25,2)) AS profit,
       avg(CAST(f.margin AS DOUBLE)) AS avg_margin, CAST(sum(f.units_sold) AS BIGINT) AS units_sold
FROM facts f JOIN dim_products p ON p.product_id = f.product_id
GROUP BY f.product_id, f.metric_date
"""

CATEGORY_PERFORMANCE_SQL = f"""
WITH {UNIQUE_FACTS}
SELECT p.category, count(DISTINCT f.product_id) AS product_count,
       CAST(sum(f.revenue) AS DECIMAL(25,2)) AS total_revenue, avg(CAST(f.margin AS DOUBLE)) AS avg_margin
FROM facts f JOIN dim_products p ON p.product_id = f.product_id
GROUP BY p.category ORDER BY total_revenue DESC NULLS LAST, p.category ASC NULLS LAST
"""

REGIONAL_PERFORMANCE_SQL = f"""
WITH {UNIQUE_FACTS}
SELECT r.region_name, count(DISTINCT f.store_id) AS store_count,
       CAST(sum(f.revenue) AS DECIMAL(25,2)) AS total_revenue, avg(CAST(f.margin AS DOUBLE)) AS avg_margin
FROM facts f JOIN dim_regions r ON r.region_id = f.region_id JOIN dim_stores s ON s.store_id = f.store_id
GROUP BY r.region_name ORDER BY total_revenue DESC NULLS LAST, r.region_name ASC NULLS LAST
"""

STORE_DISTRIBUTION_SQL = """
SELECT r.region_name, s.store_type, count(*) AS store_count
FROM dim_stores s JOIN dim_regions r ON r.region_id = s.region_id
GROUP BY r.region_name, s.store_type ORDER BY r.region_name ASC NULLS FIRST, s.store_type ASC NULLS FIRST
"""

PRODUCT_DISTRIBUTION_SQL = """
SELECT category, count(*) AS product_count FROM dim_products GROUP BY category ORDER BY category ASC NULLS FIRST
"""

TOP_STORES_SQL = f"""
SELECT store_name, region_name, CAST(sum(revenue) AS DECIMAL(25,2)) AS total_revenue,
       CAST(sum(profit) AS DECIMAL(25,2)) AS total_profit, avg(avg_margin) AS avg_margin
FROM ({STORE_PERFORMANCE_SQL}) GROUP BY store_name, region_name
ORDER BY total_revenue DESC NULLS LAST, store_name ASC NULLS FIRST, region_name ASC NULLS FIRST LIMIT 5
"""

TOP_PRODUCTS_SQL = f"""
SELECT product_name, category, CAST(sum(revenue) AS DECIMAL(25,2)) AS total_revenue,
       CAST(sum(profit) AS DECIMAL(25,2)) AS total_profit, avg(avg_margin) AS avg_margin
FROM ({PRODUCT_PERFORMANCE_SQL}) GROUP BY product_name, category
ORDER BY total_revenue DESC NULLS LAST, product_name ASC NULLS FIRST, category ASC NULLS FIRST LIMIT 5
"""

LATEST_FACTS_SQL = f"""
WITH {UNIQUE_FACTS}
SELECT * FROM facts ORDER BY metric_date DESC, metric_id DESC LIMIT 5
"""

RECENT_DAYS_REPORT_SQL = f"""
WITH {UNIQUE_FACTS},
g AS (
  SELECT metric_date, sum(revenue) AS rev, sum(profit) AS prof, sum(margin) AS msum, count(margin) AS mn,
         CAST(sum(units_sold) AS BIGINT) AS units, count(*) AS transaction_count
  FROM facts WHERE metric_date >= DATE '2024-12-31' - 5 GROUP BY metric_date
)
SELECT metric_date,
       '$' || format('{{:,}}', CAST(round(rev, 0) AS HUGEINT)) AS total_revenue,
       '$' || format('{{:,}}', CAST(round(prof, 0) AS HUGEINT)) AS total_profit,
       CAST({sql_div_half_up('msum', 'mn', 2)} AS VARCHAR) || '%' AS avg_margin,
       format('{{:,}}', units) AS total_units, transaction_count
FROM g ORDER BY metric_date DESC
"""

APPROX_DAILY_ACTIVITY_EXACT_SQL = """
SELECT metric_date, count(DISTINCT store_id) AS active_stores, count(DISTINCT product_id) AS products_sold
FROM fact_kpi_metrics GROUP BY metric_date
"""

BACKFILL_MEASURES_SQL = f"""
WITH {UNIQUE_FACTS}
SELECT metric_id, revenue, margin,
       CAST(CASE WHEN profit = 0 OR units_sold = 0 THEN round(revenue * margin * 0.01, 2) ELSE profit END
            AS DECIMAL(15,2)) AS profit,
       CAST(CASE WHEN profit = 0 OR units_sold = 0 THEN trunc(CAST(revenue AS DOUBLE) / 100.0) ELSE units_sold END
            AS INTEGER) AS units_sold,
       coalesce(profit = 0 OR units_sold = 0, false) AS backfilled
FROM facts
"""

STORE_PREVIEW_SQL = """
SELECT s.store_id, s.store_name, s.store_type, r.region_name
FROM dim_stores s JOIN dim_regions r ON r.region_id = s.region_id ORDER BY s.store_id LIMIT 10
"""

PRODUCT_PREVIEW_SQL = """
SELECT product_id, product_name, category, subcategory FROM dim_products ORDER BY product_id LIMIT 10
"""

REGION_LIST_SQL = "SELECT region_id, region_name, country FROM dim_regions ORDER BY region_id"

KPI_DATA_SQL = f"""
WITH {UNIQUE_FACTS}
SELECT f.metric_id, f.metric_date, f.store_id, f.product_id, f.region_id, f.revenue, f.profit, f.margin,
       f.units_sold, s.store_name, s.store_type, p.product_name, p.category, r.region_name
FROM facts f LEFT JOIN dim_stores s ON s.store_id = f.store_id
LEFT JOIN dim_products p ON p.product_id = f.product_id LEFT JOIN dim_regions r ON r.region_id = f.region_id
"""
