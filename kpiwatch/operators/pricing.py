"""Price-change analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from kpiwatch.functions.exact import div_half_up, mean_of
from kpiwatch.functions.sql import div_half_up as sql_div_half_up
from kpiwatch.operators.facts import unique_facts

PERCENT = DecimalType(10, 2)
# Holds the percentage of any two prices; tables store PERCENT.
WIDE_PERCENT = DecimalType(15, 2)

# Bands of the price-change histogram: (order, label, upper bound); the
# first band whose test holds wins and the last one catches the rest.
PRICE_BANDS = (
    (1, "Large Decrease (< -20%)", "< -20"),
    (2, "Medium Decrease (-20% to -10%)", "< -10"),
    (3, "Small Decrease (0% to -10%)", "< 0"),
    (4, "No Change (0%)", "= 0"),
    (5, "Small Increase (0% to 10%)", "< 10"),
    (6, "Medium Increase (10% to 20%)", "< 20"),
    (7, "Large Increase (> 20%)", None),
)


def price_change_percent(old: str = "old_price", new: str = "new_price") -> Column:
    """(new - old) / old * 100, exact, half away from zero to 2 places; null unless old > 0."""
    old, new = F.col(old), F.col(new)
    return F.when(old > 0, div_half_up((new - old) * F.lit(100), old, 2)).cast(WIDE_PERCENT)


def stored_percent(percent: Column | None = None) -> Column:
    """The price-change percentage as tables hold it: null when it does not fit."""
    return (price_change_percent() if percent is None else percent).try_cast(PERCENT)


def with_percent(changes: DataFrame) -> DataFrame:
    return changes.withColumn("price_change_percent", stored_percent())


def pricing_by_reason(changes: DataFrame) -> DataFrame:
    """Per change_reason as stored: count and mean, min, max percentage; most frequent first."""
    pct = price_change_percent()
    return changes.groupBy("change_reason").agg(
        F.count(F.lit(1)).alias("change_count"),
        mean_of(pct).alias("avg_price_change"),
        stored_percent(F.min(pct)).alias("min_change"),
        stored_percent(F.max(pct)).alias("max_change"),
    ).orderBy(F.col("change_count").desc(), F.col("change_reason").asc_nulls_last())


def _band(pct: Column) -> Column:
    expr = None
    for order, label, test in PRICE_BANDS:
        if test is None:
            return expr.otherwise(F.struct(F.lit(order).alias("o"), F.lit(label).alias("b")))
        op, bound = test.split()
        cond = pct < F.lit(int(bound)) if op == "<" else pct == F.lit(int(bound))
        val = F.struct(F.lit(order).alias("o"), F.lit(label).alias("b"))
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr


def price_change_histogram(changes: DataFrame) -> DataFrame:
    """Changes per band, in band order; rows without a percentage left out."""
    pct = price_change_percent()
    banded = changes.select(pct.alias("pct")).where(F.col("pct").isNotNull()).select(
        _band(F.col("pct")).alias("band")
    )
    return banded.groupBy(
        F.col("band.o").alias("band_order"), F.col("band.b").alias("band")
    ).agg(F.count(F.lit(1)).alias("change_count")).orderBy("band_order")


def latest_price_changes(changes: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest changes of known products with name, category and percentage."""
    joined = changes.join(products.select("product_id", "product_name", "category"), "product_id", "inner")
    return joined.select(
        "change_id", "product_name", "category", "change_date", "old_price", "new_price",
        stored_percent().alias("price_change_percent"), "change_reason",
    ).orderBy(F.col("change_date").desc_nulls_last(), F.col("change_id").desc()).limit(n)


def most_repriced_products(changes: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """(product_name, category) groups changed more than once, most changes first."""
    joined = changes.join(products.select("product_id", "product_name", "category"), "product_id", "inner")
    g = joined.groupBy("product_name", "category").agg(
        F.count(F.lit(1)).alias("change_count"),
        mean_of(price_change_percent()).alias("avg_change"),
    ).where(F.col("change_count") > 1)
    return g.orderBy(
        F.col("change_count").desc(), F.col("product_name").asc_nulls_first(), F.col("category").asc_nulls_first()
    ).limit(n)


def price_change_impact(changes: DataFrame, facts: DataFrame, days: int = 7,
                        assume_unique: bool = False) -> DataFrame:
    """A product's revenue and units in the ``days`` days before each price change and from it on.

    Before: change_date - days .. change_date - 1; after: change_date ..
    change_date + days - 1.  Facts count a metric_id once; a side without
    facts sums to 0.  revenue_change_percent = (after - before) / before * 100,
    exact and half away from zero, null when before is 0.  Changes without a
    product or date are left out.

    Each change is expanded to its 2 * days dates, so both joins are
    equi-joins on (product, date).  Facts of other product-days are left out
    before copies are removed, and the rest is reduced to product-day sums.
    """
    d = F.col("change_date")
    base = changes.where(F.col("product_id").isNotNull() & d.isNotNull())
    expanded = base.select(
        "change_id", "product_id", "change_date",
        F.explode(F.sequence(F.date_sub(d, days), F.date_add(d, days - 1))).alias("metric_date"),
    )
    near = facts.join(expanded.select("product_id", "metric_date").distinct(), ["product_id", "metric_date"], "left_semi")
    sums = unique_facts(near, ["metric_date", "product_id", "revenue", "units_sold"], assume_unique).groupBy(
        "product_id", "metric_date").agg(F.sum("revenue").alias("revenue"), F.sum("units_sold").alias("units"))
    joined = expanded.join(sums, ["product_id", "metric_date"], "left")
    after = F.col("metric_date") >= F.col("change_date")
    per_change = joined.groupBy("change_id").agg(
        F.coalesce(F.sum(F.when(~after, F.col("revenue"))), F.lit(0)).cast(DecimalType(25, 2)).alias("revenue_before"),
        F.coalesce(F.sum(F.when(after, F.col("revenue"))), F.lit(0)).cast(DecimalType(25, 2)).alias("revenue_after"),
        F.coalesce(F.sum(F.when(~after, F.col("units"))), F.lit(0)).cast("bigint").alias("units_before"),
        F.coalesce(F.sum(F.when(after, F.col("units"))), F.lit(0)).cast("bigint").alias("units_after"),
    )
    out = base.select("change_id", "product_id", "change_date", stored_percent().alias("price_change_percent"))
    return out.join(per_change, "change_id", "inner").select(
        "change_id", "product_id", "change_date", "price_change_percent", "revenue_before", "revenue_after",
        "units_before", "units_after",
        F.when(F.col("revenue_before") != 0, div_half_up(
            (F.col("revenue_after") - F.col("revenue_before")) * F.lit(100), F.col("revenue_before"), 2,
            precision=20)).alias("revenue_change_percent"),
    )


# -- DuckDB statements of the results ----------------------------------------
PCT_SQL = f"(CASE WHEN old_price > 0 THEN {sql_div_half_up('(new_price - old_price) * 100', 'old_price', 2, 10)} END)"

PRICING_BY_REASON_SQL = f"""
SELECT change_reason, count(*) AS change_count, avg(CAST({PCT_SQL} AS DOUBLE)) AS avg_price_change,
       min({PCT_SQL}) AS min_change, max({PCT_SQL}) AS max_change
FROM pricing_changes GROUP BY change_reason ORDER BY change_count DESC, change_reason ASC NULLS LAST
"""

PRICE_CHANGE_HISTOGRAM_SQL = f"""
WITH p AS (SELECT {PCT_SQL} AS pct FROM pricing_changes),
b AS (
  SELECT CASE WHEN pct < -20 THEN 1 WHEN pct < -10 THEN 2 WHEN pct < 0 THEN 3 WHEN pct = 0 THEN 4
              WHEN pct < 10 THEN 5 WHEN pct < 20 THEN 6 ELSE 7 END AS band_order
  FROM p WHERE pct IS NOT NULL
)
SELECT CAST(band_order AS INTEGER) AS band_order,
       CASE band_order WHEN 1 THEN 'Large Decrease (< -20%)' WHEN 2 THEN 'Medium Decrease (-20% to -10%)'
            WHEN 3 THEN 'Small Decrease (0% to -10%)' WHEN 4 THEN 'No Change (0%)'
            WHEN 5 THEN 'Small Increase (0% to 10%)' WHEN 6 THEN 'Medium Increase (10% to 20%)'
            ELSE 'Large Increase (> 20%)' END AS band,
       count(*) AS change_count
FROM b GROUP BY band_order ORDER BY band_order
"""

LATEST_PRICE_CHANGES_SQL = f"""
SELECT c.change_id, p.product_name, p.category, c.change_date, c.old_price, c.new_price,
       {PCT_SQL} AS price_change_percent, c.change_reason
FROM pricing_changes c JOIN dim_products p ON p.product_id = c.product_id
ORDER BY c.change_date DESC NULLS LAST, c.change_id DESC LIMIT 10
"""

MOST_REPRICED_PRODUCTS_SQL = f"""
SELECT p.product_name, p.category, count(*) AS change_count, avg(CAST({PCT_SQL} AS DOUBLE)) AS avg_change
FROM pricing_changes c JOIN dim_products p ON p.product_id = c.product_id
GROUP BY p.product_name, p.category HAVING count(*) > 1
ORDER BY change_count DESC, p.product_name ASC NULLS FIRST, p.category ASC NULLS FIRST LIMIT 5
"""

PRICE_CHANGE_IMPACT_SQL = f"""
WITH facts AS (SELECT DISTINCT * FROM fact_kpi_metrics),
pd AS (SELECT product_id, metric_date, sum(revenue) AS revenue, sum(units_sold) AS units FROM facts GROUP BY ALL),
c AS (SELECT * FROM pricing_changes WHERE product_id IS NOT NULL AND change_date IS NOT NULL),
s AS (
  SELECT c.change_id,
    CAST(coalesce(sum(pd.revenue) FILTER (WHERE pd.metric_date < c.change_date), 0) AS DECIMAL(25,2)) AS rb,
    CAST(coalesce(sum(pd.revenue) FILTER (WHERE pd.metric_date >= c.change_date), 0) AS DECIMAL(25,2)) AS ra,
    CAST(coalesce(sum(pd.units) FILTER (WHERE pd.metric_date < c.change_date), 0) AS BIGINT) AS ub,
    CAST(coalesce(sum(pd.units) FILTER (WHERE pd.metric_date >= c.change_date), 0) AS BIGINT) AS ua
  FROM c LEFT JOIN pd ON pd.product_id = c.product_id
    AND pd.metric_date BETWEEN c.change_date - 7 AND c.change_date + 6
  GROUP BY c.change_id
)
SELECT c.change_id, c.product_id, c.change_date, {PCT_SQL} AS price_change_percent,
       s.rb AS revenue_before, s.ra AS revenue_after, s.ub AS units_before, s.ua AS units_after,
       CASE WHEN s.rb <> 0 THEN {sql_div_half_up('(s.ra - s.rb) * 100', 's.rb', 2, 20)} END AS revenue_change_percent
FROM c JOIN s USING (change_id)
"""
