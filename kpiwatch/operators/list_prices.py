"""The list price that was valid on the day of each sale.

A product's price changes become periods, each from one change to the day
before the next.  Each period is written once for every month it touches, so facts meet prices
by product and month: an equality join that Spark can broadcast, or deal out so that
even one product's sales spread over their months.  The periods of a product
don't overlap, so each fact finds exactly one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiwatch.operators.facts import unique_facts


def price_periods(changes: DataFrame) -> DataFrame:
    """(product_id, valid_from, valid_to, list_price, change_id); null dates are open ends.

    Of changes on one date the largest change_id counts.  Before its first change a product
    had the old price of that change, of several on that date the smallest change_id's.  Changes without
    product, date or two prices above 0 are left out.
    """
    valid = changes.where("product_id is not null and change_date is not null and old_price > 0 and new_price > 0")
    daily = valid.groupBy("product_id", "change_date").agg(
        F.max(F.struct("change_id", "new_price")).alias("last"), F.min(F.struct("change_id", "old_price")).alias("first"))
    dates = Window.partitionBy("product_id").orderBy("change_date")
    following = F.date_sub(F.lead("change_date").over(dates), 1)
    after = F.struct(F.col("change_date").alias("valid_from"), following.alias("valid_to"),
                     F.col("last.new_price").alias("list_price"), F.col("last.change_id").alias("change_id"))
    before = F.struct(F.lit(None).cast("date").alias("valid_from"), F.date_sub("change_date", 1).alias("valid_to"),
                      F.col("first.old_price").alias("list_price"), F.col("first.change_id").alias("change_id"))
    periods = F.when(F.row_number().over(dates) == 1, F.array(before, after)).otherwise(F.array(after))
    return daily.select("product_id", periods.alias("periods")).select("product_id", F.inline("periods"))


def facts_at_list_price(facts: DataFrame, changes: DataFrame, assume_unique: bool = False) -> DataFrame:
    """Every fact once, beside the list price of its day and what its units cost at that price.

    Both are null for products whose price never changed.
    """
    sales = unique_facts(facts, ["metric_date", "product_id", "units_sold", "revenue"], assume_unique)
    span = facts.agg(F.min("metric_date").alias("first"), F.max("metric_date").alias("last"))
    start = F.greatest(F.coalesce("valid_from", "first"), "first")
    end = F.least(F.coalesce("valid_to", "last"), "last")
    # One row joins all: the first and last day of sales, outside which no price is needed.
    prices = (price_periods(changes).crossJoin(F.broadcast(span)).select("*", start.alias("start"), end.alias("end"))
              .where("start <= end")
              .select("product_id", "start", "end", "list_price", "change_id",
                      F.explode(F.sequence(F.trunc("start", "month"), "end", F.expr("interval 1 month"))).alias("month")))
    sales = sales.withColumn("month", F.trunc("metric_date", "month"))
    priced = sales.alias("s").join(
        prices.alias("p"), (F.col("s.product_id") == F.col("p.product_id")) & (F.col("s.month") == F.col("p.month"))
        & F.col("metric_date").between(F.col("start"), F.col("end")), "left")
    return priced.select("metric_id", "metric_date", "s.product_id", "units_sold", "revenue", "list_price",
                         (F.col("list_price") * F.col("units_sold")).cast("decimal(25,2)").alias("list_value"), "change_id")


FACTS_AT_LIST_PRICE_SQL = """
WITH facts AS (SELECT DISTINCT metric_id, metric_date, product_id, units_sold, revenue FROM fact_kpi_metrics),
c AS (SELECT * FROM pricing_changes WHERE product_id IS NOT NULL AND change_date IS NOT NULL AND old_price > 0 AND new_price > 0),
latest AS (
  SELECT f.metric_id, arg_max(struct_pack(p := c.new_price, i := c.change_id), (c.change_date, c.change_id)) AS x
  FROM facts f JOIN c ON c.product_id = f.product_id AND c.change_date <= f.metric_date GROUP BY f.metric_id
),
earliest AS (
  SELECT product_id, arg_min(struct_pack(p := old_price, i := change_id), (change_date, change_id)) AS x FROM c GROUP BY product_id
)
SELECT metric_id, metric_date, f.product_id, units_sold, revenue, coalesce(l.x, e.x).p AS list_price,
       CAST(coalesce(l.x, e.x).p * units_sold AS DECIMAL(25,2)) AS list_value, coalesce(l.x, e.x).i AS change_id
FROM facts f LEFT JOIN latest l USING (metric_id) LEFT JOIN earliest e ON e.product_id = f.product_id
"""
