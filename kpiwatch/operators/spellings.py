"""One label for each group of spellings, so that reports don't split a group into several.

Values of a column belong together when they are equal without outer white
space and in lower case; accents and inner spaces count.  Their label is the
form, without outer white space, that most rows carry.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiwatch.functions.labels import clean_label, clean_label_sql

#: The columns that hold labels, by table.
LABELLED = {"dim_stores": ("store_type",), "dim_products": ("category", "subcategory", "product_name"),
            "pricing_changes": ("change_reason",)}


def standard_labels(table: DataFrame, column: str) -> DataFrame:
    """(stored_value, label, row_count) of each distinct value of ``column`` that isn't null.

    Of forms that equally many rows carry, the first in code point order is the label.
    """
    values = (table.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("stored_value"))
              .agg(F.count("*").alias("row_count")).withColumn("clean", clean_label(F.col("stored_value"))))
    forms = values.groupBy("clean").agg(F.sum("row_count").alias("n"))
    labels = forms.groupBy(F.lower("clean").alias("group")).agg(F.min(F.struct(-F.col("n"), "clean"))["clean"].alias("label"))
    return values.join(labels, F.lower("clean") == F.col("group")).select("stored_value", "label", "row_count")


def all_standard_labels(tables: dict[str, DataFrame], labelled=LABELLED) -> DataFrame:
    """The labels of all columns in ``labelled``, with table_name and column_name."""
    found = [standard_labels(tables[name], column).select(
        F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "*")
        for name, columns in labelled.items() for column in columns]
    return reduce(DataFrame.unionByName, found)


def with_standard_labels(table: DataFrame, name: str, labels: DataFrame, columns) -> DataFrame:
    """``table`` with the labels in place of the stored values; nulls stay."""
    order = table.columns
    for column in columns:
        own = labels.where((F.col("table_name") == name) & (F.col("column_name") == column)).select(
            F.col("stored_value").alias(column), "label")
        table = table.join(own, column, "left").drop(column).withColumnRenamed("label", column)
    return table.select(*order)


STANDARDISE_LABELS_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, stored_value, label, row_count FROM (
  SELECT {column} AS stored_value, {clean_label_sql(column)} AS clean, count(*) AS row_count
  FROM {table} WHERE {column} IS NOT NULL GROUP BY ALL
) v JOIN (
  SELECT lower(clean) AS g, clean AS label FROM (
    SELECT {clean_label_sql(column)} AS clean, count(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY lower(clean) ORDER BY n DESC, clean) = 1
) l ON l.g = lower(v.clean)""" for table, columns in LABELLED.items() for column in columns)
