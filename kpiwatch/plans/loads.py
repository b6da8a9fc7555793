"""Loads into the warehouse: dimension refresh, fact ingest, price changes.

Every load splits its input into accepted rows and a quarantine of rejected
rows with the first rule each breaks; nothing is silently dropped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from kpiwatch.functions.sql import UNIQUE_FACTS
from kpiwatch.operators.pricing import PCT_SQL, stored_percent
from kpiwatch.schemas import FACT_KPI_METRICS, KEYS, REQUIRED, TEXT_LIMITS
from kpiwatch.sources.warehouse import Warehouse

FACT_COLUMNS = tuple(f.name for f in FACT_KPI_METRICS.fields)
# The warehouse fact table.  Reads declare it, as a table to which only
# rejected rows were sent has no file to infer it from.
STORED_FACTS = StructType([*FACT_KPI_METRICS.fields, StructField("metric_month", DateType())])


def _first_reason(rules) -> Column:
    expr = None
    for name, cond in rules:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def _dimension_reasons(df: DataFrame, name: str, loaded_regions: DataFrame | None = None) -> DataFrame:
    key = KEYS[name]
    rules = [
        ("null_key", F.col(key).isNull()),
        ("duplicate_key", F.col("_copies") > 1),
        ("null_required", reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED[name]])),
        ("too_long", reduce(lambda a, b: a | b,
                            [F.char_length(c) > n for c, n in TEXT_LIMITS[name].items()])),
    ]
    # Copies per key by an aggregate (combined map-side) joined back, so a
    # heavily repeated key is not gathered into one window task.
    copies = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_copies"))
    out = df.join(copies, key, "left")
    if loaded_regions is not None:
        known = loaded_regions.select("region_id", F.lit(True).alias("_region_ok"))
        out = out.join(known, "region_id", "left")
        rules.append(("unknown_region", F.col("_region_ok").isNull()))
    out = out.withColumn("reason", _first_reason(rules)).drop("_copies")
    return out.drop("_region_ok") if loaded_regions is not None else out


def validate_dimensions(regions: DataFrame, stores: DataFrame, products: DataFrame):
    """Returns ``{table: (loaded, rejects)}``; rejects hold table_name, row_key, reason.

    A store is valid only if its region is among the *loaded* regions.
    """
    r = _dimension_reasons(regions, "dim_regions")
    loaded_regions = r.where(F.col("reason").isNull()).drop("reason")
    s = _dimension_reasons(stores, "dim_stores", loaded_regions)
    p = _dimension_reasons(products, "dim_products")
    out = {}
    for name, df, cols in (("dim_regions", r, regions.columns), ("dim_stores", s, stores.columns),
                           ("dim_products", p, products.columns)):
        loaded = df.where(F.col("reason").isNull()).select(*cols)
        rejects = df.where(F.col("reason").isNotNull()).select(
            F.lit(name).alias("table_name"), F.col(KEYS[name]).alias("row_key"), "reason"
        )
        out[name] = (loaded, rejects)
    return out


def dimension_rejects(regions: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    parts = [rej for _, rej in validate_dimensions(regions, stores, products).values()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def refresh_dimensions(warehouse: Warehouse, regions: DataFrame, stores: DataFrame,
                       products: DataFrame) -> DataFrame:
    """Full refresh of the three dimensions; returns read, loaded and rejected counts."""
    checked = validate_dimensions(regions, stores, products)
    for name, (loaded, rejects) in checked.items():
        warehouse.replace(name, loaded)
    warehouse.replace("dimension_rejects", reduce(lambda a, b: a.unionByName(b), [r for _, r in checked.values()]))
    rejects = warehouse.read("dimension_rejects")
    counts = []
    for name, extract in (("dim_regions", regions), ("dim_stores", stores), ("dim_products", products)):
        read = extract.agg(F.count(F.lit(1)).alias("rows_read"))
        loaded = warehouse.read(name).agg(F.count(F.lit(1)).alias("rows_loaded"))
        rejected = rejects.where(F.col("table_name") == name).agg(F.count(F.lit(1)).alias("rows_rejected"))
        counts.append(read.crossJoin(loaded).crossJoin(rejected).select(
            F.lit(name).alias("table_name"), "rows_read", "rows_loaded", "rows_rejected"))
    return reduce(lambda a, b: a.unionByName(b), counts)


# -- facts ------------------------------------------------------------------
def _member_flags(facts: DataFrame, regions: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    return (
        facts.join(regions.select("region_id", F.lit(True).alias("_r")), "region_id", "left")
        .join(stores.select("store_id", F.lit(True).alias("_s")), "store_id", "left")
        .join(products.select("product_id", F.lit(True).alias("_p")), "product_id", "left")
    )


def classify_facts(facts: DataFrame, regions: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct landed facts with ``reason`` (null when accepted).

    Reasons, first that holds: null_revenue, null_region, unknown_region,
    unknown_store, unknown_product.  Refunds, zeros and a region other than
    the store's are accepted.
    """
    # Dealt out first: else each scan task would hold all rows that it reads, to find the few copies among them.
    # Then sorted: dropDuplicates would hold each row twice in hash tables, of about three times the memory.
    copy = F.row_number().over(Window.partitionBy("metric_id").orderBy("metric_id"))
    once = facts.repartition("metric_id").withColumn("_copy", copy).where("_copy = 1").drop("_copy")
    flagged = _member_flags(once, regions, stores, products)
    reason = _first_reason([
        ("null_revenue", F.col("revenue").isNull()),
        ("null_region", F.col("region_id").isNull()),
        ("unknown_region", F.col("_r").isNull()),
        ("unknown_store", F.col("_s").isNull()),
        ("unknown_product", F.col("_p").isNull()),
    ])
    return flagged.withColumn("reason", reason).drop("_r", "_s", "_p")


def fact_rejects(facts: DataFrame, regions: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    c = classify_facts(facts, regions, stores, products)
    return c.where(F.col("reason").isNotNull()).select("metric_id", "store_id", "product_id", "region_id", "reason")


def with_month(df: DataFrame) -> DataFrame:
    """Adds the partition column of the fact table: the first day of metric_date's month."""
    return df.withColumn("metric_month", F.trunc("metric_date", "month"))


def ingest_facts(warehouse: Warehouse, facts: DataFrame, regions: DataFrame, stores: DataFrame,
                 products: DataFrame) -> DataFrame:
    """Append accepted facts once per metric_id, partitioned by month; quarantine the rest.

    metric_ids already in the warehouse are skipped.  The check joins on
    (metric_month, metric_id): a metric_id's copies share their date, and the
    month key lets the scan of the existing table prune to the months present
    in the batch.  A rerun or a resume after a stop therefore adds nothing
    twice and loses nothing.
    """
    append_new_facts(warehouse, facts, regions, stores, products)
    return warehouse.read("fact_kpi_metrics", STORED_FACTS).select(*FACT_COLUMNS)


def not_yet_loaded(warehouse: Warehouse, accepted: DataFrame) -> DataFrame:
    """Rows of ``accepted`` whose metric_id the warehouse fact table does not hold.

    The existing table is first cut to the months present in ``accepted``
    (a broadcast semi-join on the partition column, which Spark executes as
    partition pruning; months are bounded by the calendar), so a batch reads
    only the partitions it could collide with.
    """
    if not warehouse.exists("fact_kpi_metrics"):
        return accepted
    months = accepted.select("metric_month").distinct()
    have = warehouse.read("fact_kpi_metrics", STORED_FACTS).select("metric_month", "metric_id").join(
        F.broadcast(months), "metric_month", "left_semi")
    return accepted.join(have, ["metric_month", "metric_id"], "left_anti")


def append_new_facts(warehouse: Warehouse, facts: DataFrame, regions: DataFrame, stores: DataFrame,
                     products: DataFrame) -> None:
    """Append accepted, not yet loaded facts and quarantine the rest (idempotent).

    The facts are classified once, into a working table that both outputs read.
    """
    c = with_month(classify_facts(facts, regions, stores, products))
    staged = warehouse.replace("classified_facts", c)
    c = warehouse.read("classified_facts", c.schema)
    accepted = c.where(F.col("reason").isNull()).select(*FACT_COLUMNS, "metric_month")
    rejected = c.where(F.col("reason").isNotNull()).select(
        "metric_id", "store_id", "product_id", "region_id", "reason")
    accepted = not_yet_loaded(warehouse, accepted)
    if warehouse.exists("fact_rejects"):
        rejected = rejected.join(warehouse.read("fact_rejects").select("metric_id"), "metric_id", "left_anti")
    # Rows arrive spread over months after the joins; without regrouping,
    # every task would write one small file into every month.  The rebalance
    # groups rows by month and lets adaptive execution split a large month
    # into advisory-sized partitions (and merge small ones), so each task
    # writes one file of one month.
    accepted = accepted.hint("rebalance", "metric_month")
    warehouse.append("fact_kpi_metrics", accepted, partition_by=["metric_month"])
    warehouse.append("fact_rejects", rejected)
    warehouse.discard(staged)


# -- price changes ----------------------------------------------------------
def classify_price_changes(changes: DataFrame, products: DataFrame) -> DataFrame:
    known = products.select("product_id", F.lit(True).alias("_p"))
    c = changes.join(known, "product_id", "left")
    reason = _first_reason([
        ("null_product", F.col("product_id").isNull()),
        ("null_date", F.col("change_date").isNull()),
        ("null_price", F.col("old_price").isNull() | F.col("new_price").isNull()),
        ("unknown_product", F.col("_p").isNull()),
        ("too_long", F.char_length("change_reason") > TEXT_LIMITS["pricing_changes"]["change_reason"]),
    ])
    return c.withColumn("reason", reason).drop("_p")


def price_change_table(changes: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    c = classify_price_changes(changes, products)
    accepted = c.where(F.col("reason").isNull()).select(
        "change_id", "product_id", "change_date", "old_price", "new_price",
        stored_percent().alias("price_change_percent"), "change_reason", "created_at",
    )
    rejected = c.where(F.col("reason").isNotNull()).select("change_id", "product_id", "reason")
    return accepted, rejected


def load_price_changes(warehouse: Warehouse, changes: DataFrame, products: DataFrame) -> DataFrame:
    """Full refresh of the price-change table; rejected rows go to a quarantine."""
    accepted, rejected = price_change_table(changes, products)
    warehouse.replace("pricing_changes", accepted)
    warehouse.replace("pricing_rejects", rejected)
    return warehouse.read("pricing_changes")



# -- DuckDB statements of the results ----------------------------------------
_FACT_REASONS_SQL = f"""
WITH {UNIQUE_FACTS},
c AS (
  SELECT f.*,
    CASE WHEN revenue IS NULL THEN 'null_revenue'
         WHEN region_id IS NULL THEN 'null_region'
         WHEN NOT EXISTS (SELECT 1 FROM dim_regions r WHERE r.region_id = f.region_id) THEN 'unknown_region'
         WHEN NOT EXISTS (SELECT 1 FROM dim_stores s WHERE s.store_id = f.store_id) THEN 'unknown_store'
         WHEN NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_id = f.product_id) THEN 'unknown_product'
    END AS reason
  FROM facts f
)"""

FACT_REJECTS_SQL = _FACT_REASONS_SQL + """
SELECT metric_id, store_id, product_id, region_id, reason FROM c WHERE reason IS NOT NULL
"""

INGEST_FACTS_SQL = _FACT_REASONS_SQL + """
SELECT metric_id, metric_date, store_id, product_id, region_id, revenue, profit, margin, units_sold, created_at
FROM c WHERE reason IS NULL
"""


def _dimension_reason_sql(table: str, key: str, required, limits, region_check: str = "") -> str:
    req = " OR ".join(f"{c} IS NULL" for c in required)
    long = " OR ".join(f"length({c}) > {n}" for c, n in limits.items())
    return f"""
  SELECT '{table}' AS table_name, {key} AS row_key,
    CASE WHEN {key} IS NULL THEN 'null_key'
         WHEN count(*) OVER (PARTITION BY {key}) > 1 THEN 'duplicate_key'
         WHEN {req} THEN 'null_required'
         WHEN {long} THEN 'too_long'
         {region_check}
    END AS reason
  FROM {table} t"""


_REGION_REASONS = _dimension_reason_sql(
    "dim_regions", "region_id", REQUIRED["dim_regions"], TEXT_LIMITS["dim_regions"])

DIMENSION_REJECTS_SQL = f"""
WITH loaded_regions AS (SELECT row_key AS region_id FROM ({_REGION_REASONS}) WHERE reason IS NULL),
reasons AS (
  {_REGION_REASONS}
  UNION ALL {_dimension_reason_sql("dim_stores", "store_id", REQUIRED["dim_stores"], TEXT_LIMITS["dim_stores"],
      "WHEN NOT EXISTS (SELECT 1 FROM loaded_regions l WHERE l.region_id = t.region_id) THEN 'unknown_region'")}
  UNION ALL {_dimension_reason_sql("dim_products", "product_id", REQUIRED["dim_products"],
                                   TEXT_LIMITS["dim_products"])}
)
SELECT table_name, row_key, reason FROM reasons WHERE reason IS NOT NULL
"""

REFRESH_DIMENSIONS_SQL = f"""
WITH rejects AS ({DIMENSION_REJECTS_SQL}),
reads AS (
  SELECT 'dim_regions' AS table_name, count(*) AS rows_read FROM dim_regions
  UNION ALL SELECT 'dim_stores', count(*) FROM dim_stores
  UNION ALL SELECT 'dim_products', count(*) FROM dim_products
)
SELECT r.table_name, r.rows_read,
       r.rows_read - (SELECT count(*) FROM rejects j WHERE j.table_name = r.table_name) AS rows_loaded,
       (SELECT count(*) FROM rejects j WHERE j.table_name = r.table_name) AS rows_rejected
FROM reads r
"""

LOAD_PRICE_CHANGES_SQL = f"""
SELECT c.change_id, c.product_id, c.change_date, c.old_price, c.new_price, {PCT_SQL} AS price_change_percent,
       c.change_reason, c.created_at
FROM pricing_changes c
WHERE c.product_id IS NOT NULL AND c.change_date IS NOT NULL AND c.old_price IS NOT NULL
  AND c.new_price IS NOT NULL AND (c.change_reason IS NULL OR length(c.change_reason) <= 500)
  AND EXISTS (SELECT 1 FROM dim_products p WHERE p.product_id = c.product_id)
"""

STREAM_DAILY_KPI_TOTALS_SQL = f"""
WITH {UNIQUE_FACTS}
SELECT metric_date, CAST(sum(revenue) AS DECIMAL(25,2)) AS total_revenue,
       CAST(sum(profit) AS DECIMAL(25,2)) AS total_profit, CAST(sum(units_sold) AS BIGINT) AS total_units,
       count(*) AS transaction_count
FROM facts GROUP BY metric_date
"""
