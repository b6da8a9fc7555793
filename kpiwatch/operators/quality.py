"""Data-quality and readiness checks.

Each report is a handful of counts; counts over one table are fused into a
single aggregate (one scan), and reference checks are anti-joins that keep
only the broken rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from kpiwatch.config import DRIVER_TYPES, KPI_TYPES, STATUSES
from kpiwatch.functions.sql import UNIQUE_FACTS
from kpiwatch.operators.facts import unique_facts
from kpiwatch.operators.reports import DAILY_KPI_SUMMARY_SQL, PRODUCT_PERFORMANCE_SQL, STORE_PERFORMANCE_SQL
from kpiwatch.schemas import KEYS, REQUIRED, TEXT_LIMITS

SEVERITIES = ("critical", "high", "medium", "low")

# Expected row counts of a seeded warehouse: (table, comparison, count).
ROW_COUNT_EXPECTATIONS = (
    ("dim_regions", "==", 5),
    ("dim_stores", "==", 50),
    ("dim_products", "==", 100),
    ("fact_kpi_metrics", ">=", 1000),
    ("pricing_changes", ">=", 20),
)

# Minimum row counts before each load stage: stage -> ((table, minimum), ...).
STAGE_MINIMUMS = (
    ("facts", (("dim_regions", 5), ("dim_stores", 50), ("dim_products", 100))),
    ("prices", (("dim_products", 100), ("fact_kpi_metrics", 1000))),
    ("views", (("fact_kpi_metrics", 1000),)),
)


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def _status(passed: Column, yes: str = "PASS", no: str = "FAIL") -> Column:
    return F.when(passed, F.lit(yes)).otherwise(F.lit(no))


def _counts(tables: dict) -> DataFrame:
    return _union([
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ])


def row_count_report(tables: dict, expectations=ROW_COUNT_EXPECTATIONS,
                     always_ready=("anomaly_log",)) -> DataFrame:
    """Row counts against expected sizes; tables in ``always_ready`` are READY."""
    rows = []
    for name, op, n in expectations:
        c = tables[name].agg(F.count(F.lit(1)).alias("row_count"))
        ok = (F.col("row_count") == n) if op == "==" else (F.col("row_count") >= n)
        rows.append(c.select(F.lit(name).alias("table_name"), "row_count", _status(ok).alias("status")))
    for name in always_ready:
        c = tables[name].agg(F.count(F.lit(1)).alias("row_count"))
        rows.append(c.select(F.lit(name).alias("table_name"), "row_count", F.lit("READY").alias("status")))
    return _union(rows)


def readiness_report(tables: dict, stages=STAGE_MINIMUMS) -> DataFrame:
    """Per (stage, table): required minimum, count, passed, and whether the stage is ready."""
    needed = sorted({t for _, checks in stages for t, _ in checks})
    counts = _counts({t: tables[t] for t in needed})
    spark = counts.sparkSession
    schema = StructType([
        StructField("stage", StringType()), StructField("table_name", StringType()),
        StructField("required_min", LongType()),
    ])
    reqs = spark.createDataFrame(
        [(stage, t, int(m)) for stage, checks in stages for t, m in checks], schema
    )
    joined = reqs.join(counts, "table_name", "inner").withColumn(
        "passed", F.col("row_count") >= F.col("required_min")
    )
    ready = joined.groupBy("stage").agg(F.bool_and("passed").alias("stage_ready"))
    return joined.join(ready, "stage").select(
        "stage", "table_name", "required_min", "row_count", "passed", "stage_ready"
    )


def integrity_report(regions: DataFrame, stores: DataFrame, products: DataFrame,
                     facts: DataFrame, assume_unique: bool = False) -> DataFrame:
    """Five issue counts, each passing at zero."""
    stores_wo_region = stores.select("region_id").join(
        regions.select("region_id"), "region_id", "left_anti"
    ).agg(F.count(F.lit(1)).alias("issues")).select(F.lit("stores_without_region").alias("check_name"), "issues")

    # All checks of the facts read one row per (store, product), so the feed is
    # de-duplicated once and a hot store is combined before the joins.
    pairs = unique_facts(facts, ["store_id", "product_id", "revenue"], assume_unique).groupBy(
        "store_id", "product_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("revenue") < 0).alias("negative"),
        F.count_if(F.col("revenue").isNull()).alias("missing"),
    )
    for key, parent in (("store_id", stores), ("product_id", products)):
        known = parent.select(key, F.lit(True).alias(f"{key}_known")).distinct()
        pairs = pairs.join(known, key, "left")
    fact_issues = pairs.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in (
        ("facts_without_store", F.when(F.col("store_id_known").isNull(), F.col("n"))),
        ("facts_without_product", F.when(F.col("product_id_known").isNull(), F.col("n"))),
        ("negative_revenue", F.col("negative")),
        ("null_revenue", F.col("missing")),
    )])
    fact_issues = fact_issues.unpivot([], fact_issues.columns, "check_name", "issues")
    out = stores_wo_region.unionByName(fact_issues)
    return out.select("check_name", F.col("issues").cast(LongType()).alias("issues"),
                      _status(F.col("issues") == 0).alias("status"))


def fact_quality_report(facts: DataFrame, assume_unique: bool = False) -> DataFrame:
    """Counts of null revenue, negative revenue and zero units, in one scan."""
    f = unique_facts(facts, ["revenue", "units_sold"], assume_unique)
    return f.agg(
        F.count_if(F.col("revenue").isNull()).alias("null_revenue"),
        F.count_if(F.col("revenue") < 0).alias("negative_revenue"),
        F.count_if(F.col("units_sold") == 0).alias("zero_units"),
    ).unpivot([], ["null_revenue", "negative_revenue", "zero_units"], "check_name", "issues")


def pricing_quality_report(changes: DataFrame, products: DataFrame) -> DataFrame:
    """Counts of missing values, negative or zero prices and unknown products."""
    known = products.select("product_id", F.lit(True).alias("_known"))
    c = changes.join(known, "product_id", "left")
    nulls = (F.col("product_id").isNull() | F.col("change_date").isNull()
             | F.col("old_price").isNull() | F.col("new_price").isNull())
    return c.agg(
        F.count_if(nulls).alias("null_values"),
        F.count_if((F.col("old_price") < 0) | (F.col("new_price") < 0)).alias("negative_prices"),
        F.count_if((F.col("old_price") == 0) | (F.col("new_price") == 0)).alias("zero_prices"),
        F.count_if(F.col("_known").isNull()).alias("invalid_product"),
    ).unpivot([], ["null_values", "negative_prices", "zero_prices", "invalid_product"], "check_name", "issues")


def view_health_report(views: dict) -> DataFrame:
    """Row count of each reporting view, passing above zero."""
    counts = _union([
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("view_name"), "row_count")
        for name, df in views.items()
    ])
    return counts.select("view_name", "row_count", _status(F.col("row_count") > 0).alias("status"))


def orphan_rows(regions: DataFrame, stores: DataFrame, products: DataFrame, facts: DataFrame,
                changes: DataFrame, assume_unique: bool = False) -> DataFrame:
    """One row per broken reference; a null reference counts as broken."""
    f = unique_facts(facts, ["store_id", "product_id"], assume_unique)

    def broken(child, child_table, child_key, ref_col, parent, parent_key):
        return child.select(F.col(child_key).alias("child_id"), F.col(ref_col).alias("ref_value")).join(
            parent.select(F.col(parent_key).alias("ref_value")), "ref_value", "left_anti"
        ).select(
            F.lit(child_table).alias("child_table"), "child_id", F.lit(ref_col).alias("ref_column"), "ref_value"
        )

    return _union([
        broken(stores, "dim_stores", "store_id", "region_id", regions, "region_id"),
        broken(f, "fact_kpi_metrics", "metric_id", "store_id", stores, "store_id"),
        broken(f, "fact_kpi_metrics", "metric_id", "product_id", products, "product_id"),
        broken(changes, "pricing_changes", "change_id", "product_id", products, "product_id"),
    ])


def date_coverage(sources: dict) -> DataFrame:
    """First and last date, days spanned and distinct dates per ``{label: (df, column)}``."""
    parts = []
    for label, (df, col) in sources.items():
        d = df.select(F.col(col).alias("d")).where(F.col("d").isNotNull())
        parts.append(d.agg(
            F.min("d").alias("first_date"), F.max("d").alias("last_date"),
            F.countDistinct("d").alias("distinct_dates"),
        ).select(
            F.lit(label).alias("source"), "first_date", "last_date",
            (F.datediff("last_date", "first_date") + 1).cast(IntegerType()).alias("days_covered"),
            "distinct_dates",
        ))
    return _union(parts)


# Allowed values of enumerated columns.
ENUMERATIONS = {
    "anomaly_log": {"kpi_type": KPI_TYPES, "severity": SEVERITIES, "status": STATUSES},
    "root_cause_drivers": {"driver_type": DRIVER_TYPES},
}

# Declared references: table -> ((column, parent table, parent key), ...).
REFERENCES = {
    "dim_stores": (("region_id", "dim_regions", "region_id"),),
    "fact_kpi_metrics": (
        ("store_id", "dim_stores", "store_id"),
        ("product_id", "dim_products", "product_id"),
        ("region_id", "dim_regions", "region_id"),
    ),
    "pricing_changes": (("product_id", "dim_products", "product_id"),),
    "root_cause_drivers": (("anomaly_id", "anomaly_log", "anomaly_id"),),
}


def constraint_violations(tables: dict) -> DataFrame:
    """Every declared-constraint violation, one row per (table, key, rule, column).

    Rules: ``null_key``, ``duplicate_key`` (one row per repeated key with the
    number of copies in ``detail``), ``null_required``, ``too_long``,
    ``bad_value`` (enumerations) and ``missing_reference``.  Row-level rules
    are evaluated in one pass per table: each row emits the array of rules it
    breaks, which is exploded, so clean rows produce nothing.
    """
    parts = []
    for name, df in tables.items():
        key = KEYS[name]
        checks = []
        for col in REQUIRED.get(name, ()):
            checks.append(F.when(F.col(col).isNull(), F.struct(
                F.lit("null_required").alias("rule"), F.lit(col).alias("column_name"),
                F.lit(None).cast(StringType()).alias("detail"))))
        for col, limit in TEXT_LIMITS.get(name, {}).items():
            checks.append(F.when(F.char_length(col) > limit, F.struct(
                F.lit("too_long").alias("rule"), F.lit(col).alias("column_name"),
                F.char_length(col).cast(StringType()).alias("detail"))))
        for col, allowed in ENUMERATIONS.get(name, {}).items():
            checks.append(F.when(F.col(col).isNotNull() & ~F.col(col).isin(list(allowed)), F.struct(
                F.lit("bad_value").alias("rule"), F.lit(col).alias("column_name"), F.col(col).alias("detail"))))
        checks.append(F.when(F.col(key).isNull(), F.struct(
            F.lit("null_key").alias("rule"), F.lit(key).alias("column_name"),
            F.lit(None).cast(StringType()).alias("detail"))))
        row_rules = df.select(F.col(key).alias("row_key"), F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("v"))
        parts.append(row_rules.select(F.lit(name).alias("table_name"), "row_key", "v.rule", "v.column_name", "v.detail"))
        dups = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("row_key")).agg(
            F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        parts.append(dups.select(F.lit(name).alias("table_name"), "row_key", F.lit("duplicate_key").alias("rule"),
                                 F.lit(key).alias("column_name"), F.col("n").cast(StringType()).alias("detail")))
        for col, parent, pkey in REFERENCES.get(name, ()):
            if parent not in tables:
                continue
            missing = df.where(F.col(col).isNotNull()).select(F.col(key).alias("row_key"), F.col(col).alias("ref")).join(
                tables[parent].select(F.col(pkey).alias("ref")), "ref", "left_anti")
            parts.append(missing.select(F.lit(name).alias("table_name"), "row_key",
                                        F.lit("missing_reference").alias("rule"), F.lit(col).alias("column_name"),
                                        F.col("ref").cast(StringType()).alias("detail")))
    return _union(parts)


# -- DuckDB statements of the results ----------------------------------------
ROW_COUNT_REPORT_SQL = """
SELECT 'dim_regions' AS table_name, count(*) AS row_count,
       CASE WHEN count(*) = 5 THEN 'PASS' ELSE 'FAIL' END AS status FROM dim_regions
UNION ALL SELECT 'dim_stores', count(*), CASE WHEN count(*) = 50 THEN 'PASS' ELSE 'FAIL' END FROM dim_stores
UNION ALL SELECT 'dim_products', count(*), CASE WHEN count(*) = 100 THEN 'PASS' ELSE 'FAIL' END FROM dim_products
UNION ALL SELECT 'fact_kpi_metrics', count(*), CASE WHEN count(*) >= 1000 THEN 'PASS' ELSE 'FAIL' END
  FROM fact_kpi_metrics
UNION ALL SELECT 'pricing_changes', count(*), CASE WHEN count(*) >= 20 THEN 'PASS' ELSE 'FAIL' END
  FROM pricing_changes
UNION ALL SELECT 'anomaly_log', count(*), 'READY' FROM anomaly_log
"""

READINESS_REPORT_SQL = """
WITH counts AS (
  SELECT 'dim_regions' AS table_name, count(*) AS row_count FROM dim_regions
  UNION ALL SELECT 'dim_stores', count(*) FROM dim_stores
  UNION ALL SELECT 'dim_products', count(*) FROM dim_products
  UNION ALL SELECT 'fact_kpi_metrics', count(*) FROM fact_kpi_metrics
),
req(stage, table_name, required_min) AS (VALUES
  ('facts', 'dim_regions', 5), ('facts', 'dim_stores', 50), ('facts', 'dim_products', 100),
  ('prices', 'dim_products', 100), ('prices', 'fact_kpi_metrics', 1000), ('views', 'fact_kpi_metrics', 1000)
),
j AS (
  SELECT r.stage, r.table_name, CAST(r.required_min AS BIGINT) AS required_min, c.row_count,
         c.row_count >= r.required_min AS passed
  FROM req r JOIN counts c USING (table_name)
)
SELECT *, bool_and(passed) OVER (PARTITION BY stage) AS stage_ready FROM j
"""

INTEGRITY_REPORT_SQL = f"""
WITH {UNIQUE_FACTS},
c AS (
  SELECT 'stores_without_region' AS check_name,
         (SELECT count(*) FROM dim_stores WHERE region_id IS NULL
            OR region_id NOT IN (SELECT region_id FROM dim_regions WHERE region_id IS NOT NULL)) AS issues
  UNION ALL SELECT 'facts_without_store', (SELECT count(*) FROM facts
            WHERE store_id NOT IN (SELECT store_id FROM dim_stores WHERE store_id IS NOT NULL))
  UNION ALL SELECT 'facts_without_product', (SELECT count(*) FROM facts
            WHERE product_id NOT IN (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL))
  UNION ALL SELECT 'negative_revenue', (SELECT count(*) FROM facts WHERE revenue < 0)
  UNION ALL SELECT 'null_revenue', (SELECT count(*) FROM facts WHERE revenue IS NULL)
)
SELECT check_name, CAST(issues AS BIGINT) AS issues, CASE WHEN issues = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM c
"""

FACT_QUALITY_REPORT_SQL = f"""
WITH {UNIQUE_FACTS}
SELECT 'null_revenue' AS check_name, count(*) FILTER (WHERE revenue IS NULL) AS issues FROM facts
UNION ALL SELECT 'negative_revenue', count(*) FILTER (WHERE revenue < 0) FROM facts
UNION ALL SELECT 'zero_units', count(*) FILTER (WHERE units_sold = 0) FROM facts
"""

PRICING_QUALITY_REPORT_SQL = """
WITH c AS (
  SELECT pc.*, p.product_id IS NOT NULL AS known
  FROM pricing_changes pc LEFT JOIN dim_products p ON p.product_id = pc.product_id
)
SELECT 'null_values' AS check_name,
       count(*) FILTER (WHERE product_id IS NULL OR change_date IS NULL OR old_price IS NULL OR new_price IS NULL)
         AS issues FROM c
UNION ALL SELECT 'negative_prices', count(*) FILTER (WHERE old_price < 0 OR new_price < 0) FROM c
UNION ALL SELECT 'zero_prices', count(*) FILTER (WHERE old_price = 0 OR new_price = 0) FROM c
UNION ALL SELECT 'invalid_product', count(*) FILTER (WHERE NOT known) FROM c
"""

ORPHAN_ROWS_SQL = f"""
WITH {UNIQUE_FACTS}
SELECT 'dim_stores' AS child_table, store_id AS child_id, 'region_id' AS ref_column, region_id AS ref_value
FROM dim_stores s WHERE NOT EXISTS (SELECT 1 FROM dim_regions r WHERE r.region_id = s.region_id)
UNION ALL
SELECT 'fact_kpi_metrics', metric_id, 'store_id', store_id
FROM facts f WHERE NOT EXISTS (SELECT 1 FROM dim_stores s WHERE s.store_id = f.store_id)
UNION ALL
SELECT 'fact_kpi_metrics', metric_id, 'product_id', product_id
FROM facts f WHERE NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_id = f.product_id)
UNION ALL
SELECT 'pricing_changes', change_id, 'product_id', product_id
FROM pricing_changes c WHERE NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_id = c.product_id)
"""

DATE_COVERAGE_SQL = """
SELECT 'fact_kpi_metrics.metric_date' AS source, min(metric_date) AS first_date, max(metric_date) AS last_date,
       CAST(date_diff('day', min(metric_date), max(metric_date)) + 1 AS INTEGER) AS days_covered,
       count(DISTINCT metric_date) AS distinct_dates
FROM fact_kpi_metrics
UNION ALL SELECT 'pricing_changes.change_date', min(change_date), max(change_date),
       CAST(date_diff('day', min(change_date), max(change_date)) + 1 AS INTEGER), count(DISTINCT change_date)
FROM pricing_changes
UNION ALL SELECT 'anomaly_log.metric_date', min(metric_date), max(metric_date),
       CAST(date_diff('day', min(metric_date), max(metric_date)) + 1 AS INTEGER), count(DISTINCT metric_date)
FROM anomaly_log
"""

VIEW_HEALTH_REPORT_SQL = f"""
WITH c AS (
  SELECT 'daily_kpi_summary' AS view_name, (SELECT count(*) FROM ({DAILY_KPI_SUMMARY_SQL})) AS row_count
  UNION ALL SELECT 'store_performance', (SELECT count(*) FROM ({STORE_PERFORMANCE_SQL}))
  UNION ALL SELECT 'product_performance', (SELECT count(*) FROM ({PRODUCT_PERFORMANCE_SQL}))
)
SELECT view_name, row_count, CASE WHEN row_count > 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM c
"""
