"""Causes that are combinations of labels, such as one category in one region.

A combination fixes one or more of the labels ``store_type``, ``category`` and
``region_id``; every subset of them is a level of a lattice.  The facts are
read once and summed per day and full set of labels: a table as large as the calendar times
the labels' values, however many facts there are.  All levels, for all
anomalies, come from it.

A combination explains an anomaly if its change is a large enough part of the
day's.  It gives way to a more specific one that holds most of its change, and
what remains is cut to the most general combinations.
"""

from __future__ import annotations

from itertools import combinations as subsets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiwatch.config import DetectionConfig
from kpiwatch.functions.labels import clean_label, clean_label_sql
from kpiwatch.functions.sql import DAILY_SERIES, SCORED_SERIES, UNIQUE_FACTS
from kpiwatch.operators.attribution import TOTAL, _expand, _kpi_value, anomaly_totals
from kpiwatch.operators.facts import unique_facts

LABELS = ("store_type", "category", "region_id")


def _compared(text: Column) -> Column:
    """The label in lower case; null if nothing is left of it."""
    return F.nullif(F.lower(clean_label(text)), F.lit(""))


def label_day_sums(facts: DataFrame, stores: DataFrame, products: DataFrame,
                   config: DetectionConfig = DetectionConfig(), assume_unique: bool = False) -> DataFrame:
    """KPI sums per date and set of labels; labels that a fact lacks are null."""
    kpis = list(config.kpis)
    facts = unique_facts(facts, ["metric_date", "store_id", "product_id", "region_id", *kpis], assume_unique)
    return (facts.join(stores.select("store_id", _compared(F.col("store_type")).alias("store_type")), "store_id", "left")
            .join(products.select("product_id", _compared(F.col("category")).alias("category")), "product_id", "left")
            .groupBy("metric_date", *LABELS).agg(*[F.sum(k).cast(TOTAL).alias(k) for k in kpis]))


def _levels(only_smaller: bool = False) -> Column:
    """The row's labels, and each way to leave some but not all of them out, as structs."""
    smaller = [kept for n in range(1, len(LABELS) + (not only_smaller)) for kept in subsets(LABELS, n)]
    return F.array(*[F.struct(*[(F.col(c) if c in kept else F.lit(None).cast("bigint" if c == "region_id" else "string"))
                                .alias(c) for c in LABELS], F.lit(len(kept)).alias("fixed")) for kept in smaller])


def _n_fixed() -> Column:
    return sum((F.col(c).isNotNull().cast("int") for c in LABELS), F.lit(0))


def find_combined_causes(sums: DataFrame, daily: DataFrame, anomalies: DataFrame,
                         config: DetectionConfig = DetectionConfig(), held_by_one: int = 80) -> DataFrame:
    """The most general combinations of labels that explain each anomaly.

    ``sums`` come from ``label_day_sums``, ``daily`` is the series over all
    facts.  The day is compared with the mean over the dates of its baseline
    that have facts.  A combination counts if its change is at least
    ``config.min_contribution`` percent of the day's, unless one that fixes one more
    label has ``held_by_one`` percent of its change or more, in the same direction.
    Comparisons are exact.
    """
    keys = anomalies.select("kpi_type", "metric_date").distinct()
    totals = anomaly_totals(daily, keys, config.lookback_days).where("day_dates > 0 and baseline_dates > 0")
    days = _expand(keys, config.lookback_days)
    value = F.coalesce(F.col("value"), F.lit(0))
    combination = ["kpi_type", "anomaly_date", *LABELS]
    changes = (
        F.broadcast(days).join(sums.withColumnRenamed("metric_date", "fact_date"), "fact_date")
        .select("kpi_type", "anomaly_date", "is_day", _kpi_value(config.kpis).alias("value"), *LABELS)
        # fewer rows before each one is copied to every level
        .groupBy("kpi_type", "anomaly_date", "is_day", *LABELS).agg(F.sum("value").cast(TOTAL).alias("value"))
        .select("kpi_type", "anomaly_date", "is_day", "value", _n_fixed().alias("known"), F.explode(_levels()).alias("level"))
        .select("kpi_type", "anomaly_date", "is_day", "value", "level.*")
        .where(_n_fixed() == F.col("fixed"))  # a label that is missing can't be fixed
        .groupBy(*combination).agg(
            F.sum(F.when(F.col("is_day"), value).otherwise(0)).cast(TOTAL).alias("anomaly_value"),
            F.sum(F.when(F.col("is_day"), 0).otherwise(value)).cast(TOTAL).alias("normal_sum"))
        .join(F.broadcast(totals), ["kpi_type", "anomaly_date"])
        # both times the number of baseline dates, to stay exact
        .withColumn("impact", F.col("anomaly_value") * F.col("baseline_dates") - F.col("normal_sum"))
        .withColumn("total", F.col("day_total") * F.col("baseline_dates") - F.col("baseline_total"))
        .where("total != 0").checkpoint())

    # Each combination tells those that fix one label less what it holds.
    told = changes.select("kpi_type", "anomaly_date", "impact", _n_fixed().alias("own"), F.explode(_levels(True)).alias("level"))
    told = (told.select("kpi_type", "anomaly_date", "impact", "own", "level.*")
            .where((F.col("own") == F.col("fixed") + 1) & (_n_fixed() == F.col("fixed")))
            .groupBy(*combination).agg(F.max("impact").alias("most"), F.min("impact").alias("least")))
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in combination]
    held = F.when(F.col("impact") > 0, F.col("most")).otherwise(-F.col("least"))
    candidates = (
        changes.where(F.abs("impact") * 100 >= F.lit(str(config.min_contribution)).cast("decimal(10,4)") * F.abs("total"))
        .alias("a").join(told.alias("b"), same, "left")
        .where(~F.coalesce(held * 100 >= F.abs("impact") * held_by_one, F.lit(False)))
        .select("a.*").checkpoint())
    refined = (candidates.select("kpi_type", "anomaly_date", F.struct(*LABELS).alias("own"), _n_fixed().alias("known"),
                                 F.explode(_levels(True)).alias("level"))
               .select("kpi_type", "anomaly_date", "own", "known", "level.*")
               .where((F.col("known") > F.col("fixed")) & (_n_fixed() == F.col("fixed")))
               .alias("a").join(candidates.alias("b"), same, "left_semi")
               .select("kpi_type", "anomaly_date", "own.*").distinct())
    dates, mean = F.col("baseline_dates").cast("double"), F.col("normal_sum").cast("double")
    impact = F.col("anomaly_value").cast("double") - mean / dates
    return candidates.alias("a").join(refined.alias("b"), same, "left_anti").select(
        "kpi_type", F.col("anomaly_date").alias("metric_date"), *LABELS, (mean / dates).alias("normal_value"),
        "anomaly_value", impact.alias("impact_value"),
        (impact / (F.col("day_total").cast("double") - F.col("baseline_total").cast("double") / dates) * 100)
        .alias("contribution_percent"))


FIND_COMBINED_CAUSES_SQL = f"""
WITH {UNIQUE_FACTS}, {DAILY_SERIES}, {SCORED_SERIES},
anomalies AS (SELECT kpi_type, metric_date AS d FROM scored WHERE abs(z_score) > 2.5),
labelled AS (
  SELECT f.metric_date, f.revenue, f.profit, f.margin, f.region_id AS r,
         nullif(lower({clean_label_sql('s.store_type')}), '') AS t, nullif(lower({clean_label_sql('p.category')}), '') AS c
  FROM facts f LEFT JOIN dim_stores s ON s.store_id = f.store_id LEFT JOIN dim_products p ON p.product_id = f.product_id
),
v AS (
  SELECT a.kpi_type, a.d, a.d = l.metric_date AS is_day, t, c, r,
         sum(CASE a.kpi_type WHEN 'revenue' THEN revenue WHEN 'profit' THEN profit ELSE margin END) AS v
  FROM anomalies a JOIN labelled l ON l.metric_date BETWEEN a.d - 28 AND a.d GROUP BY ALL
),
tot AS (
  SELECT a.kpi_type, a.d, coalesce(sum(value) FILTER (WHERE metric_date = a.d), 0) AS day_total,
         coalesce(sum(value) FILTER (WHERE metric_date < a.d), 0) AS base_total, count(*) FILTER (WHERE metric_date < a.d) AS k
  FROM anomalies a JOIN series s ON s.kpi_type = a.kpi_type AND s.metric_date BETWEEN a.d - 28 AND a.d GROUP BY ALL
),
cube AS (
  SELECT kpi_type, d, mask, CASE WHEN mask & 1 > 0 THEN t END AS t, CASE WHEN mask & 2 > 0 THEN c END AS c,
         CASE WHEN mask & 4 > 0 THEN r END AS r,
         coalesce(sum(v) FILTER (WHERE is_day), 0) AS day_value, coalesce(sum(v) FILTER (WHERE NOT is_day), 0) AS base_value
  FROM v, (SELECT unnest(range(1, 8)) AS mask)
  WHERE (mask & 1 = 0 OR t IS NOT NULL) AND (mask & 2 = 0 OR c IS NOT NULL) AND (mask & 4 = 0 OR r IS NOT NULL)
  GROUP BY ALL
),
m AS (
  SELECT *, day_value * k - base_value AS impact, day_total * k - base_total AS total FROM cube JOIN tot USING (kpi_type, d)
  WHERE k > 0 AND day_total * k - base_total <> 0
),
cand AS (
  SELECT * FROM m WHERE abs(impact) * 100 >= 2 * abs(total) AND NOT EXISTS (
    SELECT 1 FROM m x WHERE x.kpi_type = m.kpi_type AND x.d = m.d AND x.mask & m.mask = m.mask
      AND bit_count(x.mask) = bit_count(m.mask) + 1 AND (m.t IS NULL OR x.t = m.t) AND (m.c IS NULL OR x.c = m.c)
      AND (m.r IS NULL OR x.r = m.r) AND sign(x.impact) = sign(m.impact) AND 5 * abs(x.impact) >= 4 * abs(m.impact))
)
SELECT kpi_type, d AS metric_date, t AS store_type, c AS category, r AS region_id,
       CAST(base_value AS DOUBLE) / k AS normal_value, CAST(day_value AS DECIMAL(25,2)) AS anomaly_value,
       CAST(day_value AS DOUBLE) - CAST(base_value AS DOUBLE) / k AS impact_value,
       CAST(impact AS DOUBLE) / CAST(total AS DOUBLE) * 100 AS contribution_percent
FROM cand WHERE NOT EXISTS (
  SELECT 1 FROM cand x WHERE x.kpi_type = cand.kpi_type AND x.d = cand.d AND x.mask <> cand.mask AND x.mask & cand.mask = x.mask
    AND (x.t IS NULL OR x.t = cand.t) AND (x.c IS NULL OR x.c = cand.c) AND (x.r IS NULL OR x.r = cand.r))
"""
