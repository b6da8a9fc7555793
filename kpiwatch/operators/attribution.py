"""Root-cause attribution of anomalous days.

For an anomaly on day ``d`` of KPI ``k``, every store, product and region is
compared between the day and its baseline, the ``lookback_days`` calendar
days before it.  All anomalies and all three dimensions run in one plan:

1. Each anomaly is expanded to the dates it needs (``d - lookback .. d``),
   at most ``lookback + 1`` rows per anomaly and at most three anomalies
   (one per KPI) per date, so this side is small and is broadcast; the date
   equi-join replaces a range (nested-loop) join.
2. The facts are cut to the dates inside some window (a broadcast semi-join
   on distinct calendar dates) and reduced to member-day sums
   ``(metric_date, driver_type, member_id) -> KPI sums``.  This is the
   attribution's only pass over the facts; partial aggregation absorbs hot
   members (the web storefront holds a large share of all rows) before the
   shuffle.
3. Member-day rows are summed back per (anomaly, member), joined to the
   per-anomaly totals (broadcast, one row per anomaly), filtered, named, and
   ranked within (anomaly, driver_type) with ``row_number <= top_n``, which
   Spark evaluates as a partial group limit before the ranking shuffle, so
   no task ever holds all members of an anomaly.

The day's total change comes from the daily KPI totals over *all* facts,
members or not, so rows of unnamed or unknown members still count in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, IntegerType

from kpiwatch.config import KPI_TYPES, DetectionConfig
from kpiwatch.functions.sql import DAILY_SERIES, SCORED_SERIES, UNIQUE_FACTS
from kpiwatch.operators.facts import unique_facts

TOTAL = DecimalType(25, 2)

# Driver dimensions: (driver_type, fact column holding the member id).
DIMENSIONS = (("store", "store_id"), ("product", "product_id"), ("region", "region_id"))
# Stands for all facts of a day among the members.
EVERYTHING = "everything"


def driver_type_position(col: Column) -> Column:
    """Canonical position of a driver_type: store 1, product 2, region 3, pricing 4."""
    return (
        F.when(col == "store", 1).when(col == "product", 2)
        .when(col == "region", 3).when(col == "pricing", 4)
    )


def member_names(stores: DataFrame, products: DataFrame, regions: DataFrame) -> DataFrame:
    """``(driver_type, member_id, member_name)`` for every named dimension member."""
    parts = [
        stores.select(F.lit("store").alias("driver_type"), F.col("store_id").alias("member_id"),
                      F.col("store_name").alias("member_name")),
        products.select(F.lit("product").alias("driver_type"), F.col("product_id").alias("member_id"),
                        F.col("product_name").alias("member_name")),
        regions.select(F.lit("region").alias("driver_type"), F.col("region_id").alias("member_id"),
                       F.col("region_name").alias("member_name")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("member_id").isNotNull() & F.col("member_name").isNotNull())


def member_day_sums(facts: DataFrame, kpis=KPI_TYPES, assume_unique: bool = False,
                    with_totals: bool = False) -> DataFrame:
    """KPI sums per (metric_date, driver_type, member_id); null member ids dropped.

    ``with_totals`` adds each day's sums over all facts (see ``day_totals``),
    so that one pass over the facts serves detection and attribution.
    """
    kpis = list(kpis)
    base = unique_facts(
        facts, ["metric_date", *[c for _, c in DIMENSIONS], *kpis], assume_unique
    )
    members = [(t, F.col(c)) for t, c in DIMENSIONS]
    if with_totals:
        members.append((EVERYTHING, F.lit(0).cast("bigint")))
    members = F.array(*[F.struct(F.lit(t).alias("driver_type"), c.alias("member_id")) for t, c in members])
    exploded = base.select("metric_date", *kpis, F.explode(members).alias("m")).where(
        F.col("m.member_id").isNotNull()
    )
    return exploded.groupBy(
        "metric_date",
        F.col("m.driver_type").alias("driver_type"),
        F.col("m.member_id").alias("member_id"),
    ).agg(*[F.sum(k).cast(TOTAL).alias(k) for k in kpis])


def day_totals(sums: DataFrame, kpis=KPI_TYPES) -> DataFrame:
    """The daily KPI series (kpi_type, metric_date, value) from member-day sums with totals."""
    return sums.where(F.col("driver_type") == EVERYTHING).select("metric_date", *kpis).unpivot(
        "metric_date", list(kpis), "kpi_type", "value").select("kpi_type", "metric_date", "value")


def _kpi_value(kpis) -> Column:
    expr = None
    for k in kpis:
        expr = F.when(F.col("kpi_type") == k, F.col(k)) if expr is None else expr.when(
            F.col("kpi_type") == k, F.col(k)
        )
    return expr


def _expand(anomalies: DataFrame, lookback: int) -> DataFrame:
    """One row per (anomaly, fact_date) for the baseline days and the day itself."""
    d = F.col("metric_date")
    return anomalies.select(
        "kpi_type",
        d.alias("anomaly_date"),
        F.explode(F.sequence(F.date_sub(d, lookback), d)).alias("fact_date"),
    ).withColumn("is_day", F.col("fact_date") == F.col("anomaly_date"))


def anomaly_totals(daily: DataFrame, anomalies: DataFrame, lookback: int) -> DataFrame:
    """Per anomaly: the day's total, the baseline total and baseline date count.

    ``daily`` is the long daily KPI series over all facts.
    """
    expanded = _expand(anomalies.select("kpi_type", "metric_date").distinct(), lookback)
    joined = expanded.join(
        daily.withColumnRenamed("metric_date", "fact_date"), ["kpi_type", "fact_date"], "inner"
    )
    return joined.groupBy("kpi_type", "anomaly_date").agg(
        F.coalesce(F.sum(F.when(F.col("is_day"), F.col("value"))), F.lit(0)).cast(TOTAL).alias("day_total"),
        F.coalesce(F.sum(F.when(~F.col("is_day"), F.col("value"))), F.lit(0)).cast(TOTAL).alias("baseline_total"),
        F.count(F.when(F.col("is_day"), F.lit(1))).alias("day_dates"),
        F.count(F.when(~F.col("is_day"), F.lit(1))).alias("baseline_dates"),
    )


def root_cause_candidates(facts: DataFrame, daily: DataFrame, anomalies: DataFrame,
                          stores: DataFrame, products: DataFrame, regions: DataFrame,
                          config: DetectionConfig = DetectionConfig(), baseline: str = "sum",
                          assume_unique: bool = False) -> DataFrame:
    """Ranked drivers of every (kpi_type, metric_date) in ``anomalies``.

    ``baseline="sum"`` compares the day with the baseline's sum;
    ``baseline="mean"`` with the member's mean over the baseline dates that
    have any fact.  Filtering and ranking use exact decimal arithmetic
    (within one anomaly and driver_type the total is fixed, so the order of
    abs(contribution) is the order of abs(impact)).
    """
    needed = facts_in_windows(facts, anomalies, config.lookback_days)
    changes = member_changes(member_day_sums(needed, config.kpis, assume_unique), daily, anomalies, config, baseline)
    return strongest_members(changes, member_names(stores, products, regions), config, baseline)


def facts_in_windows(facts: DataFrame, anomalies: DataFrame, lookback: int) -> DataFrame:
    """The facts dated on an anomaly's day or inside its baseline."""
    # The dates are distinct calendar dates (bounded by the span of the data,
    # not by its volume), so they are broadcast and the semi-join runs before
    # any de-duplication shuffle.
    dates = _expand(anomalies.select("kpi_type", "metric_date").distinct(), lookback)
    return facts.join(F.broadcast(dates.select(F.col("fact_date").alias("metric_date")).distinct()),
                      "metric_date", "left_semi")


def large_members(sums: DataFrame, daily: DataFrame, anomalies: DataFrame,
                  config: DetectionConfig = DetectionConfig()) -> DataFrame:
    """Pairs of anomaly and member, with no pair missing that passes the filter of ``member_changes``.

    A member's change is at most the sum of its absolute values over the
    anomaly's days, hence over the anomaly's year and the ``lookback_days`` before
    it.  Few members are that large, however many there are, so the
    others need not be compared with each anomaly.
    """
    kpis = list(config.kpis)
    years = F.array_distinct(F.array(F.year("metric_date"), F.year(F.date_add("metric_date", config.lookback_days))))
    sizes = (sums.where(F.col("driver_type") != EVERYTHING)
             .select("driver_type", "member_id", *kpis, F.explode(years).alias("year"))
             .groupBy("driver_type", "member_id", "year")
             .agg(*[F.coalesce(F.sum(F.abs(k)), F.lit(0)).cast(TOTAL).alias(k) for k in kpis])
             .unpivot(["driver_type", "member_id", "year"], kpis, "kpi_type", "size"))
    totals = anomaly_totals(daily, anomalies, config.lookback_days).where("day_dates > 0 and baseline_dates > 0").select(
        "kpi_type", "anomaly_date", F.year("anomaly_date").alias("year"),
        (F.col("day_total") - F.col("baseline_total")).alias("total_x"))
    return (sizes.join(F.broadcast(totals), ["kpi_type", "year"]).where(_explains("size", config))
            .select("kpi_type", "anomaly_date", "driver_type", "member_id"))


def _explains(impact: str, config: DetectionConfig) -> Column:
    """Whether ``impact`` is a large enough share of the anomaly's total change, ``total_x``."""
    min_c = F.lit(str(config.min_contribution)).cast(DecimalType(10, 4))
    return F.when(F.col("total_x") == 0, F.lit(0) >= min_c).otherwise(
        F.abs(F.col(impact)) * F.lit(100) >= min_c * F.abs(F.col("total_x")))


def member_changes(sums: DataFrame, daily: DataFrame, anomalies: DataFrame,
                   config: DetectionConfig = DetectionConfig(), baseline: str = "sum",
                   among: DataFrame | None = None) -> DataFrame:
    """Members whose change explains enough of an anomaly, from their day sums (see ``member_day_sums``).

    ``among`` has the pairs to compare (see ``large_members``, for the baseline
    "sum"); without it, every member is compared with every anomaly.
    """
    if baseline not in ("sum", "mean"):
        raise ValueError(f"baseline must be 'sum' or 'mean', not {baseline!r}")
    kpis = list(config.kpis)
    keys = anomalies.select("kpi_type", "metric_date").distinct()
    totals = anomaly_totals(daily, keys, config.lookback_days).where(
        (F.col("day_dates") > 0) & (F.col("baseline_dates") > 0)
    )
    sums = sums.where(F.col("driver_type") != EVERYTHING).withColumnRenamed("metric_date", "fact_date")
    if among is None:
        # The expanded anomalies (at most lookback + 1 rows per anomaly) are the
        # broadcast side; the member-day sums keep their own partitioning.
        paired = F.broadcast(_expand(keys, config.lookback_days)).join(sums, "fact_date", "inner")
    else:
        paired = sums.join(among, ["driver_type", "member_id"]).where(
            F.col("fact_date").between(F.date_sub("anomaly_date", config.lookback_days), F.col("anomaly_date"))
        ).withColumn("is_day", F.col("fact_date") == F.col("anomaly_date"))
    paired = paired.select(
        "kpi_type", "anomaly_date", "is_day", "driver_type", "member_id", _kpi_value(kpis).alias("v")
    )
    per_member = paired.groupBy("kpi_type", "anomaly_date", "driver_type", "member_id").agg(
        F.coalesce(F.sum(F.when(~F.col("is_day"), F.col("v"))), F.lit(0)).cast(TOTAL).alias("normal_sum"),
        F.coalesce(F.sum(F.when(F.col("is_day"), F.col("v"))), F.lit(0)).cast(TOTAL).alias("anomaly_value"),
    )
    # One row per anomaly (at most three KPIs per date), so it is broadcast:
    # the candidates keep their member partitioning and the ranking below
    # applies its group limit before its own shuffle, instead of gathering
    # every member of an anomaly into one task.
    cand = per_member.join(F.broadcast(totals), ["kpi_type", "anomaly_date"], "inner")

    k = F.col("baseline_dates")
    if baseline == "sum":
        # Exact: impact and total in decimals.
        impact_x = F.col("anomaly_value") - F.col("normal_sum")
        total_x = F.col("day_total") - F.col("baseline_total")
    else:
        # Scaled by k to stay exact: impact * k and total * k.
        impact_x = F.col("anomaly_value") * k - F.col("normal_sum")
        total_x = F.col("day_total") * k - F.col("baseline_total")
    cand = cand.withColumn("impact_x", impact_x).withColumn("total_x", total_x)
    return cand.where(_explains("impact_x", config))


def strongest_members(changes: DataFrame, names: DataFrame, config: DetectionConfig = DetectionConfig(),
                      baseline: str = "sum") -> DataFrame:
    """The named members with the largest changes per anomaly and driver_type.

    ``names`` has driver_type, member_id and member_name; with an
    anomaly_date, a member counts only for the anomalies of that date.
    """
    named = changes.join(names, [c for c in names.columns if c != "member_name"], "inner")
    w = Window.partitionBy("kpi_type", "anomaly_date", "driver_type").orderBy(
        F.abs(F.col("impact_x")).desc(), F.col("member_id").asc()
    )
    ranked = named.withColumn("driver_rank", F.row_number().over(w)).where(
        F.col("driver_rank") <= config.top_n
    )

    contribution = F.when(
        F.col("total_x") == 0, F.lit(0.0)
    ).otherwise(F.col("impact_x").cast(DoubleType()) / F.col("total_x").cast(DoubleType()) * F.lit(100.0))
    if baseline == "sum":
        normal = F.col("normal_sum")
        impact = F.col("impact_x").cast(TOTAL)
    else:
        kd = F.col("baseline_dates").cast(DoubleType())
        normal = F.col("normal_sum").cast(DoubleType()) / kd
        impact = F.col("anomaly_value").cast(DoubleType()) - normal
    return ranked.select(
        "kpi_type",
        F.col("anomaly_date").alias("metric_date"),
        "driver_type",
        F.col("member_id").alias("driver_entity_id"),
        F.col("member_name").alias("driver_entity_name"),
        normal.alias("normal_value"),
        "anomaly_value",
        impact.alias("impact_value"),
        contribution.alias("contribution_percent"),
        F.col("driver_rank").cast(IntegerType()).alias("driver_rank"),
        # Exact parts for callers that store a rounded contribution.
        "impact_x",
        "total_x",
    )


def find_root_causes(facts: DataFrame, daily: DataFrame, anomalies: DataFrame,
                     stores: DataFrame, products: DataFrame, regions: DataFrame,
                     config: DetectionConfig = DetectionConfig(), baseline: str = "sum",
                     assume_unique: bool = False) -> DataFrame:
    """The public attribution result (without the exact helper columns)."""
    return root_cause_candidates(
        facts, daily, anomalies, stores, products, regions, config, baseline, assume_unique
    ).drop("impact_x", "total_x")


# -- DuckDB statements of the results ----------------------------------------
def root_cause_base_sql(anomalies_sql: str) -> str:
    """The attribution statement's common part, for the anomalies selected by ``anomalies_sql``."""
    return f"""
WITH {UNIQUE_FACTS}, {DAILY_SERIES}, {SCORED_SERIES},
anomalies AS ({anomalies_sql}),
members AS (
  SELECT metric_date, 'store' AS driver_type, store_id AS member_id, revenue, profit, margin FROM facts
  UNION ALL SELECT metric_date, 'product', product_id, revenue, profit, margin FROM facts
  UNION ALL SELECT metric_date, 'region', region_id, revenue, profit, margin FROM facts
),
fv AS (
  SELECT a.kpi_type, a.metric_date AS d, m.driver_type, m.member_id,
         CASE a.kpi_type WHEN 'revenue' THEN m.revenue WHEN 'profit' THEN m.profit ELSE m.margin END AS v,
         m.metric_date = a.metric_date AS is_day
  FROM anomalies a JOIN members m ON m.metric_date BETWEEN a.metric_date - 28 AND a.metric_date
  WHERE m.member_id IS NOT NULL
),
per AS (
  SELECT kpi_type, d, driver_type, member_id,
         coalesce(sum(v) FILTER (WHERE NOT is_day), 0) AS normal_sum,
         coalesce(sum(v) FILTER (WHERE is_day), 0) AS anomaly_value
  FROM fv GROUP BY ALL
),
tot AS (
  SELECT a.kpi_type, a.metric_date AS d,
         coalesce(sum(s.value) FILTER (WHERE s.metric_date = a.metric_date), 0) AS day_total,
         coalesce(sum(s.value) FILTER (WHERE s.metric_date < a.metric_date), 0) AS base_total,
         count(*) FILTER (WHERE s.metric_date < a.metric_date) AS k,
         count(*) FILTER (WHERE s.metric_date = a.metric_date) AS dn
  FROM anomalies a JOIN series s
    ON s.kpi_type = a.kpi_type AND s.metric_date BETWEEN a.metric_date - 28 AND a.metric_date
  GROUP BY ALL
),
names AS (
  SELECT 'store' AS driver_type, store_id AS member_id, store_name AS name FROM dim_stores
  UNION ALL SELECT 'product', product_id, product_name FROM dim_products
  UNION ALL SELECT 'region', region_id, region_name FROM dim_regions
),
c AS (
  SELECT p.*, t.day_total, t.base_total, t.k, n.name
  FROM per p JOIN tot t USING (kpi_type, d) JOIN names n USING (driver_type, member_id)
  WHERE t.k > 0 AND t.dn > 0 AND n.name IS NOT NULL
)"""


_ROOT_CAUSE_BASE = root_cause_base_sql("SELECT kpi_type, metric_date FROM scored WHERE abs(z_score) > 2.5")

FIND_ROOT_CAUSES_SQL = _ROOT_CAUSE_BASE + """,
f AS (
  SELECT *, anomaly_value - normal_sum AS impact,
         CASE WHEN day_total - base_total = 0 THEN 0.0
              ELSE CAST(anomaly_value - normal_sum AS DOUBLE) / CAST(day_total - base_total AS DOUBLE) * 100 END AS pct
  FROM c
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY kpi_type, d, driver_type ORDER BY abs(pct) DESC, member_id) AS rk
  FROM f WHERE abs(pct) >= 2.0
)
SELECT kpi_type, d AS metric_date, driver_type, member_id AS driver_entity_id, name AS driver_entity_name,
       CAST(normal_sum AS DECIMAL(25,2)) AS normal_value, CAST(anomaly_value AS DECIMAL(25,2)) AS anomaly_value,
       CAST(impact AS DECIMAL(25,2)) AS impact_value, pct AS contribution_percent, CAST(rk AS INTEGER) AS driver_rank
FROM r WHERE rk <= 5
"""

FIND_ROOT_CAUSES_MEAN_BASELINE_SQL = _ROOT_CAUSE_BASE + """,
f AS (
  SELECT *, CAST(normal_sum AS DOUBLE) / k AS normal_value,
         CAST(anomaly_value AS DOUBLE) - CAST(normal_sum AS DOUBLE) / k AS impact,
         CAST(day_total AS DOUBLE) - CAST(base_total AS DOUBLE) / k AS total
  FROM c
),
g AS (SELECT *, CASE WHEN total = 0 THEN 0.0 ELSE impact / total * 100 END AS pct FROM f),
r AS (
  SELECT *, row_number() OVER (PARTITION BY kpi_type, d, driver_type ORDER BY abs(pct) DESC, member_id) AS rk
  FROM g WHERE abs(pct) >= 2.0
)
SELECT kpi_type, d AS metric_date, driver_type, member_id AS driver_entity_id, name AS driver_entity_name,
       normal_value, CAST(anomaly_value AS DECIMAL(25,2)) AS anomaly_value, impact AS impact_value,
       pct AS contribution_percent, CAST(rk AS INTEGER) AS driver_rank
FROM r WHERE rk <= 5
"""
