"""Models learned from the facts: KPI forecasts and unusual store-days."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiwatch.operators.facts import unique_facts

HORIZON_DAYS = 28


def forecast_kpis(daily: DataFrame, as_of: str, n_origins: int = 13) -> DataFrame:
    """Forecasts of the 28 days after ``as_of`` and after earlier dates, 28 days apart, with the real values.

    ``daily`` is the long daily KPI series.  A forecast is the median level of
    the last 28 days, with the weekday's effect taken out, times the effect of
    the forecast day's weekday.  The effects are medians over the last 52
    weeks.  Only values up to the origin date are used.  A KPI without any
    value there is forecast as 0.
    """
    last = dt.date.fromisoformat(as_of)
    origins = F.explode(F.array(*[F.lit(last - dt.timedelta(days=HORIZON_DAYS * i)) for i in range(n_origins)]))
    # One row per KPI, day and origin: a few thousand, whatever the number of facts.
    past = (daily.withColumn("origin_date", origins).where("metric_date <= origin_date")
            .withColumn("weekday", F.weekday("metric_date"))
            .withColumn("age", F.datediff("origin_date", "metric_date")))
    series, value = ["kpi_type", "origin_date"], F.col("value").cast("double")
    year = F.when(F.col("age") < 364, value)
    usual = past.groupBy(*series).agg(F.coalesce(F.median(year), F.median(value), F.lit(0.0)).alias("usual"))
    effects = (past.groupBy(*series, "weekday").agg(F.median(year).alias("of_weekday")).join(usual, series)
               .withColumn("effect", F.when((F.col("usual") > 0) & (F.col("of_weekday") > 0),
                                            F.col("of_weekday") / F.col("usual")).otherwise(1.0))
               .select(*series, "weekday", "effect"))
    recent = Window.partitionBy(*series).orderBy(F.desc("metric_date"))
    levels = (past.where("value is not null").withColumn("nth", F.row_number().over(recent))
              .where(F.col("nth") <= HORIZON_DAYS).join(effects, [*series, "weekday"])
              .groupBy(*series).agg(F.median(value / F.col("effect")).alias("level")))
    ahead = F.explode(F.sequence(F.date_add("origin_date", 1), F.date_add("origin_date", HORIZON_DAYS)))
    wanted = (usual.withColumn("metric_date", ahead).withColumn("weekday", F.weekday("metric_date"))
              .join(levels, series, "left").join(effects, [*series, "weekday"], "left"))
    forecast = F.coalesce(F.col("level"), F.col("usual")) * F.coalesce(F.col("effect"), F.lit(1.0))
    return (wanted.withColumn("forecast", forecast)
            .join(daily.withColumnRenamed("value", "actual_value"), ["kpi_type", "metric_date"], "left")
            .select("kpi_type", "origin_date", "metric_date", "forecast", "actual_value"))


def store_days(facts: DataFrame, assume_unique: bool = False) -> DataFrame:
    """Per store and day: revenue, profit and units per fact on a logarithmic scale, and the mean margin."""
    columns = ["store_id", "metric_date", "revenue", "profit", "margin", "units_sold"]
    return (unique_facts(facts, columns, assume_unique).groupBy("store_id", "metric_date")
            .agg(*[F.asinh(F.avg(c).cast("double")).alias(c) for c in ("revenue", "profit", "units_sold")],
                 F.avg("margin").cast("double").alias("margin")))


def score_store_days(days: DataFrame, prior_days: int = 10) -> DataFrame:
    """(store_id, metric_date, anomaly_score) for every row of ``days`` (see ``store_days``).

    The score is the Mahalanobis distance, squared, from what is usual for the
    store: how far its measures are off together, given how they vary together
    over all store-days.  A store's usual measures are its means, drawn towards
    those of all stores as if it had ``prior_days`` average days more.  A
    measure that is null adds nothing.  ``days`` is read twice.
    """
    measures = ["revenue", "profit", "units_sold", "margin"]
    overall = days.agg(*[F.coalesce(F.avg(m), F.lit(0.0)).alias(m) for m in measures]).first()
    store = Window.partitionBy("store_id")  # at most one row for each day of the calendar

    def deviation(m: str):
        usual = (F.coalesce(F.sum(m).over(store), F.lit(0.0)) + prior_days * overall[m]) / (F.count(m).over(store) + prior_days)
        return F.coalesce(F.col(m) - usual, F.lit(0.0)).alias(m)

    deviations = days.select("store_id", "metric_date", *[deviation(m) for m in measures])
    pairs = [(a, b) for a in measures for b in measures]
    spread = deviations.agg(*[F.avg(F.col(a) * F.col(b)).alias(f"{a}_{b}") for a, b in pairs]).first()
    weights = np.linalg.pinv(np.array([x or 0.0 for x in spread]).reshape(len(measures), -1)).ravel().tolist()
    distance = sum((F.col(a) * F.col(b) * w for (a, b), w in zip(pairs, weights)), F.lit(0.0))
    return deviations.select("store_id", "metric_date", distance.alias("anomaly_score"))
