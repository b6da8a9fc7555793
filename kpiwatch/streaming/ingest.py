"""Structured Streaming over the landed fact feed.

The feed has no event-time cut-off: a fact may land months after its date,
and re-sent copies may arrive in any later batch.  A watermark would drop
such rows, and streaming de-duplication without one keeps every metric_id in
state forever.  Instead the warehouse table itself is the de-duplication
state: each micro-batch (``foreachBatch``) anti-joins its rows against the
month-partitioned table on (metric_month, metric_id), so only the months the
batch touches are scanned, and appends the rest.

Restarts are exact.  The stream's checkpoint records which files each batch
read; a batch replayed after a crash re-runs the same anti-join, so rows its
first attempt already appended are not appended again and missing ones are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from kpiwatch.plans.loads import append_new_facts, with_month
from kpiwatch.schemas import FACT_KPI_METRICS
from kpiwatch.sources.warehouse import Warehouse

TOTAL = DecimalType(25, 2)
COUNTED = ("metric_id bigint, metric_date date, revenue decimal(15,2), profit decimal(15,2), units_sold int,"
           " batch_id bigint, metric_month date")


def _start(spark: SparkSession, landing: str, checkpoint: str, handler, max_files: int | None,
           available_now: bool, interval: str = "1 minute"):
    reader = spark.readStream.schema(FACT_KPI_METRICS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(landing)
    # No query name: names must be unique among a session's active queries,
    # and the checkpoint folder already identifies the query.
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def ingest_batch(warehouse: Warehouse, batch: DataFrame, regions: DataFrame, stores: DataFrame,
                 products: DataFrame) -> None:
    """Apply one micro-batch of landed facts to the fact table and the quarantine."""
    append_new_facts(warehouse, batch, regions, stores, products)


def stream_ingest_facts(spark: SparkSession, landing: str, warehouse: Warehouse, checkpoint: str,
                        regions: DataFrame, stores: DataFrame, products: DataFrame,
                        max_files: int | None = 1000, available_now: bool = True, interval: str = "1 minute"):
    """Start the continuous fact ingest; returns the StreamingQuery.

    With ``available_now`` the query processes what has landed and stops;
    otherwise it polls every ``interval``.  ``max_files`` bounds each micro-batch,
    so a large backlog is worked off in steps that each commit to the
    checkpoint.
    """
    # Dimensions are static for the life of the query.
    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(warehouse, batch, regions, stores, products)

    return _start(spark, landing, checkpoint, handle, max_files, available_now, interval)


def totals_batch(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Fold one micro-batch into the day totals.

    ``counted_facts`` holds every metric_id already counted, tagged with the
    batch that counted it.  The day totals after batch N are the totals after
    the previous batch plus the rows batch N counted; both reads are fixed by
    N, so replaying a batch rewrites the same snapshot.  Totals from before the
    previous batch are deleted, if this run wrote them.
    """
    rows = with_month(batch.select("metric_id", "metric_date", "revenue", "profit", "units_sold").distinct())
    if warehouse.exists("counted_facts"):
        # Only the months this batch touches are read (partition pruning via
        # a broadcast semi-join; months are bounded by the calendar).
        months = rows.select("metric_month").distinct()
        counted = warehouse.read("counted_facts", COUNTED).select("metric_month", "metric_id").join(
            F.broadcast(months), "metric_month", "left_semi")
        rows = rows.join(counted, ["metric_month", "metric_id"], "left_anti")
    tagged = rows.withColumn("batch_id", F.lit(batch_id).cast(LongType())).hint("rebalance", "metric_month")
    warehouse.append("counted_facts", tagged, partition_by=["metric_month"])
    counted = warehouse.read("counted_facts", COUNTED).where(F.col("batch_id") == batch_id)
    delta = counted.groupBy("metric_date").agg(
        F.sum("revenue").cast(TOTAL).alias("d_revenue"),
        F.sum("profit").cast(TOTAL).alias("d_profit"),
        F.sum("units_sold").cast(LongType()).alias("d_units"),
        F.count(F.lit(1)).alias("d_count"),
    )
    prev_path = _latest_totals(warehouse, below=batch_id)
    spark = warehouse.spark
    if prev_path is None:
        prev = spark.createDataFrame([], "metric_date date, total_revenue decimal(25,2), "
                                         "total_profit decimal(25,2), total_units bigint, transaction_count bigint")
    else:
        prev = spark.read.parquet(prev_path)

    def add(a, b):
        # Sums skip nulls: a side that is null or absent adds nothing.
        return F.when(F.col(a).isNull(), F.col(b)).when(F.col(b).isNull(), F.col(a)).otherwise(F.col(a) + F.col(b))

    merged = prev.join(delta, "metric_date", "full").select(
        "metric_date",
        add("total_revenue", "d_revenue").cast(TOTAL).alias("total_revenue"),
        add("total_profit", "d_profit").cast(TOTAL).alias("total_profit"),
        add("total_units", "d_units").cast(LongType()).alias("total_units"),
        (F.coalesce(F.col("transaction_count"), F.lit(0)) + F.coalesce(F.col("d_count"), F.lit(0)))
        .cast(LongType()).alias("transaction_count"),
    )
    merged.write.mode("overwrite").parquet(_totals_path(warehouse, batch_id))
    warehouse._written.add(_totals_path(warehouse, batch_id))
    if _totals_path(warehouse, batch_id - 2) in warehouse._written:
        warehouse.discard(_totals_path(warehouse, batch_id - 2))


def _totals_path(warehouse: Warehouse, batch_id: int) -> str:
    return f"{warehouse.root}/daily_totals/batch_id={batch_id:012d}"


def _latest_totals(warehouse: Warehouse, below: int | None = None) -> str | None:
    fs, p = warehouse._fs(f"{warehouse.root}/daily_totals")
    if not fs.exists(p):
        return None
    if below:  # batches are numbered without gaps, so there is normally nothing to search
        previous = _totals_path(warehouse, below - 1)
        if fs.exists(warehouse._Path(previous, "_SUCCESS")):
            return previous
    best = None
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not name.startswith("batch_id=") or not fs.exists(warehouse._Path(status.getPath(), "_SUCCESS")):
            continue
        n = int(name.split("=", 1)[1])
        if (below is None or n < below) and (best is None or n > best):
            best = n
    return None if best is None else _totals_path(warehouse, best)


def current_daily_totals(warehouse: Warehouse) -> DataFrame:
    """The day totals after the last completed batch."""
    path = _latest_totals(warehouse)
    if path is None:
        raise FileNotFoundError("no batch has completed yet")
    return warehouse.spark.read.parquet(path)


def stream_daily_kpi_totals(spark: SparkSession, landing: str, warehouse: Warehouse, checkpoint: str,
                            max_files: int | None = 1000, available_now: bool = True,
                            interval: str = "1 minute"):
    """Start the continuous day-totals query; returns the StreamingQuery (see ``stream_ingest_facts``)."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        totals_batch(warehouse, batch, batch_id)

    return _start(spark, landing, checkpoint, handle, max_files, available_now, interval)
