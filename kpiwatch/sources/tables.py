"""Typed reads of the landed extracts.

Every table is read with its declared schema, so a column whose type drifted
fails the read instead of silently changing a result, and Catalyst can push
filters and column pruning straight into the Parquet scan.  A declared
column that the files lack would otherwise read as nulls, so the first read
of each extract in a session checks the files' columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


# Extracts whose columns have been checked, as (application, path).
_checked: set[tuple[str, str]] = set()


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read extract ``name`` (``<root>/<name>.parquet``) with its declared schema.

    A declared column missing from the files raises instead of reading as
    nulls.  The check infers the files' schema (a small job), so it is made
    once per path and session.
    """
    path = table_path(root, name)
    schema = SCHEMAS[name]
    key = (spark.sparkContext.applicationId, path)
    if key not in _checked:
        present = set(spark.read.parquet(path).columns)
        missing = [f.name for f in schema.fields if f.name not in present]
        if missing:
            raise ValueError(f"{path} lacks declared columns {missing}")
        _checked.add(key)
    return spark.read.schema(schema).parquet(path)


class Tables:
    """The extracts of one folder, read lazily by name: ``Tables(spark, root).facts``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __call__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def regions(self) -> DataFrame:
        return self("dim_regions")

    @property
    def stores(self) -> DataFrame:
        return self("dim_stores")

    @property
    def products(self) -> DataFrame:
        return self("dim_products")

    @property
    def facts(self) -> DataFrame:
        return self("fact_kpi_metrics")

    @property
    def price_changes(self) -> DataFrame:
        return self("pricing_changes")

    @property
    def anomaly_log(self) -> DataFrame:
        return self("anomaly_log")

    @property
    def drivers(self) -> DataFrame:
        return self("root_cause_drivers")

    @property
    def status_updates(self) -> DataFrame:
        return self("status_updates")


# What a job's new rows hold in columns that the job does not set.
DEFAULTS = {"created_at": F.localtimestamp, "updated_at": F.localtimestamp, "detection_date": F.localtimestamp,
            "status": lambda: F.lit("new")}


def conform(df: DataFrame, schema) -> DataFrame:
    """Shape a job's new rows to ``schema``: its columns in order and type.

    Columns that ``df`` lacks get their default, else null; given values stay,
    nulls too.
    """
    cols = []
    for field in schema.fields:
        c = F.col(field.name) if field.name in df.columns else DEFAULTS.get(field.name, lambda: F.lit(None))()
        cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols)
