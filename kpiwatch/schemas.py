"""Declared schemas of the warehouse tables and their extracts."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TS = TimestampNTZType()
MONEY = DecimalType(15, 2)
PERCENT = DecimalType(10, 2)
PRICE = DecimalType(10, 2)
SCORE = DecimalType(10, 4)
MARGIN = DecimalType(5, 2)
TOTAL = DecimalType(25, 2)

DIM_REGIONS = _schema(
    ("region_id", LongType()),
    ("region_name", StringType()),
    ("country", StringType()),
    ("created_at", TS),
    ("updated_at", TS),
)

DIM_STORES = _schema(
    ("store_id", LongType()),
    ("store_name", StringType()),
    ("region_id", LongType()),
    ("store_type", StringType()),
    ("created_at", TS),
    ("updated_at", TS),
)

DIM_PRODUCTS = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("subcategory", StringType()),
    ("created_at", TS),
    ("updated_at", TS),
)

FACT_KPI_METRICS = _schema(
    ("metric_id", LongType()),
    ("metric_date", DateType()),
    ("store_id", LongType()),
    ("product_id", LongType()),
    ("region_id", LongType()),
    ("revenue", MONEY),
    ("profit", MONEY),
    ("margin", MARGIN),
    ("units_sold", IntegerType()),
    ("created_at", TS),
)

# The price-change extract as landed: the percentage is computed on load.
PRICING_CHANGES = _schema(
    ("change_id", LongType()),
    ("product_id", LongType()),
    ("change_date", DateType()),
    ("old_price", PRICE),
    ("new_price", PRICE),
    ("change_reason", StringType()),
    ("created_at", TS),
)

# The loaded price-change table.
PRICE_CHANGE_TABLE = _schema(
    ("change_id", LongType()),
    ("product_id", LongType()),
    ("change_date", DateType()),
    ("old_price", PRICE),
    ("new_price", PRICE),
    ("price_change_percent", PERCENT),
    ("change_reason", StringType()),
    ("created_at", TS),
)

ANOMALY_LOG = _schema(
    ("anomaly_id", LongType()),
    ("detection_date", TS),
    ("metric_date", DateType()),
    ("kpi_type", StringType()),
    ("anomaly_score", SCORE),
    ("expected_value", MONEY),
    ("actual_value", MONEY),
    ("deviation_percent", PERCENT),
    ("severity", StringType()),
    ("status", StringType()),
    ("narrative", StringType()),
    ("assigned_to", StringType()),
    ("resolved_date", TS),
    ("resolution_notes", StringType()),
)

ROOT_CAUSE_DRIVERS = _schema(
    ("driver_id", LongType()),
    ("anomaly_id", LongType()),
    ("driver_type", StringType()),
    ("driver_entity_id", LongType()),
    ("driver_entity_name", StringType()),
    ("contribution_percent", PERCENT),
    ("impact_value", MONEY),
    ("created_at", TS),
)

STATUS_UPDATES = _schema(
    ("update_id", LongType()),
    ("anomaly_id", LongType()),
    ("status", StringType()),
    ("assigned_to", StringType()),
    ("resolution_notes", StringType()),
    ("requested_at", TS),
)

SCHEMAS = {
    "dim_regions": DIM_REGIONS,
    "dim_stores": DIM_STORES,
    "dim_products": DIM_PRODUCTS,
    "fact_kpi_metrics": FACT_KPI_METRICS,
    "pricing_changes": PRICING_CHANGES,
    "anomaly_log": ANOMALY_LOG,
    "root_cause_drivers": ROOT_CAUSE_DRIVERS,
    "status_updates": STATUS_UPDATES,
}

# Primary key of each table (its first column).
KEYS = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}

# Declared maximum length, in characters, of bounded text columns.
TEXT_LIMITS = {
    "dim_regions": {"region_name": 100, "country": 50},
    "dim_stores": {"store_name": 100, "store_type": 50},
    "dim_products": {"product_name": 200, "category": 100, "subcategory": 100},
    "pricing_changes": {"change_reason": 500},
    "anomaly_log": {"kpi_type": 50, "severity": 20, "status": 20, "assigned_to": 100},
    "root_cause_drivers": {"driver_type": 50, "driver_entity_name": 200},
}

# Columns declared NOT NULL (besides the key).
REQUIRED = {
    "dim_regions": ("region_name", "country"),
    "dim_stores": ("store_name", "region_id", "store_type"),
    "dim_products": ("product_name", "category", "subcategory"),
    "fact_kpi_metrics": (
        "metric_date", "store_id", "product_id", "region_id",
        "revenue", "profit", "margin", "units_sold",
    ),
    "pricing_changes": ("product_id", "change_date", "old_price", "new_price"),
    "anomaly_log": (
        "metric_date", "kpi_type", "anomaly_score", "expected_value",
        "actual_value", "deviation_percent", "severity",
    ),
    "root_cause_drivers": (
        "anomaly_id", "driver_type", "driver_entity_id", "driver_entity_name",
        "contribution_percent", "impact_value",
    ),
}
