"""Schemas, table specs and data tests that configure the generic operators for the product tables."""

from datetime import date, datetime, time

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from shelfline.operators.checks import (
    AcceptedRange,
    AcceptedValues,
    NoOverlaps,
    NotNull,
    SingleCurrent,
    Unique,
)
from shelfline.operators.gate import QualityGateSpec
from shelfline.operators.scd2 import DimensionSpec
from shelfline.operators.snapshot import SnapshotSpec

KEY = "product_id"
TRACKED_COLUMNS = ("title", "price", "description", "category")

# Currencies supported by the shop.
CURRENCIES = ("USD", "EUR", "GBP", "CAD")
DEFAULT_BRAND = "Unbranded"

# Each day's extract is loaded at this hour.
LOAD_HOUR = 12

RAW_TABLE = "staging.raw_products"
DIMENSION_TABLE = "core.dim_products"
SNAPSHOT_TABLE = "snapshots.product_snapshot"
MAIN_TABLES = (RAW_TABLE, DIMENSION_TABLE, SNAPSHOT_TABLE)

# Extract schema, in the supplier's column order.
FEED_SCHEMA = StructType(
    [
        StructField("row_index", LongType()),
        StructField("url", StringType()),
        StructField("title", StringType()),
        StructField("images", StringType()),
        StructField("description", StringType()),
        StructField("product_id", LongType()),
        StructField("sku", DoubleType()),
        StructField("gtin13", DoubleType()),
        StructField("brand", StringType()),
        StructField("price", DoubleType()),
        StructField("currency", StringType()),
        StructField("availability", StringType()),
        StructField("uniq_id", StringType()),
        StructField("scraped_at", TimestampNTZType()),
        StructField("created_at", TimestampNTZType()),
        StructField("updated_at", TimestampNTZType()),
    ]
)
FEED_COLUMNS = tuple(FEED_SCHEMA.names)
RAW_SCHEMA = StructType([*FEED_SCHEMA, StructField("loaded_at", TimestampNTZType())])
RAW_COLUMNS = tuple(RAW_SCHEMA.names)

# In extracts that come directly from the crawler, `row_index` is named `index`.
FEED_ALIASES = {"row_index": "index"}

# Deduplication order for staged rows: the row that sorts highest by these columns is the product's latest.
LATEST_ORDER = (
    "updated_at",
    "uniq_id",
    "sku",
    "gtin13",
    "title",
    "brand",
    "description",
    "url",
    "price",
    "currency",
    "availability",
    "created_at",
    "loaded_at",
)

DIMENSION = DimensionSpec(
    key=KEY,
    tracked=TRACKED_COLUMNS,
    columns=(
        "surrogate_key",
        "product_id",
        "title",
        "category",
        "brand",
        "price",
        "description",
        "url",
        "availability",
        "currency",
        "created_at",
        "updated_at",
        "valid_from",
        "valid_to",
        "is_current",
        "uniq_id",
    ),
)

SNAPSHOT = SnapshotSpec(
    key=KEY,
    columns=(
        "product_id",
        "title",
        "brand",
        "category",
        "price",
        "currency",
        "description",
        "url",
        "availability",
        "updated_at",
        "uniq_id",
    ),
    tie_break=LATEST_ORDER,
)

# Product attributes shared by both history tables, excluding the key and timestamps.
ATTRIBUTES = tuple(name for name in SNAPSHOT.columns if name not in (KEY, "updated_at"))

REQUIRED_IN_DIMENSION = (
    "surrogate_key",
    "product_id",
    "title",
    "price",
    "valid_from",
    "is_current",
    "category",
)
POSITIVE_PRICE = AcceptedRange("price", low=0, low_inclusive=False)
KNOWN_CURRENCY = AcceptedValues("currency", CURRENCIES)

# Data quality tests that every run must pass, by layer.
DATA_TESTS = {
    "raw": (NotNull(KEY), NotNull("price")),
    "staged": (
        Unique(KEY),
        NotNull(KEY),
        NotNull("title"),
        NotNull("price"),
        NotNull("updated_at"),
    ),
    "dim": (
        Unique("surrogate_key"),
        *(NotNull(column) for column in REQUIRED_IN_DIMENSION),
        POSITIVE_PRICE,
        KNOWN_CURRENCY,
        AcceptedValues("is_current", (True, False)),
        SingleCurrent(KEY),
        NoOverlaps(KEY),
    ),
}

GATE = QualityGateSpec(key=KEY, required=(KEY, "title", "price", "valid_from"))


def run_time(run_date: date) -> datetime:
    """Return the `loaded_at` for a day's extract. Jobs never read the system clock, so reruns are deterministic."""
    return datetime.combine(run_date, time(LOAD_HOUR))
