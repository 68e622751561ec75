"""Schemas and product row builders for tests. All values are synthetic."""

from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from shelfline.products.model import DIMENSION, FEED_COLUMNS, RAW_COLUMNS, SNAPSHOT

T0, T1, T2, T3, T4 = (datetime(2024, month, 1) for month in range(1, 6))

_TYPES = {
    **dict.fromkeys(
        ["row_index", "product_id", "file_id", "lookup_id", "request_id", "point_id"],
        pa.int64(),
    ),
    **dict.fromkeys(["event_id", "user_id"], pa.int64()),
    **dict.fromkeys(["sku", "gtin13"], pa.float64()),
    **dict.fromkeys(["is_current", "retitle"], pa.bool_()),
    **dict.fromkeys(["valid_from", "valid_to", "as_of", "ts"], pa.timestamp("us")),
    "price": pa.decimal128(10, 2),
    "factor": pa.decimal128(6, 4),
    "feed_date": pa.date32(),
}


def _schema(*names: str, **type_overrides: pa.DataType) -> pa.Schema:
    column_types = _TYPES | type_overrides
    return pa.schema(
        (
            name,
            column_types.get(
                name, pa.timestamp("us") if name.endswith("_at") else pa.string()
            ),
        )
        for name in names
    )


SCHEMAS = {
    "raw_products": _schema(*RAW_COLUMNS, price=pa.float64()),
    "raw_loads": _schema(*RAW_COLUMNS, price=pa.float64()),
    "product_feed": _schema(
        "feed_date", *FEED_COLUMNS, **dict.fromkeys(FEED_COLUMNS, pa.string())
    ),
    "feed_files": _schema(
        "file_id", "file_name", "feed_date", "arrived_at", "csv_text"
    ),
    "dim_products": _schema(*DIMENSION.columns),
    "product_snapshot": _schema(
        *SNAPSHOT.columns, "scd_id", "scd_updated_at", "valid_from", "valid_to"
    ),
    "price_lookups": _schema("lookup_id", "product_id", "as_of"),
    "reprice_requests": _schema(
        "request_id", "product_id", "factor", "retitle", "requested_at"
    ),
    "restore_points": _schema("point_id", "point_name", "as_of"),
    "events": _schema("event_id", "ts", "user_id", "event_type"),
}

_DEFAULT_PRODUCT = {
    "title": "Oak Shelf",
    "brand": "Acme",
    "description": "a",
    "url": "https://shop.example/p",
    "currency": "USD",
    "availability": "InStock",
    "uniq_id": "u",
    "created_at": T0,
    "updated_at": T1,
}


def raw_row(product_id: int | None = 1, **values) -> dict:
    """Build a raw row whose defaults pass all data quality checks; `values` overrides the defaults."""
    return {
        **_DEFAULT_PRODUCT,
        "product_id": product_id,
        "price": 10.0,
        "loaded_at": T4,
        **values,
    }


def version(product_id: int | None = 1, **values) -> dict:
    """Build a current dimension or snapshot row with the `raw_row` defaults, valid from `T1`."""
    keys = {
        "surrogate_key": f"stored-{product_id}",
        "scd_id": f"stored-{product_id}",
        "product_id": product_id,
    }
    version_defaults = {
        "category": "Acme",
        "price": Decimal(10),
        "valid_from": T1,
        "is_current": True,
    }
    return _DEFAULT_PRODUCT | keys | version_defaults | values


def feed_record(day: date, product_id: int | str | None = 1, **values) -> dict:
    """Build a feed record for `day` with the `raw_row` values converted to strings."""
    row = raw_row(product_id, **values)
    return {
        "feed_date": day,
        **{
            name: None if row.get(name) is None else str(row[name])
            for name in FEED_COLUMNS
        },
    }


def make_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema, filling missing values with null."""
    schema = from_arrow_schema(SCHEMAS[table], prefer_timestamp_ntz=True)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), SCHEMAS[table]), schema
    )


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write the given tables to `folder` as Parquet and return its path."""
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(list(rows), SCHEMAS[name]), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read a Parquet table from `data_dir` as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
