"""Helpers that set up scratch databases and feed directories for queries from a data directory."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfline.jobs.ingest import write_daily_extracts
from shelfline.products.staging import latest_rows, stage
from shelfline.sources.database import Database
from shelfline.sources.parquet import read_table, table_path
from shelfline.sources.scratch import create_scratch_folder


def create_scratch_database(spark: SparkSession) -> Database:
    """Create an empty database in the shared scratch space."""
    return Database(spark, create_scratch_folder(spark, "database").path)


def create_working_copy(spark: SparkSession, data_dir: str, *tables: str) -> Database:
    """Create a database with copy-on-write copies of tables from `data_dir`, specified as `<layer>.<table>`."""
    database = create_scratch_database(spark)
    with database.transaction() as transaction:
        for table in tables:
            transaction.attach(table, table_path(data_dir, unqualified_name(table)))
    return database


def unqualified_name(table: str) -> str:
    """Return the table name without its layer prefix."""
    return table.split(".")[-1]


@contextmanager
def delivered_feed(
    spark: SparkSession, data_dir: str
) -> Iterator[tuple[str, list[date]]]:
    """Write `product_feed` as temporary daily CSV extracts and yield their directory and sorted feed dates."""
    with create_scratch_folder(spark, "feed") as scratch_dir:
        extracts_dir = scratch_dir / "extracts"
        yield extracts_dir.path, write_daily_extracts(
            read_table(spark, data_dir, "product_feed"), extracts_dir
        )


def read_staged_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage the pending load from `raw_products`."""
    return stage(read_table(spark, data_dir, "raw_products"))


def read_deduplicated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage the pending load, keeping the latest row per product."""
    return latest_rows(read_staged_load(spark, data_dir))
