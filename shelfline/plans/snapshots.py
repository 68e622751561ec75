"""Queries that update, backfill and compact the timestamp snapshot."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.jobs import snapshot
from shelfline.plans.workbench import create_working_copy
from shelfline.products.model import SNAPSHOT_TABLE
from shelfline.sources.parquet import read_table


def snapshot_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot after merging the pending load: newer rows open a version and hard deletes close one."""
    database = create_working_copy(spark, data_dir, SNAPSHOT_TABLE)
    with database.transaction() as txn:
        snapshot.merge_raw_table(txn, read_table(spark, data_dir, "raw_products"))
    return database.read(SNAPSHOT_TABLE)


def snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot backfilled from the backlog of loads, including products that are deleted and reappear."""
    database = create_working_copy(spark, data_dir, SNAPSHOT_TABLE)
    snapshot.catch_up(database, read_table(spark, data_dir, "raw_loads"))
    return database.read(SNAPSHOT_TABLE)


def snapshot_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot after merging versions that differ only in their timestamps."""
    database = create_working_copy(spark, data_dir, SNAPSHOT_TABLE)
    with database.transaction() as txn:
        snapshot.compact(txn)
    return database.read(snapshot.COMPACT_TABLE)
