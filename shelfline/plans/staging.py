"""Queries that clean the raw table and compare loads."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.jobs import ingest, latest
from shelfline.jobs.views import STAGED_VIEW
from shelfline.operators.sampling import sample_keys
from shelfline.plans.workbench import (
    create_scratch_database,
    read_deduplicated_load,
    read_staged_load,
)
from shelfline.products import loads, staging
from shelfline.products.model import KEY
from shelfline.sources.parquet import read_table, table_path

SAMPLE_SIZE, SAMPLE_SEED = 20, 42


def stage_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a session-scoped staging view over the raw table and return its cleaned rows."""
    return staging.create_staging_view(
        spark, f"parquet.`{table_path(data_dir, 'raw_products')}`", STAGED_VIEW
    )


def stage_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the pending load to one staged row per product, as the history merges require."""
    return read_deduplicated_load(spark, data_dir)


def stage_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows that staging rejects across all loads and return them with the reject reason."""
    with create_scratch_database(spark).transaction() as txn:
        ingest.quarantine_unstaged(txn, read_table(spark, data_dir, "raw_loads"))
    return txn.read(ingest.UNSTAGED_TABLE)


def sample_exact_n(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Return a deterministic sample of products for an audit or a trial change."""
    return staging.latest_rows(
        sample_keys(read_staged_load(spark, data_dir), KEY, size, seed)
    )


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each load in order and return the resulting table, with one row per product."""
    raw = read_table(spark, data_dir, "raw_loads")
    database = create_scratch_database(spark)
    latest.merge_each_load(database, raw)
    return database.state().read_or_empty(
        latest.LAST_LOADED_TABLE, like=staging.stage(raw)
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving rows, which predate a row in an earlier load and would put a product's history out of order."""
    return loads.find_late_rows(read_table(spark, data_dir, "raw_loads"))


def load_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load's churn relative to the previous load."""
    return loads.compute_churn(read_table(spark, data_dir, "raw_loads"))
