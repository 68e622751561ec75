"""Queries for bulk repricing and price analysis."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfline.jobs import dimension
from shelfline.operators.as_of import as_of_join
from shelfline.operators.scd2 import current_versions
from shelfline.plans.staging import SAMPLE_SEED, SAMPLE_SIZE, sample_exact_n
from shelfline.plans.workbench import (
    create_scratch_database,
    read_deduplicated_load,
    read_staged_load,
)
from shelfline.products import loads, pricing
from shelfline.products.model import DIMENSION_TABLE, KEY
from shelfline.sources.csv_folders import export_csv
from shelfline.sources.parquet import read_table
from shelfline.sources.scratch import materialize

REPORT_TIME = datetime(2024, 3, 1)
MOVES_PER_CATEGORY = 10


def bulk_reprice(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Apply the requested price increases to the staged rows and export them as CSV, to `folder` if provided."""
    repriced = materialize(
        pricing.reprice(
            read_staged_load(spark, data_dir),
            read_table(spark, data_dir, "reprice_requests"),
        )
    )
    export_csv(repriced, folder)
    return repriced


def reprice_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new dimension from the pending load, then merge in the requested price increases."""
    products = materialize(read_deduplicated_load(spark, data_dir))
    database = create_scratch_database(spark)
    with database.transaction() as txn:
        dimension.create_dimension(txn, products)
    with database.transaction() as txn:
        repriced = pricing.reprice(
            products, read_table(spark, data_dir, "reprice_requests")
        )
        dimension.merge_load(txn, repriced.filter("repriced"))
    return database.read(DIMENSION_TABLE)


def reprice_trial(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Dry-run seeded random price increases on a sample of products and return the resulting changes."""
    sample = materialize(sample_exact_n(spark, data_dir, size, seed))
    repriced = pricing.reprice(sample, pricing.generate_random_requests(sample, seed))
    return pricing.get_price_changes(sample, repriced).join(
        repriced.select(KEY, "title", "updated_at"), KEY
    )


def price_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose price in the pending load differs from the dimension's, with the percent change."""
    current = current_versions(read_table(spark, data_dir, "dim_products"))
    return pricing.get_price_changes(current, read_deduplicated_load(spark, data_dir))


def top_price_moves(
    spark: SparkSession, data_dir: str, per_category: int = MOVES_PER_CATEGORY
) -> DataFrame:
    """Return the largest relative price changes between loads in each category."""
    return loads.top_price_moves(read_table(spark, data_dir, "raw_loads"), per_category)


def price_as_of_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product version and price valid at the `as_of` timestamp of each row in `price_lookups`."""
    lookups = read_table(spark, data_dir, "price_lookups")
    versions = read_table(spark, data_dir, "dim_products")
    joined = as_of_join(
        lookups, versions, KEY, "as_of", prefer=["price", "surrogate_key", "currency"]
    )
    return joined.select(
        "lookup_id",
        KEY,
        "as_of",
        "n_matches",
        "surrogate_key",
        "valid_from",
        "price",
        "currency",
    )


def time_weighted_price(
    spark: SparkSession, data_dir: str, until: datetime = REPORT_TIME
) -> DataFrame:
    """Compute each product's minimum, maximum and time-weighted average price."""
    return pricing.compute_time_weighted_prices(
        read_table(spark, data_dir, "dim_products"), until
    )
