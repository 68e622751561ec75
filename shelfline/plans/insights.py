"""Queries for entity resolution, approximate profiling and machine learning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.learning import brands, categories, forecast, prices
from shelfline.operators import sketches
from shelfline.plans.workbench import read_deduplicated_load
from shelfline.products import lineage
from shelfline.products.model import KEY
from shelfline.products.staging import stage
from shelfline.sources.parquet import read_table

KEY_COLUMNS = ("product_id", "uniq_id", "gtin13", "url", "title", "brand")
PRICE_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
FLOOD_SHARE = 0.01

_LARGEST_BARCODE = 10**13 - 1


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group product ids that are relistings of the same product."""
    return lineage.build_identity_groups(read_table(spark, data_dir, "raw_loads"))


def brand_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each brand to its final name after all renames."""
    return lineage.resolve_final_brands(read_table(spark, data_dir, "dim_products"))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-load and cumulative distinct counts for the key columns."""
    return sketches.estimate_distinct_counts(
        read_table(spark, data_dir, "raw_loads"), "loaded_at", KEY_COLUMNS
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per load and currency to reveal distribution drift that row-level checks miss."""
    staged = stage(read_table(spark, data_dir, "raw_loads"))
    return sketches.estimate_quantiles(
        staged, ["loaded_at", "currency"], "price", PRICE_QUANTILES
    )


def approx_frequent_keys(
    spark: SparkSession, data_dir: str, share: float = FLOOD_SHARE
) -> DataFrame:
    """Estimate the heavy hitters among the feed's product ids, brands and barcodes."""
    gtin = F.col("gtin13")
    barcode = F.when(
        gtin.between(0, _LARGEST_BARCODE) & (gtin == F.rint(gtin)),
        gtin.try_cast("bigint"),
    )
    key_exprs = {KEY: F.col(KEY), "brand": F.col("brand"), "gtin13": barcode}
    return sketches.estimate_frequent_values(
        read_table(spark, data_dir, "raw_loads"), key_exprs, share
    )


def brand_suggest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a brand for each product in the pending load from titles and descriptions."""
    return brands.suggest_brands(read_deduplicated_load(spark, data_dir))


def price_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the expected price of each product in the pending load and flag outliers."""
    return prices.estimate_prices(read_deduplicated_load(spark, data_dir))


def price_change_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest on the latest load, returning each product's price change probability and the actual outcome."""
    return forecast.backtest(read_table(spark, data_dir, "raw_loads"))


def category_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a category for each product in the pending load from titles and descriptions."""
    return categories.discover_categories(read_deduplicated_load(spark, data_dir))
