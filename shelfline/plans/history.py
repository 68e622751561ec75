"""Queries on the two history tables: the dimension and the snapshot."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import as_of
from shelfline.operators.history import build_change_log
from shelfline.products import assortment
from shelfline.products.model import KEY
from shelfline.sources.parquet import read_table

AS_OF_INSTANT = datetime(2024, 2, 1, 12)
MONTH_START = datetime(2024, 2, 1)
MONTH_END = datetime(2024, 3, 1)
FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2024, 2, 29)


def current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current product version with its count of historical versions."""
    return assortment.get_current_assortment(
        read_table(spark, data_dir, "dim_products")
    )


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the current assortment by category and currency."""
    return assortment.summarize_categories(read_table(spark, data_dir, "dim_products"))


def history_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = AS_OF_INSTANT
) -> DataFrame:
    """Return the snapshot's product versions as of `moment`."""
    return as_of.get_versions_as_of(
        read_table(spark, data_dir, "product_snapshot"), moment
    )


def history_diff(
    spark: SparkSession,
    data_dir: str,
    earlier: datetime = MONTH_START,
    later: datetime = MONTH_END,
) -> DataFrame:
    """Return the products added, removed or changed between two timestamps."""
    return assortment.get_changes_between(
        read_table(spark, data_dir, "product_snapshot"), earlier, later
    )


def history_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join both history tables by validity interval, pairing each version with its listing and stock status."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("dim_products", "product_snapshot")
    )
    return assortment.build_product_timeline(*tables)


def attribute_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit log from the dimension: one row per changed attribute, with its old and new values."""
    return build_change_log(
        read_table(spark, data_dir, "dim_products"),
        KEY,
        assortment.TRACKED_BY_PRECEDENCE,
    )


def daily_assortment(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Count listed and in-stock products per day and category over a date range."""
    return assortment.count_daily_assortment(
        read_table(spark, data_dir, "product_snapshot"), first_day, last_day
    )


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's contiguous out-of-stock intervals."""
    return assortment.stockout_spells(read_table(spark, data_dir, "product_snapshot"))
