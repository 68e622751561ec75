"""Data quality checks, the quality gate and audits of the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.jobs import verdicts
from shelfline.operators import checks, intervals
from shelfline.plans.workbench import read_staged_load
from shelfline.products import audits
from shelfline.products.model import (
    KEY,
    KNOWN_CURRENCY,
    POSITIVE_PRICE,
    REQUIRED_IN_DIMENSION,
)
from shelfline.sources.parquet import read_table


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count of every declared check on the raw, staged and dimension layers."""
    raw = read_table(spark, data_dir, "raw_products")
    dimension = read_table(spark, data_dir, "dim_products")
    return verdicts.run_tests(raw, dimension).report


def dq_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality gate report for the dimension. Errors would block a run; warnings would not."""
    return verdicts.run_gate(read_table(spark, data_dir, "dim_products")).report


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dimension rows with a null in a required column, once per violating column."""
    rules = {column: checks.NotNull(column) for column in REQUIRED_IN_DIMENSION}
    return checks.find_row_violations(
        read_table(spark, data_dir, "dim_products"), rules, label="column_name"
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate product IDs in the staged rows and duplicate surrogate keys in the dimension."""

    def find_duplicates(layer: str, df: DataFrame, rule: checks.Unique) -> DataFrame:
        test_name = F.lit(f"{layer}.{rule.name}")
        key_value = F.col(rule.column).cast("string")
        return rule.violations(df).select(
            test_name.alias("test_name"), key_value.alias("key_value"), "n_rows"
        )

    staged_duplicates = find_duplicates(
        "staged", read_staged_load(spark, data_dir), checks.Unique(KEY)
    )
    return staged_duplicates.union(
        find_duplicates(
            "dim",
            read_table(spark, data_dir, "dim_products"),
            checks.Unique("surrogate_key"),
        )
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for dimension currencies outside the accepted values."""
    return KNOWN_CURRENCY.violations(read_table(spark, data_dir, "dim_products"))


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dimension rows with a price of zero or less."""
    return POSITIVE_PRICE.violations(read_table(spark, data_dir, "dim_products"))


def multiple_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with more than one current row."""
    return checks.SingleCurrent(KEY).violations(
        read_table(spark, data_dir, "dim_products")
    )


def interval_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pair of a product's versions with overlapping validity intervals."""
    return checks.NoOverlaps(KEY).violations(
        read_table(spark, data_dir, "dim_products")
    )


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals after a product's first version that no dimension version covers."""
    return intervals.find_gaps(read_table(spark, data_dir, "dim_products"), KEY)


def dim_snapshot_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose current state differs between the dimension and the snapshot."""
    dimension = read_table(spark, data_dir, "dim_products")
    snapshot = read_table(spark, data_dir, "product_snapshot")
    return audits.reconcile_histories(dimension, snapshot)


def untracked_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return untracked changes in the pending load that the dimension merge would silently ignore."""
    return audits.untracked_drift(
        read_table(spark, data_dir, "dim_products"), read_staged_load(spark, data_dir)
    )
