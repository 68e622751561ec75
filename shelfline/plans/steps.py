"""Individual rules and steps of the daily job, isolated for debugging a run."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.instants import end_or_sentinel, instant
from shelfline.functions.money import percent_change
from shelfline.jobs.copies import get_layer
from shelfline.jobs.snapshot import stage_as_single_load
from shelfline.jobs.views import STAGED_VIEW, register_views
from shelfline.operators import scd2, snapshot
from shelfline.operators.gate import build_gate_report
from shelfline.plans.dimension import scd2_change_set
from shelfline.plans.workbench import (
    read_deduplicated_load,
    unqualified_name,
    read_staged_load,
    create_working_copy,
)
from shelfline.products import audits, pricing, staging
from shelfline.products.loads import get_last_load_time
from shelfline.products.model import (
    DEFAULT_BRAND,
    GATE,
    KEY,
    MAIN_TABLES,
    RAW_TABLE,
    SNAPSHOT,
)
from shelfline.sources.copying import write_verified
from shelfline.sources.parquet import read_table, table_path


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layer, name, column count and row count of each table in the database."""
    state = create_working_copy(spark, data_dir, *MAIN_TABLES).state()

    def get_table_size(name: str) -> DataFrame:
        table = state.read(name)
        agg_exprs = [
            F.lit(get_layer(name)),
            F.lit(unqualified_name(name)),
            F.lit(len(table.columns)),
            F.count("*"),
        ]
        return table.agg(*agg_exprs).toDF("layer", "table_name", "n_columns", "n_rows")

    return reduce(DataFrame.union, map(get_table_size, state.names()))


def reload_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table after overwriting it with the last archived load and verifying the row count."""
    database = create_working_copy(spark, data_dir, RAW_TABLE)
    archive = read_table(spark, data_dir, "raw_loads")
    last_load = archive.filter(
        F.col("loaded_at") == instant(get_last_load_time(archive))
    )
    with database.transaction() as txn:
        write_verified(txn, RAW_TABLE, last_load)
    return database.read(RAW_TABLE)


def load_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load's run timestamp, backup name and row count."""
    backup_name = F.replace(
        F.col("loaded_at").cast("date").cast("string"), F.lit("-")
    ).alias("backup_name")
    return (
        read_table(spark, data_dir, "raw_loads")
        .groupBy("loaded_at")
        .agg(backup_name, F.count("*").alias("n_rows"))
    )


def staged_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view after repointing the raw table to the load archive; the view reflects later commits."""
    database = create_working_copy(spark, data_dir, RAW_TABLE)
    register_views(database, prefix="inspected_")
    with database.transaction() as txn:
        txn.attach(RAW_TABLE, table_path(data_dir, "raw_loads"))
    return spark.table(f"inspected_{STAGED_VIEW}")


def usable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that pass staging validation, before any cleaning."""
    return staging.get_valid_rows(read_table(spark, data_dir, "raw_products"))


def staging_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each load's staged rows and its rejected rows by reason."""
    outcome = F.coalesce(staging.reject_reason(), F.lit("staged")).alias("outcome")
    return (
        read_table(spark, data_dir, "raw_loads")
        .groupBy("loaded_at", outcome)
        .agg(F.count("*").alias("n_rows"))
    )


def trimmed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the space-padded values that staging trims."""
    return staging.summarize_cleaning_changes(
        read_table(spark, data_dir, "raw_products"), staging.TRIMMED_COLUMNS, F.trim
    )


def cleaned_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the currency codes that staging normalizes."""
    return staging.summarize_cleaning_changes(
        read_table(spark, data_dir, "raw_products"), ["currency"]
    )


def cleaned_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the brands that staging trims or replaces with the default."""
    return staging.summarize_cleaning_changes(
        read_table(spark, data_dir, "raw_products"), ["brand"]
    )


def defaulted_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each load's staged rows and how many of them have the default brand."""
    staged = staging.stage(read_table(spark, data_dir, "raw_loads"))
    n_defaulted = F.count_if(F.col("brand") == DEFAULT_BRAND)
    return staged.groupBy("loaded_at").agg(
        F.count("*").alias("n_rows"), n_defaulted.alias("n_defaulted")
    )


def derived_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct products for each category that staging derives."""
    counts = F.count("*").alias("n_rows"), F.count_distinct(KEY).alias("n_products")
    return read_staged_load(spark, data_dir).groupBy("category").agg(*counts)


def rounded_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices that change when staging rounds them to cents."""
    price_columns = F.col("price").alias("raw_price"), staging.staged_value(
        "price"
    ).alias("price")
    return (
        usable_rows(spark, data_dir)
        .select(KEY, *price_columns)
        .filter("raw_price != price")
    )


def closed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions that the pending load closes."""
    return _get_changes_by_action(spark, data_dir, scd2.CLOSED)


def opened_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions that the pending load opens."""
    return _get_changes_by_action(spark, data_dir, scd2.NEW)


def carried_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current versions that the pending load leaves unchanged."""
    return _get_changes_by_action(spark, data_dir, scd2.CARRIED)


def stale_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions whose surrogate key no longer matches their product ID and `valid_from`."""
    return audits.find_stale_surrogate_keys(read_table(spark, data_dir, "dim_products"))


def validity_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension's validity intervals as used by the overlap check, with a sentinel date for open ends."""
    dimension = read_table(spark, data_dir, "dim_products")
    return dimension.select(
        "surrogate_key",
        KEY,
        "valid_from",
        end_or_sentinel("valid_to").alias("valid_to"),
    )


def snapshot_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the snapshot's columns from the staged rows."""
    return read_staged_load(spark, data_dir).select(*SNAPSHOT.columns)


def vanished_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hard deletes: open snapshot rows closed because their product is missing from the pending load."""
    existing_snapshot = read_table(spark, data_dir, "product_snapshot")
    plan = snapshot.plan_loads(
        existing_snapshot,
        *stage_as_single_load(read_table(spark, data_dir, "raw_products")),
        SNAPSHOT,
    )
    return snapshot.get_hard_deleted_versions(existing_snapshot, plan, SNAPSHOT)


def requested_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new price of each product affected by the reprice requests."""
    return _get_repriced_products(spark, data_dir).select(
        KEY, "old_price", F.col("price").alias("new_price")
    )


def requested_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles that the reprice requests mark as updated."""
    retitled = _get_repriced_products(spark, data_dir).filter("title != old_title")
    return retitled.select(KEY, "old_title", F.col("title").alias("new_title"))


def requested_rises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repriced products by percentage price increase, computed after prices are rounded."""
    change_pct = percent_change(F.col("old_price"), F.col("price")).alias("change_pct")
    return (
        _get_repriced_products(spark, data_dir)
        .groupBy(change_pct)
        .agg(F.count("*").alias("n_products"))
    )


def gate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the dimension is non-empty and meets the minimum row count."""
    return _run_gate_check(spark, data_dir, "row_count")


def gate_current_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the dimension has at least one current row."""
    return _run_gate_check(spark, data_dir, "current_count")


def gate_historical_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of historical rows (informational only)."""
    return _run_gate_check(spark, data_dir, "historical_count")


def gate_invalid_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every version has a positive price."""
    return _run_gate_check(spark, data_dir, "invalid_price")


def gate_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every version has a non-null product ID, title, price and `valid_from`."""
    return _run_gate_check(spark, data_dir, "required_fields")


def gate_duplicate_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each product has at most one current row."""
    return _run_gate_check(spark, data_dir, "duplicate_current")


def gate_unclosed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every historical row has a non-null `valid_to`."""
    return _run_gate_check(spark, data_dir, "unclosed_history")


def gate_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest `valid_from` (informational only)."""
    return _run_gate_check(spark, data_dir, "freshness")


def _get_changes_by_action(
    spark: SparkSession, data_dir: str, action: str
) -> DataFrame:
    return (
        scd2_change_set(spark, data_dir)
        .filter(F.col("action") == action)
        .drop("action")
    )


def _get_repriced_products(spark: SparkSession, data_dir: str) -> DataFrame:
    products = read_deduplicated_load(spark, data_dir).withColumns(
        {"old_price": F.col("price"), "old_title": F.col("title")}
    )
    return pricing.reprice(
        products, read_table(spark, data_dir, "reprice_requests")
    ).filter("repriced")


def _run_gate_check(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return build_gate_report(read_table(spark, data_dir, "dim_products"), GATE, [name])
