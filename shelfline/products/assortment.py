"""Reports on the current and historical product assortment."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.instants import has_nonempty_interval
from shelfline.functions.logic import differs, first_matching_label
from shelfline.operators import as_of
from shelfline.operators.intervals import merge_intervals
from shelfline.operators.scd2 import current_versions
from shelfline.operators.skew import salted_join
from shelfline.products.model import KEY, SNAPSHOT

IN_STOCK, OUT_OF_STOCK = "InStock", "OutOfStock"

# Tracked columns in tie-break order for versions with the same `valid_from`.
TRACKED_BY_PRECEDENCE = ("price", "title", "category", "description")


def get_current_assortment(dimension: DataFrame) -> DataFrame:
    """Return the current rows with `n_historical`, the number of historical rows for each product."""
    history_counts = (
        current_versions(dimension, current=False)
        .groupBy(KEY)
        .agg(F.count("*").alias("n_historical"))
    )
    current = salted_join(current_versions(dimension), history_counts, [KEY], "left")
    return current.select(
        *dimension.columns, F.coalesce("n_historical", F.lit(0)).alias("n_historical")
    )


def summarize_categories(dimension: DataFrame) -> DataFrame:
    """Aggregate counts, price statistics and freshness of the current rows by category and currency."""
    price = F.when(F.col("price") > 0, F.col("price"))
    return (
        current_versions(dimension)
        .groupBy("category", "currency")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(KEY).alias("n_products"),
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
            F.try_divide(F.sum(price).cast("double"), F.count(price)).alias(
                "avg_price"
            ),
            F.max("valid_from").alias("latest_valid_from"),
        )
    )


def get_changes_between(
    snapshot: DataFrame, start_time: datetime, end_time: datetime
) -> DataFrame:
    """Return the products that were added, removed or changed between two points in time."""

    def get_state_at(timestamp: datetime, alias: str) -> DataFrame:
        versions = snapshot.select(
            KEY, "valid_from", "valid_to", *TRACKED_BY_PRECEDENCE
        )
        state = as_of.get_state_as_of(versions, KEY, timestamp, TRACKED_BY_PRECEDENCE)
        return state.select(KEY, F.struct(*TRACKED_BY_PRECEDENCE).alias(alias))

    old, new = F.col("old"), F.col("new")
    output_columns = [
        F.col(side)[name].alias(f"{side}_{name}")
        for name in ("title", "category", "price")
        for side in ("old", "new")
    ]
    change_type = first_matching_label(
        {"ADDED": old.isNull(), "REMOVED": new.isNull()}, otherwise="CHANGED"
    )
    joined = get_state_at(start_time, "old").join(
        get_state_at(end_time, "new"), KEY, "full"
    )
    return joined.filter(differs(old, new)).select(
        KEY, change_type.alias("change_type"), *output_columns
    )


def count_daily_assortment(
    snapshot: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count listed and in-stock products as of midnight, by day and category."""
    count_conditions = {
        "n_products": F.lit(True),
        "n_in_stock": F.col("availability") == IN_STOCK,
    }
    return as_of.count_daily_keys(
        snapshot, KEY, "category", first_day, last_day, count_conditions
    )


def stockout_spells(snapshot: DataFrame) -> DataFrame:
    """Return each product's contiguous out-of-stock intervals with their `outcome`."""
    availability = F.col("availability")
    stockouts = merge_intervals(snapshot.filter(availability == OUT_OF_STOCK), KEY)
    restocks = (
        snapshot.filter((availability == IN_STOCK) & has_nonempty_interval())
        .select(KEY, F.col("valid_from").alias("valid_to"))
        .distinct()
        .withColumn("restocked", F.lit(True))
    )
    outcome = first_matching_label(
        {"ongoing": F.isnull("valid_to"), "restocked": F.col("restocked")},
        otherwise="other",
    )
    return stockouts.join(restocks, [KEY, "valid_to"], "left").select(
        KEY,
        F.col("valid_from").alias("spell_start"),
        F.col("valid_to").alias("spell_end"),
        outcome.alias("outcome"),
    )


def build_product_timeline(dimension: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Align each product's dimension and snapshot versions by interval. `coverage` shows which tables have one."""
    interval_columns = (KEY, "valid_from", "valid_to")
    aligned = as_of.align_histories(
        KEY,
        dim=dimension.select(*interval_columns, "price", "surrogate_key"),
        snapshot=snapshot.select(*interval_columns, "price", "scd_id", "availability"),
    )
    coverage = first_matching_label(
        {"only_dim": F.isnull("snapshot"), "only_snapshot": F.isnull("dim")},
        otherwise="both",
    )
    return aligned.select(
        *interval_columns,
        coverage.alias("coverage"),
        "dim.surrogate_key",
        F.col("dim.price").alias("dim_price"),
        "snapshot.scd_id",
        F.col("snapshot.price").alias("snapshot_price"),
        "snapshot.availability",
    )


def union_histories(dimension: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Union both history tables, with `history` identifying the source. `is_current` is null for snapshot rows."""

    def select_versions(
        table: DataFrame, source_name: str, version_key: str, *extra_columns: str
    ) -> DataFrame:
        id_columns = [
            F.lit(source_name).alias("history"),
            F.col(version_key).alias("version_key"),
        ]
        return table.select(
            *id_columns, *SNAPSHOT.columns, "valid_from", "valid_to", *extra_columns
        )

    return select_versions(dimension, "dim", "surrogate_key", "is_current").unionByName(
        select_versions(snapshot, "snapshot", "scd_id"), allowMissingColumns=True
    )
