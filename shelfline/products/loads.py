"""Comparisons across successive loads. A load is the set of raw rows with the same `loaded_at`.

Rows are reduced to one per product and load before window functions are applied, which avoids skew from hot keys.
"""

from datetime import datetime
from itertools import count

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfline.errors import LoadError
from shelfline.functions.instants import timestamp_array, start_of_hour
from shelfline.functions.logic import differs, fields_differ, first_matching_label
from shelfline.functions.money import relative_change
from shelfline.operators.skew import find_hot_keys, salted_join
from shelfline.products import staging
from shelfline.products.model import KEY, TRACKED_COLUMNS
from shelfline.sources.parquet import create_report_df

MAX_LOADS = 10_000

_CHANGE_TYPES = ("added", "removed", "changed", "restamped", "same")


def get_load_times(raw: DataFrame) -> list[datetime]:
    """Collect the distinct `loaded_at` values in ascending order: one per loader run, regardless of load size.

    Raises `LoadError` if there are more than `MAX_LOADS`, which suggests the column is set per row, not per load.
    """
    load_times = [
        row.loaded_at
        for row in raw.select("loaded_at")
        .distinct()
        .orderBy("loaded_at")
        .take(MAX_LOADS + 1)
    ]
    if len(load_times) > MAX_LOADS:
        raise LoadError(
            f"loaded_at has over {MAX_LOADS} values; stamp whole loads, or pass a shorter period"
        )
    return load_times


def get_last_load_time(raw: DataFrame) -> datetime | None:
    """Return the latest `loaded_at`, or None if there are no rows."""
    return raw.agg(F.max("loaded_at")).first()[0]


def load_order_window() -> WindowSpec:
    """Return a window partitioned by product and ordered by `loaded_at`."""
    return Window.partitionBy(KEY).orderBy("loaded_at")


def compute_churn(raw: DataFrame) -> DataFrame:
    """Count products per load that were added, removed, changed, updated in timestamp only or unchanged."""
    load_times = get_load_times(raw)
    load_sequence = create_report_df(
        raw.sparkSession,
        zip(count(1), load_times, [None, *load_times], strict=False),
        "load_number bigint, loaded_at timestamp_ntz, previous_loaded_at timestamp_ntz",
    )
    load_num = F.col("load_number")
    row = F.struct("load_number", "updated_at", *TRACKED_COLUMNS)
    prev = F.col("before")
    with_adjacent_loads = (
        staging.get_latest_per_load(staging.stage(raw), load_times)
        .withColumn(
            "load_number",
            F.array_position(timestamp_array(load_times), F.col("loaded_at")),
        )
        .withColumns(
            {
                "before": F.lag(row).over(load_order_window()),
                "next_seen": F.lead(load_num).over(load_order_window()),
            }
        )
    )
    change_type = first_matching_label(
        {
            "added": differs(prev["load_number"], load_num - 1),
            "changed": fields_differ(row, prev, TRACKED_COLUMNS, null_safe=False),
            "restamped": differs(prev["updated_at"], F.col("updated_at")),
        },
        otherwise="same",
    )
    # If the product is missing from the next load, this row also emits a removal for that load.
    removal = F.when(differs(F.col("next_seen"), load_num + 1), "removed")
    counts = (
        with_adjacent_loads.select(
            load_num, F.posexplode(F.array(change_type, removal)).alias("ahead", "fate")
        )
        .groupBy((load_num + F.col("ahead")).alias("load_number"))
        .agg(
            *[
                F.count_if(F.col("fate") == label).alias(f"n_{label}")
                for label in _CHANGE_TYPES
            ]
        )
    )
    return (
        load_sequence.join(counts, "load_number", "left").fillna(0).drop("load_number")
    )


def find_late_rows(raw: DataFrame) -> DataFrame:
    """Find late-arriving updates, whose `updated_at` is older than one seen for the product in an earlier load."""
    updates = (
        staging.stage(raw)
        .select(KEY, "loaded_at", "updated_at")
        .filter(F.isnotnull("updated_at"))
    )
    update_counts = updates.groupBy(KEY, "loaded_at", "updated_at").agg(
        F.count("*").alias("n_rows")
    )
    prior_loads_window = load_order_window().rowsBetween(Window.unboundedPreceding, -1)
    loads_with_late_rows = (
        updates.groupBy(KEY, "loaded_at")
        .agg(F.min("updated_at").alias("oldest"), F.max("updated_at").alias("newest"))
        .withColumn("newest_seen", F.max("newest").over(prior_loads_window))
        .filter("oldest < newest_seen")
    )
    join_keys = [KEY, "loaded_at"]
    return (
        salted_join(
            update_counts,
            loads_with_late_rows,
            join_keys,
            hot=find_hot_keys(updates, join_keys),
        )
        .filter("updated_at < newest_seen")
        .select(*join_keys, "updated_at", "newest_seen", "n_rows")
    )


def top_price_moves(raw: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` largest relative price changes per category between consecutive observations of a product."""
    old_price = F.col("before.price")
    new_price = F.col("price")
    price_changes = (
        staging.get_latest_per_load(staging.stage(raw), get_load_times(raw))
        .filter(new_price > 0)
        .withColumn(
            "before", F.lag(F.struct("price", "currency")).over(load_order_window())
        )
        .filter(
            (old_price != new_price)
            & F.col("before.currency").eqNullSafe(F.col("currency"))
        )
        .withColumn("change", relative_change(old_price, new_price))
    )
    # Spark applies the rank limit within each task before the shuffle, so large categories do not cause skew.
    rank_window = Window.partitionBy("category").orderBy(
        F.abs("change").desc(), KEY, "loaded_at"
    )
    return price_changes.select(
        "category",
        F.row_number().over(rank_window).alias("move_rank"),
        KEY,
        "loaded_at",
        old_price.alias("old_price"),
        new_price.alias("new_price"),
        (F.col("change") * 100).cast("double").alias("change_pct"),
    ).filter(F.col("move_rank") <= top_n)


def with_quality_counters(raw: DataFrame) -> DataFrame:
    """Return each row's crawl hour and 0/1 counters for aggregating total, dropped and invalid rows by hour."""
    is_dropped = staging.reject_reason().isNotNull()
    count_conditions = {
        "n_rows": F.lit(True),
        "n_dropped": is_dropped,
        "n_bad_currency": ~is_dropped & staging.has_unknown_currency(),
        "n_no_timestamp": ~is_dropped & F.isnull("updated_at"),
    }
    return raw.filter(F.isnotnull("scraped_at")).select(
        start_of_hour(F.col("scraped_at")).alias("hour_start"),
        *[
            condition.cast("bigint").alias(name)
            for name, condition in count_conditions.items()
        ],
    )
