"""Deduplicate rows by key and count duplicates."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.instants import timestamp_array
from shelfline.functions.logic import is_true
from shelfline.operators.skew import find_hot_keys, salted_join
from shelfline.sources.scratch import materialize


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest `order_by` values per key, plus any `extra_aggs` over the key's rows.

    Nulls sort lowest, NaN sorts highest and strings compare by code point. The remaining columns break ties, so the
    result is deterministic. Partial aggregation reduces hot keys before the shuffle.
    """
    columns = df.columns
    sort_columns = [
        name for name in dict.fromkeys([*order_by, *columns]) if name not in keys
    ]
    top_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*sort_columns)).alias("_winner"), *extra_aggs
    )
    extra_columns = top_rows.columns[len(keys) + 1 :]
    return top_rows.select(
        *[name if name in keys else f"_winner.{name}" for name in columns],
        *extra_columns,
    )


def deduplicate_per_load(
    df: DataFrame,
    key: str,
    loaded_at: str,
    load_times: Sequence[datetime],
    order_by: Sequence[str],
) -> DataFrame:
    """Return a `rows` array per key with its top row in each load, or null for loads without that key.

    Rows are ranked as in `deduplicate_by_key`. Intended for a small number of loads.

    Grouping by key and load and then by key would shuffle all rows twice. One aggregate per load needs only
    one shuffle, and partial aggregation still reduces hot keys before it.
    """
    sort_columns = [
        name for name in dict.fromkeys([*order_by, *df.columns]) if name != key
    ]
    load_index = F.array_position(timestamp_array(load_times), F.col(loaded_at))
    top_row_aggs = [
        F.expr(f"max(_row) FILTER (WHERE _slot = {index})")
        for index in range(1, len(load_times) + 1)
    ]
    return (
        df.select(key, F.struct(*sort_columns).alias("_row"), load_index.alias("_slot"))
        .groupBy(key)
        .agg(
            F.array(*top_row_aggs or [F.expr("max(_row) FILTER (WHERE false)")]).alias(
                "rows"
            )
        )
    )


def flag_top_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], among: Column
) -> DataFrame:
    """Keep all rows and add `is_greatest`, true for the top row per key of those matching `among`.

    Duplicate keys are detected from the key columns alone, and only their rows are ranked. Exactly one row is flagged
    even among exact duplicates. To break ties without ranking a whole key in one task, row IDs are assigned once and
    checkpointed, and an aggregate selects one ID. Rows matching `among` must have non-null keys.
    """
    candidates = df.filter(among)
    excluded = df.filter(~is_true(among))
    duplicate_keys = materialize(
        candidates.groupBy(*keys).count().filter("count > 1").drop("count")
    )
    hot_keys = find_hot_keys(candidates, keys)
    unique, dupes = (
        salted_join(candidates, duplicate_keys, keys, how, hot_keys)
        for how in ("left_anti", "left_semi")
    )

    with_ids = materialize(dupes.withColumn("_row_id", F.monotonically_increasing_id()))
    top_rows = with_ids.groupBy(*keys).agg(
        F.max(F.struct(*order_by, "_row_id")).alias("_winner")
    )
    ranked = with_ids.join(
        top_rows.select("_winner._row_id", F.lit(True).alias("_wins")),
        "_row_id",
        "left",
    )
    parts = (unique, F.lit(True)), (ranked, is_true("_wins")), (excluded, F.lit(False))
    return reduce(
        DataFrame.union,
        (part.select(*df.columns, flag.alias("is_greatest")) for part, flag in parts),
    )


def count_row_occurrences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row in both tables as `n_before` and `n_after`.

    Comparison is null-safe, and NaN equals NaN.
    """
    combined = before.withColumn("_is_after", F.lit(False)).unionByName(
        after.withColumn("_is_after", F.lit(True))
    )
    is_after = F.col("_is_after")
    return combined.groupBy(*before.columns).agg(
        F.count_if(~is_after).alias("n_before"), F.count_if(is_after).alias("n_after")
    )


def compare_tables(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row with both tables' row counts and the number of rows removed and added, including duplicates."""
    n_before = F.col("n_before")
    n_after = F.col("n_after")
    metrics = {
        "rows_before": n_before,
        "rows_after": n_after,
        "rows_discarded": F.greatest(n_before - n_after, F.lit(0)),
        "rows_recovered": F.greatest(n_after - n_before, F.lit(0)),
    }
    return count_row_occurrences(before, after).agg(
        *[
            F.coalesce(F.sum(value), F.lit(0)).alias(name)
            for name, value in metrics.items()
        ]
    )
