"""Approximate data profiling. Each function scans its input once and shuffles only fixed-size sketches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# 2**14 registers give a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Tracking this many items uses a map of size 4096, so counts are off by at most 3.5 / 4096 of the row count.
_MAX_TRACKED_ITEMS = 3_000
# Partial sketches are first merged into this many groups, so that no single task has to read them all.
_MERGE_GROUPS = 1_024


def estimate_distinct_counts(
    df: DataFrame, period_col: str, columns: Sequence[str]
) -> DataFrame:
    """Estimate the per-period and cumulative counts of distinct non-null values for each `column_name`."""
    sketches = [
        F.hll_sketch_agg(
            F.when(F.isnotnull(name), F.xxhash64(name)), _HLL_LOG_REGISTERS
        ).alias(name)
        for name in columns
    ]
    per_period_df = (
        df.groupBy(period_col)
        .agg(*sketches)
        .unpivot(period_col, list(columns), "column_name", "in_load")
    )
    # The window holds one sketch per period.
    cumulative_sketch = F.hll_union_agg("in_load").over(
        Window.partitionBy("column_name").orderBy(period_col)
    )
    return per_period_df.withColumn("so_far", cumulative_sketch).select(
        period_col,
        "column_name",
        _estimate_cardinality("in_load").alias("distinct_in_load"),
        _estimate_cardinality("so_far").alias("distinct_so_far"),
    )


def _estimate_cardinality(sketch_col: str) -> Column:
    """Estimate cardinality after a self-union, because an unmerged sketch's estimate depends on input order."""
    return F.hll_sketch_estimate(F.hll_union(sketch_col, sketch_col))


def estimate_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return the exact `n_rows` and the named approximate quantiles of `column` for each group."""
    estimates = F.percentile_approx(
        column, list(quantiles.values()), _QUANTILE_ACCURACY
    )
    summary_df = df.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"), estimates.alias("estimates")
    )
    return summary_df.select(
        *group_cols,
        "n_rows",
        *[
            F.get("estimates", index).alias(name)
            for index, name in enumerate(quantiles)
        ],
    )


def estimate_frequent_values(
    df: DataFrame, columns: Mapping[str, Column], share: float
) -> DataFrame:
    """Find the non-null values that occur in at least `share` of all rows, as `key_value` strings with `approx_rows`.

    The threshold is 75% of `share`, so that sketch error cannot cause false negatives and no value with a
    frequency below half of `share` is reported. These guarantees require `share` to be at least 0.004.
    """
    if share < 0.004:
        raise ValueError("the sketch is too coarse for shares below 0.004")
    sketches = [
        F.call_function(
            "approx_top_k_accumulate", column.cast("string"), F.lit(_MAX_TRACKED_ITEMS)
        ).alias(name)
        for name, column in columns.items()
    ]
    max_candidates = int(2 / share)
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {_MAX_TRACKED_ITEMS}), {max_candidates})"
    )
    return (
        df.groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(F.count("*").alias("_n_rows"), *sketches)
        .unpivot("_n_rows", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(F.sum("_n_rows").alias("_n_rows"), top_k.alias("top"))
        .select("*", F.inline("top"))
        .filter(
            F.isnotnull("item") & (F.col("count") >= 0.75 * share * F.col("_n_rows"))
        )
        .select(
            "column_name",
            F.col("item").alias("key_value"),
            F.col("count").alias("approx_rows"),
        )
    )
