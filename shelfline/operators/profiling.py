"""Exact profiling of incoming data: shape, missing values and duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.parsing import is_missing
from shelfline.functions.reshape import unpivot_columns


def shape(df: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    """Return `n_rows`, `n_columns` and the comma-separated `columns` for each group."""
    return df.groupBy(by).agg(
        F.count("*").alias("n_rows"),
        F.lit(len(columns)).alias("n_columns"),
        F.lit(",".join(columns)).alias("columns"),
    )


def profile_missing_values(df: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    """Return `column_position`, `n_rows` and the missing count `n_null` per group and string column, in one scan."""
    column_metrics = unpivot_columns(
        columns,
        column_position=lambda name: F.lit(columns.index(name) + 1),
        n_rows=lambda _: F.count("*"),
        n_null=lambda name: F.count_if(is_missing(name)),
    )
    return df.groupBy(by).agg(column_metrics)


def profile_duplicates(df: DataFrame, by: str, key: str) -> DataFrame:
    """Return each group's row count, duplicate-key count, exact-duplicate count and maximum rows per key.

    Duplicate counts exclude the first occurrence. Null is treated as a single key value.
    """
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_n_copies"))
    key_counts = row_counts.groupBy(by, key).agg(
        F.sum("_n_copies").alias("size"), F.count("*").alias("n_distinct")
    )
    rows_per_key = F.col("size")
    return key_counts.groupBy(by).agg(
        F.sum(rows_per_key).alias("n_rows"),
        F.sum(rows_per_key - 1).alias("n_duplicate_ids"),
        F.sum(rows_per_key - F.col("n_distinct")).alias("n_repeated_rows"),
        F.max(rows_per_key).alias("max_rows_per_id"),
    )
