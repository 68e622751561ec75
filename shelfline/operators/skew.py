"""Skew-aware joins that stay parallel when a single key accounts for a large share of all rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which is not the
case when one of them is an aggregate. These joins therefore detect hot keys first, reading only the key columns,
and salt only those keys. Without hot keys, they fall back to a regular Spark join.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from shelfline.functions.keys import row_hash

HOT_KEY_ROWS_SETTING = "spark.shelfline.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 10_000

# Salt buckets are hash-partitioned, so several per task are needed to balance the load.
_SALT_BUCKETS_PER_TASK = 8
_MAX_SALT_BUCKETS = 16_384


@dataclass(frozen=True)
class HotKeys:
    """The keys with too many rows for one task, and the number of salt buckets (`pieces`) to split them into.

    Keys are identified by hash. A collision only means that a non-hot key is salted too.
    """

    fields: tuple[StructField, ...] = ()
    hashes: tuple[int, ...] = ()
    n_rows: int = 0
    pieces: int = 1

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def matches(self) -> Column:
        """Return a predicate that is true for rows with a hot key and is never null."""
        key_cols = [F.col(field.name).cast(field.dataType) for field in self.fields]
        return F.xxhash64(*key_cols).isin(*self.hashes)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], n_tasks: int | None = None
) -> HotKeys:
    """Run a count job to find keys with more rows than the average task receives. Null counts as a key.

    `n_tasks` defaults to the number of shuffle partitions. A key with at most `spark.shelfline.hotKeyRows`
    rows is never worth splitting.
    """
    key_counts_df = df.groupBy(F.xxhash64(*keys)).count()
    return _select_hot_keys(
        key_counts_df, df.count, [df.schema[name] for name in keys], n_tasks
    )


def find_hot_keys_from_counts(counts_df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find hot keys without a shuffle, using a stored table with one row per key and its row `count`."""
    key_counts_df = counts_df.select(F.xxhash64(*keys), "count")
    fields = [counts_df.schema[name] for name in keys]
    return _select_hot_keys(
        key_counts_df, lambda: key_counts_df.agg(F.sum("count")).first()[0], fields
    )


def _select_hot_keys(
    key_counts_df: DataFrame,
    count_rows: Callable[[], int],
    fields: Sequence[StructField],
    n_tasks: int | None = None,
) -> HotKeys:
    conf = key_counts_df.sparkSession.conf
    threshold = int(conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    n_tasks = n_tasks or int(conf.get("spark.sql.shuffle.partitions"))

    # Fewer than `n_tasks` keys can exceed the average rows per task, so the top `n_tasks` include them all.
    top_keys = (
        key_counts_df.filter(f"count > {threshold}")
        .orderBy(F.desc("count"))
        .limit(n_tasks)
        .collect()
    )
    avg_rows_per_task = count_rows() / n_tasks if top_keys else 0
    hot_key_counts = {
        key_hash: count for key_hash, count in top_keys if count > avg_rows_per_task
    }
    if not hot_key_counts:
        return HotKeys()
    n_rows = sum(hot_key_counts.values())
    n_buckets = min(
        _SALT_BUCKETS_PER_TASK * min(n_tasks, math.ceil(n_rows / threshold)),
        _MAX_SALT_BUCKETS,
    )
    return HotKeys(tuple(fields), tuple(hot_key_counts), n_rows, n_buckets)


def salted_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join `skewed_df`, which may contain hot keys, to a DataFrame that does not.

    Hot-key rows in `skewed_df` are salted, and the matching rows in `other_df` are replicated to every salt bucket.
    Pass `hot` to skip the count job if the hot keys are already known. Pass `spread_by` to avoid a sort if there are
    columns that distinguish the rows within a key.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copied rows more than once")
    hot = find_hot_keys(skewed_df, on) if hot is None else hot
    if not hot:
        return skewed_df.join(other_df, list(on), how)
    salted_df = _salt_hot_rows(skewed_df, hot, "_salt", spread_by)
    return salted_df.join(
        _replicate_hot_rows(other_df, hot, "_salt"), [*on, "_salt"], how
    ).drop("_salt")


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: Literal["inner", "left"]
) -> DataFrame:
    """Join two DataFrames when either or both may contain hot keys."""
    right = right.dropna(subset=list(on))
    hot_left = find_hot_keys(left, on)
    hot_right = find_hot_keys(right, on)
    if not hot_right:
        return salted_join(left, right, on, how, hot_left)
    salted_right_df = _salt_hot_rows(right, hot_right, "_piece").withColumn(
        "_matched", F.lit(True)
    )
    joined_df = salted_join(
        _replicate_hot_rows(left, hot_right, "_piece"),
        salted_right_df,
        [*on, "_piece"],
        how,
        hot_left,
    )
    # A key that is hot on the right always has a match, so drop replicas left unmatched by an empty salt bucket.
    return joined_df.filter(F.col("_matched") | ~hot_right.matches()).drop(
        "_piece", "_matched"
    )


def _salt_hot_rows(
    df: DataFrame, hot: HotKeys, salt_col: str, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Salt hot-key rows by hashing `spread_by`, or else by row position, which also distributes exact duplicates.

    To salt by position, rows are first sorted within their partition. A task retried after executor loss then
    assigns the same salts, which would not be the case with `rand` or with rows in arrival order.
    """
    is_hot = hot.matches()
    if spread_by:
        salt_hash = F.xxhash64(*spread_by)
    else:
        df = df.sortWithinPartitions(F.when(is_hot, row_hash(df.columns)))
        salt_hash = F.hash(F.monotonically_increasing_id())
    return df.withColumn(
        salt_col,
        F.when(is_hot, F.pmod(salt_hash, F.lit(hot.pieces)).cast("int")).otherwise(0),
    )


def _replicate_hot_rows(df: DataFrame, hot: HotKeys, salt_col: str) -> DataFrame:
    """Replicate hot-key rows to every salt bucket. Size estimates miss this growth, so a hint prevents a broadcast."""
    max_salt = F.when(hot.matches(), hot.pieces - 1).otherwise(0)
    return df.withColumn(salt_col, F.explode(F.sequence(F.lit(0), max_salt))).hint(
        "merge"
    )
