"""Point-in-time queries and as-of joins on history tables."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.instants import max_timestamp, instant, start_of_day, valid_at
from shelfline.functions.logic import any_of
from shelfline.operators.dedupe import deduplicate_by_key
from shelfline.operators.history import chain_versions, drop_unchanged
from shelfline.operators.intervals import (
    compute_boundaries,
    normalize_intervals,
    index_points,
    prepare_range_join,
)
from shelfline.operators.rank_ranges import BLOCK
from shelfline.operators.skew import find_hot_keys, salted_join
from shelfline.operators.timeline import Timeline, explode_endpoints, max_before
from shelfline.sources.scratch import materialize

# Each day is one bit of a long; using only 62 avoids overflow when building a mask.
_DAYS_PER_MASK = 62


def get_versions_as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return all rows valid at `timestamp`, including duplicate and overlapping versions."""
    return history.filter(valid_at(instant(timestamp)))


def get_state_as_of(
    history: DataFrame, key: str, timestamp: datetime, prefer: Sequence[str]
) -> DataFrame:
    """Return one row per key valid at `timestamp`, choosing the latest `valid_from`, then the greatest by `prefer`."""
    return deduplicate_by_key(
        get_versions_as_of(history, timestamp), [key], ["valid_from", *prefer]
    )


def get_versions_as_of_each(
    history: DataFrame, timestamps: Mapping[int, datetime], id_col: str
) -> DataFrame:
    """Run `get_versions_as_of` for a few timestamps in one scan. The first column, `id_col`, is the timestamp's id."""
    matched_ids = F.array(
        *[F.when(valid_at(instant(ts)), ts_id) for ts_id, ts in timestamps.items()]
    )
    return history.select(
        F.explode(matched_ids.cast("array<bigint>")).alias(id_col), "*"
    ).filter(F.isnotnull(id_col))


def as_of_join(
    lookups: DataFrame,
    history: DataFrame,
    key: str,
    time_col: str,
    prefer: Sequence[str],
) -> DataFrame:
    """Join each lookup row to the version of its key that was valid at `time_col`.

    Adds `n_matches`, plus the `valid_from` and `prefer` columns of the match with the latest `valid_from`. Ties are
    broken by the greatest `prefer` values. Expired versions are never carried forward.

    Lookups are never joined directly to all versions of their key. The history is flattened into non-overlapping
    segments with one result each, and the lookups are sorted together with those segments.
    """
    intervals = normalize_intervals(history, key).select(
        key, "valid_from", "valid_to", *prefer
    )
    has_key_and_time = F.isnotnull(key) & F.isnotnull(time_col)
    valid_lookups = lookups.filter(has_key_and_time)
    timeline = Timeline.of(
        valid_lookups.select(key, time_col).union(explode_endpoints(intervals, key)),
        key,
        time_col,
    )
    # A key may be skewed only on the lookup side, in which case its history does not need to be sliced.
    history_timeline = (
        Timeline.of_intervals(intervals, key) if timeline.hot else timeline
    )
    segments = _flatten_intervals(
        intervals, history_timeline, F.struct("valid_from", *prefer)
    )

    if timeline.hot and (hot_keys := find_hot_keys(valid_lookups, [key, time_col])):
        # Time slicing cannot split lookups that share a timestamp, so resolve each (key, timestamp) only once.
        results = _match_lookups_to_segments(
            valid_lookups.select(key, time_col).distinct(), time_col, segments, timeline
        )
        joined = salted_join(valid_lookups, results, [key, time_col], "left", hot_keys)
    else:
        joined = _match_lookups_to_segments(valid_lookups, time_col, segments, timeline)
    return joined.unionByName(
        lookups.filter(~has_key_and_time), allowMissingColumns=True
    ).select(
        *lookups.columns,
        F.coalesce("_answer.n_valid", F.lit(0)).alias("n_matches"),
        "_answer.version.*",
    )


def _flatten_intervals(
    intervals: DataFrame, timeline: Timeline, version: Column
) -> DataFrame:
    """Return `n_valid` and the greatest valid `version` at each boundary. Both apply until the next boundary."""
    segment_cols = [timeline.key, "at", "n_valid"]
    # A starting interval always takes precedence, so a range join is needed only where one ends inside an older one.
    needs_range_join = (F.col("n_starting") == 0) & (F.col("n_valid") > 0)
    boundaries = materialize(
        index_points(
            compute_boundaries(intervals, timeline, version=version),
            needs_range_join,
            timeline,
        )
    )

    ranges, points = prepare_range_join(intervals, boundaries.drop("version"), timeline)
    max_per_block = ranges.groupBy(timeline.key, BLOCK).agg(
        F.max(version).alias("version")
    )
    resolved = (
        timeline.join(points, max_per_block.hint("merge"), [BLOCK])
        .groupBy(*segment_cols)
        .agg(F.max("version"))
    )
    return (
        boundaries.filter("not is_point")
        .select(*segment_cols, "version")
        .union(resolved)
    )


def _match_lookups_to_segments(
    lookups: DataFrame, time_col: str, segments: DataFrame, timeline: Timeline
) -> DataFrame:
    """Add `_answer` to each lookup row: the latest segment that starts at or before its timestamp."""
    segment = F.struct("at", "n_valid", "version").alias("_stretch")
    segment_starts = segments.select(timeline.key, F.col("at").alias(time_col), segment)
    combined = lookups.unionByName(segment_starts, allowMissingColumns=True)
    is_lookup = F.isnull("_stretch")
    matched = timeline.scan(
        combined, time_col, then_by=[is_lookup], _answer=max_before(F.col("_stretch"))
    )
    return matched.filter(is_lookup).drop("_stretch")


def align_histories(key: str, **histories: DataFrame) -> DataFrame:
    """Temporally join history tables into one row per key and maximal interval in which no table's state changes.

    Each table has the key, `valid_from`, `valid_to` and value columns. Its state at a timestamp is the valid row with
    the latest `valid_from`, with ties broken by the greatest values in column order. The result has a struct of those
    values named after each table, which is null where it has no state. Intervals with no state at all are dropped.

    Versions are never joined pairwise. Each table is flattened separately, and one sweep forward-fills the states.
    """
    intervals = {
        name: normalize_intervals(history, key) for name, history in histories.items()
    }
    timeline = Timeline.of(
        reduce(
            DataFrame.union, (explode_endpoints(df, key) for df in intervals.values())
        ),
        key,
        "at",
    )

    def build_events(name: str) -> DataFrame:
        value_cols = intervals[name].drop(key, "valid_from", "valid_to").columns
        segments = _flatten_intervals(
            intervals[name], timeline, F.struct("valid_from", *value_cols)
        )
        state = F.col("version").dropFields("valid_from").alias("state")
        return segments.select(key, "at", F.struct("at", state).alias(name))

    events = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(build_events, histories),
    )
    boundaries = timeline.sliced(
        events.groupBy(key, "at").agg(*[F.max(name).alias(name) for name in histories]),
        "at",
    )
    maybe_materialize = materialize if timeline.cuts else lambda df: df
    filled = timeline.scan(
        maybe_materialize(boundaries),
        "at",
        **{f"_{name}": max_before(F.col(name)) for name in histories},
    )
    states = filled.withColumns(
        {name: F.coalesce(name, f"_{name}")["state"] for name in histories}
    )
    changes = drop_unchanged(
        maybe_materialize(states.select(boundaries.columns)),
        timeline,
        "at",
        list(histories),
    )
    segments = chain_versions(
        changes.withColumn("valid_from", F.col("at")), timeline, "at"
    )
    return segments.filter(any_of(F.isnotnull(name) for name in histories)).select(
        key,
        "valid_from",
        F.nullif("valid_to", max_timestamp()).alias("valid_to"),
        *histories,
    )


def count_daily_keys(
    history: DataFrame,
    key: str,
    group_col: str,
    first_day: date,
    last_day: date,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Count the distinct keys with a row valid at midnight, per group and day (`as_of_date`).

    `conditions` maps each output count column to a filter on those rows. Days on which all counts are 0 are dropped.
    To avoid exploding rows per day, each key's days are aggregated into a bitmask, and only the distinct masks of
    each group are exploded.
    """
    n_days = (last_day - first_day).days + 1

    def ceil_to_day_index(column: str) -> Column:
        timestamp = F.col(column)
        return F.datediff(timestamp.cast("date"), F.lit(first_day)) + (
            timestamp > start_of_day(timestamp)
        ).cast("int")

    low = F.col("_low")
    high = F.col("_high")
    offset = F.col("_offset")
    day_ranges = (
        history.dropna(subset=[key, "valid_from"])
        .withColumn("_low", F.greatest(ceil_to_day_index("valid_from"), F.lit(0)))
        .withColumn("_high", F.least(ceil_to_day_index("valid_to"), F.lit(n_days)))
        .filter(low < high)
        .withColumn(
            "_offset",
            F.explode(
                F.sequence(low - low % _DAYS_PER_MASK, high - 1, F.lit(_DAYS_PER_MASK))
            ),
        )
    )
    day_mask = _bit_mask(F.least(high - offset, F.lit(_DAYS_PER_MASK))) - _bit_mask(
        F.greatest(low - offset, F.lit(0))
    )
    masks = day_ranges.groupBy(group_col, key, offset).agg(
        *[
            F.bit_or(F.when(condition, day_mask).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ]
    )
    mask_counts = masks.groupBy(group_col, offset, *conditions).agg(
        F.count("*").alias("_n_keys")
    )
    return (
        mask_counts.withColumn(
            "_day", F.explode(F.sequence(F.lit(0), F.lit(_DAYS_PER_MASK - 1)))
        )
        .groupBy(
            F.date_add(F.lit(first_day), offset + F.col("_day")).alias("as_of_date"),
            group_col,
        )
        .agg(
            *[
                F.sum(F.getbit(name, "_day") * F.col("_n_keys")).alias(name)
                for name in conditions
            ]
        )
        .filter(F.greatest(F.lit(0), *conditions) > 0)
    )


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
