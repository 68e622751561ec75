"""Overlaps, gaps and unions of validity intervals.

Nothing here pairs up a key's rows to compare them. Intervals are reduced to their boundaries, and running
sums and maxima along a `Timeline` do the rest, so the work stays near-linear for a key of any size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.instants import (
    has_nonempty_interval,
    max_timestamp,
    end_or_sentinel,
)
from shelfline.operators.rank_ranges import (
    BLOCK,
    explode_point_blocks,
    explode_range_blocks,
)
from shelfline.operators.skew import many_to_many_join
from shelfline.operators.timeline import Timeline, following, max_before, sum_before
from shelfline.sources.scratch import materialize

# Boundaries before a key's first point need no number: ranges that start there start at 1.
_FROM_FIRST_POINT = "is_point OR n_points_before > 0"


def normalize_intervals(history: DataFrame, key: str) -> DataFrame:
    """The rows that have a key and cover some time, with the end of time in place of an open end."""
    usable = history.filter(F.isnotnull(key) & has_nonempty_interval())
    return usable.withColumn("valid_to", F.coalesce("valid_to", max_timestamp()))


def compute_boundaries(
    intervals: DataFrame, timeline: Timeline, **of_starting: Column
) -> DataFrame:
    """One row per key and instant, `at`, where an interval starts or ends. Ends must not be null.

    `n_starting` counts the intervals that start there, `n_valid` those that hold the instant, and
    `n_passing` those among them that started earlier. Each expression in `of_starting` gives its greatest
    value among the starting intervals.
    """
    is_start = F.col("_side") == 0
    lasts = F.col("valid_to") > F.col("valid_from")
    steps = (
        intervals.select(
            "*", F.posexplode(F.array("valid_from", "valid_to")).alias("_side", "at")
        )
        .filter(is_start | lasts)
        .groupBy(timeline.key, "at")
        .agg(
            F.count_if(is_start).alias("n_starting"),
            F.count_if(is_start & lasts).alias("_n_opening"),
            F.count_if(~is_start).alias("_n_closing"),
            *[
                F.max(F.when(is_start, value)).alias(name)
                for name, value in of_starting.items()
            ],
        )
    )
    opening = F.col("_n_opening")
    closing = F.col("_n_closing")
    passing = F.col("_n_before") - closing
    # A scan across cuts reads its input twice, and so does each scan that follows it.
    steps = materialize(timeline.sliced(steps, "at")) if timeline.cuts else steps
    counted = timeline.scan(steps, "at", _n_before=sum_before(opening - closing))
    with_counts = counted.withColumns(
        {"n_passing": passing, "n_valid": passing + opening}
    )
    return with_counts.drop("_n_opening", "_n_closing", "_n_before")


def index_points(edges: DataFrame, is_point: Column, timeline: Timeline) -> DataFrame:
    """Single out some `boundaries` as points: add `is_point`, and `n_points_before` it on the key's timeline."""
    marked = edges.withColumn("is_point", is_point)
    return timeline.scan(
        marked, "at", n_points_before=sum_before(F.col("is_point").cast("int"))
    )


def prepare_range_join(
    intervals: DataFrame, numbered: DataFrame, timeline: Timeline
) -> tuple[DataFrame, DataFrame]:
    """Prepare a join of intervals with the points, from `number_points`, that lie strictly inside them.

    Returns the intervals and the points, each with a `block` column. Joined on key and block, they give every
    such pair once and no other. Numbering the points turns an interval into a range of numbers; intervals that
    hold no point, as in a healthy history, drop out. Size estimates miss the growth by blocks, so give the join
    a `merge` hint to keep either side from being broadcast.
    """
    key = timeline.key
    number = F.col("n_points_before") + 1
    ranks = numbered.filter(_FROM_FIRST_POINT)
    ends = ranks.select(key, F.col("at").alias("valid_to"), number.alias("_high"))
    starts = ranks.select(
        key,
        F.col("at").alias("valid_from"),
        (number + F.col("is_point").cast("int")).alias("_low"),
    )
    ranges = timeline.join(
        timeline.join(intervals, ends, ["valid_to"]), starts, ["valid_from"], "left"
    )
    points = numbered.filter("is_point").withColumn("_number", number)
    return explode_range_blocks(
        ranges.fillna({"_low": 1}), "_low", "_high"
    ), explode_point_blocks(points, "_number")


def find_overlapping_pairs(history: DataFrame, key: str) -> DataFrame:
    """Every pair of a key's rows in which the second starts strictly inside the first.

    Touching intervals and equal starts are no overlap. Open ends show as `OPEN_END`, and repeated rows give
    repeated pairs. Use `count_overlaps` where the number is enough, since pairs can far outnumber rows.
    """
    intervals, timeline = _prepare_overlap_intervals(history, key)
    overrun = (F.col("n_starting") > 0) & (F.col("n_passing") > 0)
    numbered = index_points(compute_boundaries(intervals, timeline), overrun, timeline)
    firsts, starts = prepare_range_join(
        intervals, materialize(numbered.filter(_FROM_FIRST_POINT)), timeline
    )
    seconds = timeline.join(intervals.toDF(key, "at", "range2_end"), starts, ["at"])
    join = many_to_many_join if timeline.hot else DataFrame.join
    return join(seconds, firsts.hint("merge"), [key, BLOCK], "inner").select(
        key,
        F.col("valid_from").alias("range1_start"),
        F.col("valid_to").alias("range1_end"),
        F.col("at").alias("range2_start"),
        "range2_end",
    )


def count_overlaps(history: DataFrame, key: str) -> DataFrame:
    """One row with `n_pairs`, the number of `overlapping_pairs`, found without forming any."""
    intervals, timeline = _prepare_overlap_intervals(history, key)
    n_pairs = F.sum(F.col("n_starting") * F.col("n_passing"))
    return compute_boundaries(intervals, timeline).agg(
        F.coalesce(n_pairs, F.lit(0)).alias("n_pairs")
    )


def _prepare_overlap_intervals(
    history: DataFrame, key: str
) -> tuple[DataFrame, Timeline]:
    dated = history.dropna(subset=[key, "valid_from"])
    intervals = dated.select(
        key, "valid_from", end_or_sentinel("valid_to").alias("valid_to")
    )
    return intervals, Timeline.of_intervals(intervals, key)


def find_gaps(history: DataFrame, key: str) -> DataFrame:
    """The stretches `[gap_start, gap_end)` after a key's first version that no version covers.

    `gap_end` is null if cover never resumes.
    """
    intervals = normalize_intervals(history, key)
    longest = intervals.groupBy(key, "valid_from").agg(
        F.max("valid_to").alias("valid_to")
    )
    scanned = Timeline.of(intervals, key, "valid_from").scan(
        longest,
        "valid_from",
        reach=max_before(F.col("valid_to")),
        later=following("valid_from"),
    )
    gap_start = F.greatest("reach", "valid_to")
    gap_end = F.col("later.valid_from")
    return scanned.filter(gap_start < F.coalesce(gap_end, max_timestamp())).select(
        key, gap_start.alias("gap_start"), gap_end.alias("gap_end")
    )


def merge_intervals(
    history: DataFrame, key: str, alike: Sequence[str] = ()
) -> DataFrame:
    """Unite a key's intervals that touch or overlap and agree in the columns `alike` (null equals null).

    One row per unbroken run, with its `valid_from`, `valid_to` and `n_versions`, the number of rows in it.
    """
    intervals = normalize_intervals(history, key)
    within = ()
    if alike:
        # A struct is never null itself, so it can separate timelines even where its fields are null.
        intervals = intervals.withColumn("_alike", F.struct(*alike))
        within = ("_alike",)
    timeline = Timeline.of(intervals, key, "valid_from", within)

    start = F.col("valid_from")
    longest = intervals.groupBy(key, *within, start).agg(
        F.max("valid_to").alias("valid_to"), F.count("*").alias("n_versions")
    )
    reached = timeline.scan(
        timeline.sliced(longest, "valid_from"),
        "valid_from",
        _reach=max_before(F.col("valid_to")),
    )
    new_run = F.when(F.isnull("_reach") | (F.col("_reach") < start), start)
    runs = timeline.scan(reached, "valid_from", _earlier_run=max_before(new_run))
    merged = runs.groupBy(
        key, *within, F.coalesce(new_run, "_earlier_run").alias("_run")
    ).agg(F.max("valid_to").alias("valid_to"), F.sum("n_versions").alias("n_versions"))
    return merged.select(
        key,
        *[f"_alike.{name}" for name in alike],
        F.col("_run").alias("valid_from"),
        F.nullif("valid_to", max_timestamp()).alias("valid_to"),
        "n_versions",
    )
