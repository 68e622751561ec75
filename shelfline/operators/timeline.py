"""Skew-aware window functions over each key's time-ordered rows.

`Window.partitionBy(key)` sorts all rows of a key in one task. A `Timeline` splits hot keys into time
slices of roughly equal size, evaluates the window within each slice, and then propagates one summary row per slice
across the slice boundaries. The result is identical to a regular window, which is used when no key is hot.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfline.functions.instants import epoch_seconds
from shelfline.operators.skew import HotKeys, find_hot_keys, salted_join

SLICE = "_slice"

_SAMPLES_PER_SLICE = 100


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be computed slice by slice."""

    value: Column
    # Applies the window function, first to the rows of a slice and then to the slice summaries.
    over: Callable[[Column, WindowSpec], Column]
    # Aggregates a slice's values, given their timestamps, into a single summary value.
    summarise: Callable[[Column, Column], Column]
    # Merges the within-slice result with the result from the other slices.
    combine: Callable[[Column, Column], Column]


def previous_row(*columns: Column | str) -> SlicedWindowFunction:
    """Return the previous row's columns as a struct (`lag`), or null for the first row."""
    return SlicedWindowFunction(
        F.struct(*columns),
        lambda value, window: F.lag(value).over(window),
        F.max_by,
        F.coalesce,
    )


def following(*columns: Column | str) -> SlicedWindowFunction:
    """Return the next row's columns as a struct (`lead`), or null for the last row."""
    return SlicedWindowFunction(
        F.struct(*columns),
        lambda value, window: F.lead(value).over(window),
        F.min_by,
        F.coalesce,
    )


def max_before(value: Column) -> SlicedWindowFunction:
    """Return the maximum over all preceding rows, or null if there are none."""
    return SlicedWindowFunction(
        value,
        lambda values, window: F.max(values).over(_preceding_rows_frame(window)),
        lambda values, _: F.max(values),
        F.greatest,
    )


def sum_before(value: Column) -> SlicedWindowFunction:
    """Return the sum over all preceding rows, or 0 if there are none."""
    return SlicedWindowFunction(
        value,
        lambda values, window: F.coalesce(
            F.sum(values).over(_preceding_rows_frame(window)), F.lit(0)
        ),
        lambda values, _: F.sum(values),
        lambda slice_sum, offset: slice_sum + F.coalesce(offset, F.lit(0)),
    )


def explode_endpoints(intervals_df: DataFrame, key: str) -> DataFrame:
    """Return the key with one row per interval endpoint (`valid_from` and `valid_to`), in column `at`."""
    return intervals_df.select(
        key, F.explode(F.array("valid_from", "valid_to")).alias("at")
    )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class Timeline:
    """Time slice boundaries for a table's hot keys. `Timeline(key)` does no slicing, for keys of bounded size.

    `within` lists additional partition columns. The boundaries (`cuts`) only affect which task processes a row,
    never the result. A timeline computed for a table can therefore be reused for anything derived from it.
    """

    key: str
    within: tuple[str, ...] = ()
    hot: HotKeys = HotKeys()
    cuts: tuple[float, ...] = ()

    @classmethod
    def of(
        cls, rows: DataFrame, key: str, time: str, within: tuple[str, ...] = ()
    ) -> Timeline:
        """Detect hot keys in `rows` and, if there are any, use their timestamp quantiles as slice boundaries."""
        hot = find_hot_keys(rows, [key])
        if hot and within:
            hot = find_hot_keys(rows.filter(hot.matches()), [key, *within])
        if not hot:
            return cls(key, within)
        # As in Spark's range partitioning, a bounded sample of timestamps is enough to choose the boundaries.
        seconds_df = rows.filter(hot.matches()).select(
            epoch_seconds(F.col(time)).alias("seconds")
        )
        sample_df = seconds_df.sample(
            fraction=min(1.0, _SAMPLES_PER_SLICE * hot.pieces / hot.n_rows), seed=0
        )
        probabilities = [index / hot.pieces for index in range(1, hot.pieces)]
        boundaries = sample_df.approxQuantile(
            "seconds", probabilities, relativeError=0.25 / hot.pieces
        )
        return cls(key, within, hot, tuple(sorted(set(boundaries))))

    @classmethod
    def of_intervals(cls, intervals_df: DataFrame, key: str) -> Timeline:
        """Build a timeline for scanning both interval endpoints, whose time distributions may differ widely."""
        return cls.of(explode_endpoints(intervals_df, key), key, "at")

    def scan(
        self,
        rows: DataFrame,
        time: str,
        then_by: Sequence[Column] = (),
        **window_fns: SlicedWindowFunction,
    ) -> DataFrame:
        """Add one column per window function, evaluated over each timeline ordered by `time` and `then_by`.

        The time and partition columns must not be null. Rows with the same timestamp stay in one task,
        and `previous_row` and `following` require one row per timestamp, so aggregate by timestamp first.
        """
        partition_cols = [self.key, *self.within]
        if not self.cuts:
            window = Window.partitionBy(*partition_cols).orderBy(time, *then_by)
            return rows.withColumns(
                {name: fn.over(fn.value, window) for name, fn in window_fns.items()}
            )

        sliced_df = rows if SLICE in rows.columns else self.sliced(rows, time)
        summaries_df = (
            sliced_df.filter(self.hot.matches())
            .groupBy(*partition_cols, SLICE)
            .agg(
                *[
                    fn.summarise(fn.value, F.col(time)).alias(name)
                    for name, fn in window_fns.items()
                ]
            )
        )
        cross_slice_window = Window.partitionBy(*partition_cols).orderBy(SLICE)
        carry = F.struct(
            *[
                fn.over(F.col(name), cross_slice_window).alias(name)
                for name, fn in window_fns.items()
            ]
        )
        slice_window = Window.partitionBy(*partition_cols, SLICE).orderBy(
            time, *then_by
        )
        return (
            sliced_df.withColumns(
                {
                    name: fn.over(fn.value, slice_window)
                    for name, fn in window_fns.items()
                }
            )
            .join(
                summaries_df.select(*partition_cols, SLICE, carry.alias("_carry")),
                [*partition_cols, SLICE],
                "left",
            )
            .withColumns(
                {
                    name: fn.combine(F.col(name), F.col("_carry")[name])
                    for name, fn in window_fns.items()
                }
            )
            .select(*rows.columns, *window_fns)
        )

    def sliced(self, rows: DataFrame, time: str) -> DataFrame:
        """Add the `SLICE` column if there are slice boundaries. Scans of rows that retain it share one shuffle.

        Slices are numbered in time order, and all rows of a non-hot key go to slice 0.
        """
        if not self.cuts:
            return rows
        position = F.when(self.hot.matches(), epoch_seconds(F.col(time))).otherwise(
            float("-inf")
        )
        bucketizer = Bucketizer(
            splits=[float("-inf"), *self.cuts, float("inf")],
            inputCol="_position",
            outputCol=SLICE,
        )
        sliced_df = bucketizer.transform(rows.withColumn("_position", position))
        return sliced_df.select(
            *rows.columns, F.col(SLICE).cast("int").alias(SLICE, metadata={})
        )

    def join(
        self,
        skewed_df: DataFrame,
        other_df: DataFrame,
        on: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join on the partition columns plus `on`. This composite key can only be hot if a timeline key is hot."""
        return salted_join(
            skewed_df,
            other_df,
            [self.key, *self.within, *on],
            how,
            hot=None if self.hot else self.hot,
        )
