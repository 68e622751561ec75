"""Test that skew-aware operators distribute hot keys across tasks and match the standard operators' results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfline.functions.instants import instant
from shelfline.operators import rank_ranges
from shelfline.operators.as_of import as_of_join
from shelfline.operators.intervals import count_overlaps
from shelfline.operators.skew import (
    find_hot_keys,
    find_hot_keys_from_counts,
    many_to_many_join,
    salted_join,
)
from shelfline.operators.timeline import (
    SLICE,
    Timeline,
    following,
    max_before,
    previous_row,
    sum_before,
)
from shelfline.sources.parquet import create_report_df
from tests.support.compare import assert_same_rows
from tests.support.tables import T0, T2, make_df, version
from tests.support.tasks import largest_task_share


def timestamp_at_micros(micros):
    return instant(T0) + F.make_dt_interval(
        secs=micros.cast("decimal(12,0)") / 1_000_000
    )


@pytest.mark.parametrize(
    ("n_rows", "hot_keys"), [(70, {1, None}), (200, {1}), (400, set())]
)
def test_hot_key_must_exceed_min_rows_and_per_task_share(
    spark, small_tasks, n_rows, hot_keys
):
    # Key 1 has 30 rows, key 2 has 12, and null has 20.
    df = spark.range(n_rows).selectExpr(
        "CASE WHEN id < 30 THEN 1 WHEN id < 42 THEN 2 WHEN id > 61 THEN id END key"
    )
    detected_keys = find_hot_keys(df, ["key"])
    assert {
        row.key
        for row in (
            df.filter(detected_keys.matches()).collect() if detected_keys else []
        )
    } == hot_keys


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, small_tasks, how):
    skewed_df = spark.range(200).selectExpr(
        "CASE WHEN id < 120 THEN id % 2 WHEN id < 170 THEN id END AS key", "id % 3 AS x"
    )
    lookup_df = spark.range(1, 150).selectExpr("int(id) AS key", "-id AS y")
    assert_same_rows(
        salted_join(skewed_df, lookup_df, ["key"], how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_salted_join_accepts_precomputed_hot_keys_and_salt_columns(
    spark, small_tasks, fixed_shuffles
):
    skewed_df = spark.range(2000).selectExpr("array(if(id < 1900, 0, id)) AS key", "id")
    counts_df = skewed_df.groupBy("key").count()
    hot_keys = find_hot_keys_from_counts(counts_df, ["key"])
    assert hot_keys == find_hot_keys(skewed_df, ["key"])
    joined_df = salted_join(
        skewed_df, counts_df, ["key"], hot=hot_keys, spread_by=["id"]
    )
    assert largest_task_share(joined_df) < 0.3
    assert_same_rows(
        joined_df.drop("key"),
        [(row_id, 1900 if row_id < 1900 else 1) for row_id in range(2000)],
    )


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        salted_join(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_with_hot_keys_on_both_sides_matches_standard_join(
    spark, small_tasks, how
):
    left_df = spark.range(80).selectExpr(
        "CASE WHEN id < 45 THEN id % 3 WHEN id < 60 THEN id - 42 END AS key", "id AS x"
    )
    right_df = spark.range(80).selectExpr(
        "CASE WHEN id < 45 THEN id % 3 * 10 WHEN id < 50 THEN id - 43 END AS key",
        "id AS y",
    )
    assert_same_rows(
        many_to_many_join(left_df, right_df, ["key"], how),
        left_df.join(right_df, "key", how),
    )


@pytest.mark.parametrize("payload", ["id", "0"], ids=["distinct rows", "exact copies"])
def test_salted_join_distributes_hot_key_across_tasks(
    spark, small_tasks, fixed_shuffles, payload
):
    skewed_df = spark.range(0, 2000, 1, 1).selectExpr(
        "bigint(id < 0) AS key", f"{payload} AS x"
    )
    lookup_df = spark.range(10).groupBy(F.col("id").alias("key")).count()
    assert largest_task_share(skewed_df.join(lookup_df, "key")) == 1
    assert largest_task_share(salted_join(skewed_df, lookup_df, ["key"])) < 0.3


def test_salted_partitioning_is_deterministic_regardless_of_input_order(
    spark, small_tasks, fixed_shuffles
):
    def get_partition_assignments(payload):
        skewed_df = spark.range(0, 200, 1, 1).selectExpr(
            "bigint(id < 0) AS key", f"{payload} AS x"
        )
        return salted_join(skewed_df, spark.range(1).toDF("key"), ["key"]).withColumn(
            "task", F.spark_partition_id()
        )

    assert_same_rows(
        get_partition_assignments("id % 50"),
        get_partition_assignments("(199 - id) div 4"),
    )


def test_sliced_timeline_matches_standard_window(spark, small_tasks):
    value, row_id = F.col("value"), F.col("id")
    df = spark.range(400).select(
        F.when(row_id % 4 < 3, row_id % 2).otherwise(row_id % 50).alias("key"),
        (row_id % 3 == 0).alias("part"),
        timestamp_at_micros(row_id * row_id).alias("at"),
        F.when(row_id % 100 > 30, F.hash(row_id) % 9).alias("value"),
    )
    timeline = Timeline.of(df, "key", "at", within=("part",))
    result_df = timeline.scan(
        df,
        "at",
        a=previous_row(value),
        b=following(value),
        c=max_before(value),
        d=sum_before(value),
    )

    window = Window.partitionBy("key", "part").orderBy("at")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    lag_lead_cols = [
        window_fn(F.struct(value)).over(window) for window_fn in (F.lag, F.lead)
    ]
    assert len(timeline.cuts) > 20
    assert_same_rows(
        result_df,
        df.select(
            "*",
            *lag_lead_cols,
            F.max(value).over(preceding_window),
            F.coalesce(F.sum(value).over(preceding_window), F.lit(0)),
        ),
    )


def test_skewed_subsecond_timeline_is_distributed_across_tasks(
    spark, small_tasks, fixed_shuffles
):
    df = spark.range(600).select(
        (F.col("id") < 0).alias("key"), timestamp_at_micros(F.col("id")).alias("at")
    )
    assert (
        largest_task_share(Timeline("key").scan(df, "at", before=previous_row("at")))
        == 1
    )
    assert (
        largest_task_share(
            Timeline.of(df, "key", "at").scan(df, "at", before=previous_row("at"))
        )
        < 0.3
    )


def test_block_join_matches_exactly_the_points_in_each_range(spark):
    bounds = [(low, high) for low in range(1, 36) for high in range(1, 36)]
    ranges_df = create_report_df(
        spark,
        [(*pair, *pair) for pair in bounds],
        "low bigint, high bigint, a bigint, b bigint",
    )
    points_df = rank_ranges.explode_point_blocks(
        spark.range(1, 40).selectExpr("id", "id AS number"), "number"
    )
    joined_df = rank_ranges.explode_range_blocks(ranges_df, "low", "high").join(
        points_df, "block"
    )
    expected = [
        (low, high, point) for low, high in bounds for point in range(low, high)
    ]
    assert_same_rows(joined_df.select("a", "b", "id"), expected)


def test_overlap_count_and_as_of_join_scale_without_materialising_pairs(spark):
    n_rows, row_id = 60_000, F.col("id")
    key = (row_id < 0).alias("key")
    intervals_df = spark.range(n_rows).select(
        key,
        row_id,
        timestamp_at_micros(row_id).alias("valid_from"),
        timestamp_at_micros(2 * n_rows - row_id).alias("valid_to"),
    )
    assert (
        count_overlaps(intervals_df, "key").first().n_pairs
        == n_rows * (n_rows - 1) // 2
    )

    lookups_df = spark.range(2 * n_rows).select(
        key,
        timestamp_at_micros(row_id).alias("as_of"),
        F.least(row_id, 2 * n_rows - 1 - row_id).alias("innermost"),
    )
    result_df = as_of_join(lookups_df, intervals_df, "key", "as_of", prefer=["id"])
    assert (
        result_df.filter("id = innermost AND n_matches = innermost + 1").count()
        == 2 * n_rows
    )


def test_as_of_join_distributes_duplicate_lookups_across_tasks(
    spark, small_tasks, fixed_shuffles
):
    lookups_df = spark.range(500).select(
        "id", F.lit(1).cast("bigint").alias("product_id"), instant(T2).alias("as_of")
    )
    result_df = as_of_join(
        lookups_df,
        make_df(spark, "dim_products", [version()]),
        "product_id",
        "as_of",
        prefer=["price"],
    )
    assert_same_rows(
        result_df.select("id", "n_matches", "price"),
        [(row_id, 1, 10) for row_id in range(500)],
    )
    assert largest_task_share(result_df) < 0.3


def test_number_of_detected_hot_keys_is_not_capped(spark, small_tasks):
    df = spark.range(600 * 13 + 50).selectExpr("if(id < 600 * 13, id % 600, id) AS key")
    hot_keys = find_hot_keys(df, ["key"], n_tasks=20_000)
    assert df.filter(hot_keys.matches()).distinct().count() == 600


def test_nested_intervals_produce_balanced_slices_for_both_endpoints(
    spark, monkeypatch
):
    n_rows = 30_000
    row_id = F.col("id")
    skew_ratios = []
    key = (row_id < 0).alias("key")
    intervals_df = spark.range(n_rows).select(
        key,
        row_id,
        timestamp_at_micros(row_id).alias("valid_from"),
        timestamp_at_micros(2 * n_rows - row_id).alias("valid_to"),
    )
    original_sliced = Timeline.sliced

    def slice_and_record_skew(timeline, rows, time):
        sliced_df = original_sliced(timeline, rows, time)
        skew_ratios.append(
            sliced_df.groupBy(SLICE)
            .count()
            .agg(F.max("count") / F.avg("count"))
            .first()[0]
        )
        return sliced_df

    monkeypatch.setattr(Timeline, "sliced", slice_and_record_skew)
    count_overlaps(intervals_df, "key")
    as_of_join(
        intervals_df.select("key", F.col("valid_from").alias("as_of")),
        intervals_df,
        "key",
        "as_of",
        prefer=["id"],
    )
    assert len(skew_ratios) == 3 and max(skew_ratios) < 3
