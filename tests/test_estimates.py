"""Test that sketches stay within their error bounds and models outperform a baseline on held-out products."""

import math
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfline.learning.brands import suggest_brands
from shelfline.learning.categories import discover_categories
from shelfline.learning.forecast import backtest
from shelfline.learning.prices import estimate_prices
from shelfline.operators import sketches
from shelfline.plans import insights
from shelfline.plans.rules_sql import staged
from shelfline.plans.workbench import read_deduplicated_load
from shelfline.products.staging import stage
from shelfline.sources.parquet import read_table
from tests.support.compare import assert_same_rows, connect_duckdb
from tests.support.tables import T1, T2, make_df, raw_row, read_rows


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(params=["large", "awkward"])
def any_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def test_distinct_estimates_are_within_five_percent(spark, any_dir):
    conn = connect_duckdb(any_dir)
    estimates = insights.approx_distinct_profile(spark, any_dir).collect()
    assert (
        len(estimates)
        == 6
        * conn.sql("SELECT count(DISTINCT loaded_at) FROM raw_loads").fetchall()[0][0]
    )
    for loaded_at, column, *counts in estimates:
        for estimate, operator in zip(counts, ("=", "<="), strict=True):
            result = conn.sql(
                f"SELECT count(DISTINCT {column}) FROM raw_loads WHERE loaded_at {operator} '{loaded_at}'"
            )
            ((exact_count,),) = result.fetchall()
            assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_distinct_estimates_ignore_duplicates_and_row_order(spark):
    df = spark.range(0, 50_000, 1, 1).selectExpr("id % 2 AS period", "id")
    shuffled_df = df.union(df).repartition(5)
    assert_same_rows(
        sketches.estimate_distinct_counts(shuffled_df, "period", ["id"]),
        sketches.estimate_distinct_counts(df, "period", ["id"]),
    )


def test_quantiles_are_observed_prices_within_rank_tolerance(spark, any_dir):
    groups = connect_duckdb(any_dir).sql(
        f"SELECT (loaded_at, currency), list(price) FROM {staged('raw_loads')} GROUP BY ALL"
    )
    prices_by_group = dict(groups.fetchall())
    for row in insights.approx_price_quantiles(spark, any_dir).collect():
        prices = prices_by_group.pop((row.loaded_at, row.currency))
        assert row.n_rows == len(prices)
        for name, quantile in insights.PRICE_QUANTILES.items():
            assert row[name] in prices
            assert (
                sum(price < row[name] for price in prices)
                <= (quantile + 0.005) * len(prices) + 1
            )
            assert (
                sum(price <= row[name] for price in prices)
                >= (quantile - 0.005) * len(prices) - 1
            )
    assert not prices_by_group


def test_frequent_keys_include_all_heavy_hitters_and_no_rare_values(spark, any_dir):
    rows = read_rows(any_dir, "raw_loads")
    exact_counts = Counter(
        (name, str(row[name]))
        for row in rows
        for name in ("product_id", "brand")
        if row[name] is not None
    )
    gtins = [row["gtin13"] for row in rows if row["gtin13"] is not None]
    exact_counts.update(
        ("gtin13", str(int(gtin)))
        for gtin in gtins
        if gtin.is_integer() and 0 <= gtin < 1e13
    )

    estimates = {
        (name, value): count
        for name, value, count in insights.approx_frequent_keys(
            spark, any_dir
        ).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * len(rows)
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert (
            exact_counts[key] >= 0.005 * len(rows) >= abs(estimate - exact_counts[key])
        )


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(300_000).selectExpr(
        "if(id % 100 = 0, -1, if(id % 250 = 1, -2, id)) AS value"
    )
    (heavy_hitter,) = sketches.estimate_frequent_values(
        df, {"value": F.col("value")}, share=0.01
    ).collect()
    assert heavy_hitter.key_value == "-1" and abs(heavy_hitter.approx_rows - 3000) < 300


def test_suggests_correct_brand_for_most_held_out_products(spark, large_dir):
    rows = insights.brand_suggest(spark, large_dir).collect()
    train_brands = {row.brand for row in rows if row.data_role == "train"}
    assert all(
        row.suggested_brand in train_brands and 0 <= row.confidence <= 1 for row in rows
    )
    assert (
        statistics.mean(
            row.suggested_brand == row.brand for row in rows if row.data_role == "test"
        )
        > 0.6
    )


def test_held_out_brands_do_not_leak_into_suggestions(spark, awkward_dir, small_tasks):
    products_df = read_deduplicated_load(spark, awkward_dir)
    masked_df = products_df.withColumn(
        "brand", F.expr("if(product_id % 5 = 0, 'Secret', brand)")
    )
    assert_same_rows(
        *(
            suggest_brands(df).drop("brand", "data_role")
            for df in (products_df, masked_df)
        )
    )


def test_price_estimates_outperform_median_baseline_on_held_out_products(
    spark, large_dir
):
    rows = insights.price_estimate(spark, large_dir).collect()
    median_price = statistics.median(
        float(row.price) for row in rows if row.data_role == "train"
    )
    held_out = [
        (float(row.price), row.expected_price)
        for row in rows
        if row.data_role == "test"
    ]
    model_error = statistics.median(
        abs(math.log(price / predicted)) for price, predicted in held_out
    )
    assert model_error < 0.3 * statistics.median(
        abs(math.log(price / median_price)) for price, _ in held_out
    )
    assert all(
        row.suspect == (not 0.1 <= float(row.price) / row.expected_price <= 10)
        for row in rows
    )
    assert any(row.suspect for row in rows)


def test_held_out_prices_do_not_leak_into_estimates(spark, awkward_dir):
    products_df = read_deduplicated_load(spark, awkward_dir)
    masked_df = products_df.withColumn(
        "price", F.expr("if(product_id % 5 = 0 AND price > 0, 777, price)")
    )
    assert_same_rows(
        *(
            estimate_prices(df).select("product_id", "expected_price")
            for df in (products_df, masked_df)
        )
    )


def test_models_predict_null_without_training_data(spark):
    products_df = stage(make_df(spark, "raw_products", [raw_row(5)]))
    assert_same_rows(suggest_brands(products_df), [(5, "Acme", "test", None, None)])
    assert_same_rows(estimate_prices(products_df), [(5, 10, "test", None, False)])


def test_models_handle_unseen_words_and_null_currency(spark):
    sparse_row = raw_row(5, title="", description=None, brand=None, currency=None)
    products_df = stage(make_df(spark, "raw_products", [raw_row(1), sparse_row]))
    assert_same_rows(
        suggest_brands(products_df).select("data_role", "suggested_brand"),
        [("train", "Acme"), ("unknown", "Acme")],
    )
    assert_same_rows(
        estimate_prices(products_df).select("expected_price"), [(10.0,), (10.0,)]
    )


def test_price_change_forecast_auc_exceeds_threshold(spark, large_dir):
    scores = defaultdict(list)
    for row in insights.price_change_forecast(spark, large_dir).collect():
        scores[row.changed].append(row.probability)
    margins = np.subtract.outer(scores[True], scores[False])
    assert (margins > 0).mean() + (margins == 0).mean() / 2 > 0.7


def test_last_load_does_not_leak_into_forecast(spark, awkward_dir):
    raw_df = read_table(spark, awkward_dir, "raw_loads")
    masked_df = raw_df.withColumn(
        "price", F.expr("if(day(loaded_at) = 12, 1.0, price)")
    )
    assert_same_rows(*(backtest(df).drop("changed") for df in (raw_df, masked_df)))


def test_forecast_requires_two_loads(spark):
    rows = [
        raw_row(1, loaded_at=T1),
        raw_row(2, loaded_at=T1),
        raw_row(1, loaded_at=T2, price=11),
    ]
    assert backtest(make_df(spark, "raw_loads", rows[:2])).isEmpty()
    assert_same_rows(
        backtest(make_df(spark, "raw_loads", rows)), [(1, True, 0.5), (2, None, 0.5)]
    )


def test_discovered_categories_match_url_sections(spark, large_dir):
    section = F.replace(
        F.regexp_extract("url", r"/p/([a-z-]+)/", 1), F.lit("-"), F.lit(" ")
    ).alias("section")
    labels_df = (
        read_deduplicated_load(spark, large_dir)
        .select("product_id", section)
        .filter("section != ''")
    )
    joined_df = insights.category_discovery(spark, large_dir).join(
        labels_df, "product_id"
    )
    assert (
        joined_df.agg(F.avg(F.expr("int(discovered_category = section)"))).first()[0]
        > 0.95
    )


def test_category_is_learned_from_one_product_and_applied_to_others(spark):
    rows = [
        raw_row(
            1, title="Oak Step Ladder, Red", description="This step ladder is light."
        ),
        raw_row(2, title="Step Ladder in Steel", description=None),
        raw_row(3, title="Light Brass Hinge (Mark 2)", description="It is light."),
        raw_row(4, title=" ", description="Also light."),
    ]
    result_df = discover_categories(stage(make_df(spark, "raw_products", rows))).select(
        "product_id", "discovered_category"
    )
    assert_same_rows(
        result_df,
        [(1, "step ladder"), (2, "step ladder"), (3, "hinge"), (4, "uncategorised")],
    )
