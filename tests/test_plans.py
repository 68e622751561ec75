"""Test that the built-in queries have scalable physical plans, are documented and run from the CLI."""

import re
from pathlib import Path

import pytest

from shelfline import cli
from shelfline.operators import scd2
from shelfline.operators.scd2_backlog import plan_backlog
from shelfline.operators.snapshot import plan_loads
from shelfline.products.loads import get_load_times
from shelfline.products.model import DIMENSION, SNAPSHOT
from shelfline.products.staging import get_latest_per_load, latest_rows, stage
from shelfline.sources.parquet import read_table
from tests.support.compare import assert_matches_sql
from tests.support.queries import QUERIES, REFERENCE_SQL


@pytest.fixture
def plan_of(capsys, fixed_shuffles):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("stage_products", 0),
        ("typed_projection", 0),
        ("history_as_of", 0),
        ("check_not_null", 0),
        ("stage_latest", 1),
        ("profile_nulls", 1),
        ("time_weighted_price", 1),
        ("history_gaps", 2),
        ("attribute_change_log", 2),
        ("scd2_event_time", 2),
        ("top_price_moves", 2),
        ("history_diff", 2),
        ("change_classify", 2),
    ],
)
def test_query_has_expected_shuffle_count_and_no_expensive_operators(
    spark, sample_dir, plan_of, name, n_shuffles
):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert count_shuffles(plan) == n_shuffles
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    ("planner", "n_shuffles"), [("one load", 4), ("backlog", 5), ("snapshot", 2)]
)
def test_merge_planning_does_not_scan_historical_descriptions(
    spark, sample_dir, plan_of, planner, n_shuffles
):
    raw_df = read_table(spark, sample_dir, "raw_loads")
    dimension_df = read_table(spark, sample_dir, "dim_products")
    staged_df = stage(raw_df)
    load_times = get_load_times(raw_df)
    planners = {
        "one load": lambda: scd2.plan_load(
            dimension_df, latest_rows(staged_df), DIMENSION
        ),
        "backlog": lambda: plan_backlog(
            dimension_df, get_latest_per_load(staged_df, load_times), DIMENSION
        ),
        "snapshot": lambda: plan_loads(
            read_table(spark, sample_dir, "product_snapshot"),
            staged_df,
            load_times,
            SNAPSHOT,
        ),
    }
    plan = plan_of(planners[planner]())
    assert count_shuffles(plan) == n_shuffles
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)
    for scan in re.findall(
        r"PushedFilters: .*\nReadSchema: .*valid_from.*|ReadSchema: .*valid_from.*",
        plan,
    ):
        assert "description" not in scan or "EqualTo(is_current,true)" in scan


def test_staging_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    plan = plan_of(
        scd2.build_initial_versions(
            stage(read_table(spark, sample_dir, "raw_products")), DIMENSION
        )
    )
    assert "GreaterThan(price,0.0)" in re.search("PushedFilters: .*", plan)[0]
    assert not re.search("images|sku|scraped_at", re.search("ReadSchema: .*", plan)[0])


def test_top_price_moves_applies_window_group_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    assert re.search(
        r"row_number\(\), 10, Partial",
        plan_of(QUERIES["top_price_moves"](spark, sample_dir)),
    )


def test_cli_writes_query_result(spark, sample_dir, tmp_path):
    assert (
        cli.main(
            [
                "query",
                "multiple_current",
                f"--data={sample_dir}",
                f"--out={tmp_path}/result",
            ]
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"),
        REFERENCE_SQL["multiple_current"],
        sample_dir,
    )


def test_documented_queries_match_registry():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert re.findall(r"^\| `(\w+)` \|", text, re.MULTILINE) == list(QUERIES)
