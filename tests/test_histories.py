"""Test the SCD2 dimension and snapshot tables on hand-written cases, reruns and incremental loads."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from shelfline.jobs import dimension, latest, snapshot
from shelfline.jobs.verdicts import run_gate, run_tests
from shelfline.operators import as_of, scd2
from shelfline.operators import snapshot as snapshots
from shelfline.plans import history_sql
from shelfline.plans.dimension_sql import SCD2_BACKFILL
from shelfline.plans.history import daily_assortment
from shelfline.plans.snapshots_sql import SNAPSHOT_BACKFILL
from shelfline.plans.workbench import read_deduplicated_load, create_working_copy
from shelfline.products import rebuild
from shelfline.products.loads import get_load_times
from shelfline.products.model import (
    DIMENSION,
    DIMENSION_TABLE,
    SNAPSHOT,
    SNAPSHOT_TABLE,
)
from shelfline.products.staging import MAX_LOADS_AT_ONCE, latest_rows, stage
from shelfline.sources.parquet import read_table, create_report_df
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.tables import T0, T1, T2, T3, T4, make_df, raw_row, version

NULL_SAFE_DIMENSION = replace(DIMENSION, null_safe=True)
UNTOUCHED = [(T1, None)]
REPLACED = [(T1, T2), (T2, None)]


def staged(spark, *rows):
    return stage(make_df(spark, "raw_products", rows))


def select_intervals(df):
    return df.select("valid_from", "valid_to")


@pytest.mark.parametrize(
    ("incoming", "in_dimension", "in_snapshot"),
    [
        pytest.param(
            {"price": 11, "updated_at": T2},
            REPLACED,
            REPLACED,
            id="tracked value and time move",
        ),
        pytest.param(
            {"brand": "Bolt", "updated_at": T2},
            REPLACED,
            REPLACED,
            id="brand moves the category",
        ),
        pytest.param(
            {"url": "other", "updated_at": T2},
            UNTOUCHED,
            REPLACED,
            id="untracked value moves",
        ),
        pytest.param(
            {"description": None, "updated_at": T2},
            UNTOUCHED,
            REPLACED,
            id="value turns null",
        ),
        pytest.param(
            {"price": 11}, UNTOUCHED, UNTOUCHED, id="time stays, so keys would collide"
        ),
        pytest.param(
            {"price": 11, "updated_at": T0},
            [(T1, T0), (T0, None)],
            UNTOUCHED,
            id="time runs backwards",
        ),
        pytest.param(
            {"price": 11, "updated_at": None},
            [(T1, None), (None, None)],
            UNTOUCHED,
            id="time is missing",
        ),
        pytest.param(
            {"price": 0}, UNTOUCHED, [(T1, T4)], id="product drops out of the load"
        ),
    ],
)
def test_single_row_merge_produces_expected_validity_intervals(
    spark, incoming, in_dimension, in_snapshot
):
    source_df = staged(spark, raw_row(**incoming))
    target_df = make_df(spark, "dim_products", [version()])
    assert_same_rows(
        select_intervals(
            scd2.apply_plan(
                target_df, scd2.plan_load(target_df, source_df, DIMENSION), DIMENSION
            )
        ),
        in_dimension,
    )
    target_df = make_df(spark, "product_snapshot", [version()])
    plan = snapshots.plan_loads(target_df, source_df, [T4], SNAPSHOT)
    assert_same_rows(
        select_intervals(snapshots.apply_plan(target_df, plan, SNAPSHOT)), in_snapshot
    )


def test_snapshot_can_leave_missing_products_open(spark):
    target_df = make_df(spark, "product_snapshot", [version()])
    assert snapshots.plan_loads(
        target_df, staged(spark), [T4], replace(SNAPSHOT, close_missing=False)
    ).isEmpty()


@pytest.mark.parametrize(
    "spec",
    [DIMENSION, replace(NULL_SAFE_DIMENSION, forward_only=True)],
    ids=["default", "strictest"],
)
def test_backlog_merge_matches_sequential_merges_including_quarantine(
    spark, awkward_dir, spec
):
    raw_df = read_table(spark, awkward_dir, "raw_loads").filter(
        "loaded_at < '2024-03-05'"
    )
    batch_db, sequential_db = (
        create_working_copy(spark, awkward_dir, DIMENSION_TABLE) for _ in range(2)
    )
    dimension.catch_up(batch_db, raw_df, spec)
    for loaded_at in get_load_times(raw_df):
        with sequential_db.transaction() as txn:
            dimension.merge_load(
                txn,
                latest_rows(stage(raw_df.filter(f"loaded_at = '{loaded_at}'"))),
                spec,
            )
    for table in (DIMENSION_TABLE, dimension.WITHHELD_VERSIONS_TABLE):
        assert not sequential_db.read(table).isEmpty()
        assert_same_rows(batch_db.read(table), sequential_db.read(table))


def test_merging_a_load_is_idempotent(spark, awkward_dir):
    database = create_working_copy(spark, awkward_dir, DIMENSION_TABLE, SNAPSHOT_TABLE)
    states = []
    for _ in range(2):
        with database.transaction() as txn:
            dimension.merge_load(
                txn, read_deduplicated_load(spark, awkward_dir), label="today"
            )
            snapshot.merge_raw_table(
                txn, read_table(spark, awkward_dir, "raw_products")
            )
        states.append(database.state())
    for table in states[1].names():
        assert_same_rows(*(state.read(table) for state in states))


def test_repair_loses_no_rows_passes_checks_and_is_idempotent(spark, awkward_dir):
    corrupt_df = read_table(spark, awkward_dir, "dim_products")
    repaired_df, quarantined_df = rebuild.repair(corrupt_df)
    assert repaired_df.count() + quarantined_df.count() == corrupt_df.count()
    assert quarantined_df.drop("reason").exceptAll(corrupt_df).isEmpty()
    assert (
        run_tests(make_df(spark, "raw_products", []), repaired_df).passed
        and run_gate(repaired_df).passed
    )
    assert_same_rows(rebuild.repair(repaired_df)[0], repaired_df)


def test_as_of_join_falls_back_to_older_valid_version(spark):
    versions = [
        version(valid_from=T0, valid_to=T4),
        version(valid_from=T1, valid_to=T2, price=Decimal(5)),
    ]
    lookups = [
        {"product_id": 1, "as_of": timestamp}
        for timestamp in (datetime(2020, 1, 1), T0, T1, T2, T4, None)
    ]
    result_df = as_of.as_of_join(
        make_df(spark, "price_lookups", lookups),
        make_df(spark, "dim_products", versions),
        "product_id",
        "as_of",
        ["price"],
    )
    assert_same_rows(
        result_df.select("as_of", "n_matches", "price"),
        [
            (datetime(2020, 1, 1), 0, None),
            (T0, 1, 10),
            (T1, 2, 5),
            (T2, 1, 10),
            (T4, 0, None),
            (None, 0, None),
        ],
    )


def test_daily_counts_over_period_spanning_multiple_bitmasks(spark, awkward_dir):
    sql = history_sql.DAILY_ASSORTMENT.replace("2024-01-01", "2023-05-30").replace(
        "2024-02-29", "2024-04-01"
    )
    assert_matches_sql(
        daily_assortment(spark, awkward_dir, date(2023, 5, 30), date(2024, 4, 1)),
        sql,
        awkward_dir,
    )


def test_rebuild_handles_more_loads_than_batch_limit(spark):
    load_times = [
        T1 + timedelta(days=offset) for offset in range(MAX_LOADS_AT_ONCE + 1)
    ]
    rows = [
        raw_row(price=1 + (loaded_at > T2), updated_at=loaded_at, loaded_at=loaded_at)
        for loaded_at in load_times
    ]
    rebuilt_df = rebuild.rebuild_from_loads(
        make_df(spark, "raw_loads", rows + rows), load_times
    )
    assert_same_rows(
        select_intervals(rebuilt_df),
        [(T0, datetime(2024, 3, 2)), (datetime(2024, 3, 2), None)],
    )


def test_operators_support_custom_key_and_columns(spark):
    columns = (
        "surrogate_key",
        "customer",
        "city",
        "valid_from",
        "valid_to",
        "is_current",
    )
    spec = scd2.DimensionSpec(
        "customer", ("city",), columns, created_at="joined", updated_at="moved"
    )
    initial_df, updates_df = (
        create_report_df(
            spark,
            [row],
            "customer string, city string, joined timestamp_ntz, moved timestamp_ntz",
        )
        for row in [("c1", "Oslo", T0, T0), ("c1", "Bern", T0, T2)]
    )
    customers_df = scd2.build_initial_versions(initial_df, spec)
    customers_df = scd2.apply_plan(
        customers_df, scd2.plan_load(customers_df, updates_df, spec), spec
    )
    orders_df = create_report_df(
        spark, [("c1", T1), ("c1", T3)], "customer string, ordered_at timestamp_ntz"
    )
    result_df = as_of.as_of_join(
        orders_df, customers_df, "customer", "ordered_at", prefer=["city"]
    )
    assert_same_rows(
        result_df.select("ordered_at", "city"), [(T1, "Oslo"), (T3, "Bern")]
    )
