"""Test queries on small inputs against manually calculated results, independent of any reference implementation."""

from datetime import datetime
from decimal import Decimal

import pytest

from tests.support.compare import assert_same_rows
from tests.support.queries import QUERIES
from tests.support.tables import T0, T1, T2, T3, T4, raw_row, version, write_tables


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](spark, write_tables(tmp_path, **tables))


def make_version_between(start, end, product_id=1, **overrides):
    return version(
        product_id, valid_from=start, valid_to=end, is_current=end is None, **overrides
    )


def request(request_id, product_id, factor, requested_at=T2, retitle=None):
    return {**locals(), "factor": Decimal(factor)}


def test_trimmed_values_covers_all_six_columns_and_excludes_other_cleaning(run):
    columns = ("title", "brand", "description", "url", "currency", "availability")
    rows = [
        raw_row(**dict.fromkeys(columns, " x ")),
        raw_row(brand="", currency="usd", title="\tx"),
    ]
    assert_same_rows(
        run("trimmed_values", raw_products=rows),
        [(name, " x ", "x", 1) for name in columns],
    )


def test_bulk_reprice_applies_latest_valid_request_unless_price_overflows(run):
    rows = [
        raw_row(1, price=10.05),
        raw_row(1, price=20),
        raw_row(2, price=99_000_000),
        raw_row(3),
    ]
    conflicting_requests = [
        request(1, 1, "1.3"),
        request(2, 1, "1.1", retitle=True),
        request(3, 1, "1.31", T3),
    ]
    repriced_df = run(
        "bulk_reprice",
        raw_products=rows,
        reprice_requests=[*conflicting_requests, request(4, 2, "1.1")],
    )
    assert_same_rows(
        repriced_df.select("title", "price", "updated_at", "repriced"),
        [
            ("Updated - Oak Shelf", Decimal("11.06"), T2, True),
            ("Updated - Oak Shelf", 22, T2, True),
            ("Oak Shelf", 99_000_000, T1, False),
            ("Oak Shelf", 10, T1, False),
        ],
    )


def test_price_increase_opens_version_unless_requested_at_creation_time(run):
    requests = [request(1, 1, "1.2"), request(2, 2, "1.2", T0)]
    versions_df = run(
        "reprice_to_history",
        raw_products=map(raw_row, (1, 2, 3)),
        reprice_requests=requests,
    )
    expected = [
        (1, 10, T0, T2),
        (1, 12, T2, None),
        (2, 10, T0, None),
        (3, 10, T0, None),
    ]
    assert_same_rows(
        versions_df.select("product_id", "price", "valid_from", "valid_to"), expected
    )


def test_bitemporal_versions_record_opening_and_closing_loads(run):
    loads = [
        raw_row(loaded_at=T2),
        raw_row(loaded_at=T3),
        raw_row(price=11, loaded_at=T4),
    ]
    versions_df = run("scd2_bitemporal", raw_loads=loads).select(
        "valid_from", "valid_to", "opened_by", "closed_by"
    )
    assert_same_rows(versions_df, [(T0, T1, T2, T4), (T1, None, T4, None)])


def test_scd2_conflicts_reports_each_conflict_type(run):
    updates = [
        raw_row(product_id, price=11, updated_at=ts)
        for product_id, ts in [(2, T1), (3, T0), (4, None), (5, T2)]
    ]
    conflicts_df = run(
        "scd2_conflicts",
        raw_products=[raw_row(1)] * 2 + updates,
        dim_products=map(version, range(1, 6)),
    )
    expected = [
        (1, "repeated_key", T1, 2),
        (2, "key_collision", T1, 1),
        (3, "backdated", T0, 1),
    ]
    assert_same_rows(conflicts_df, [*expected, (4, "no_timestamp", None, 1)])


def test_compaction_merges_identical_contiguous_versions_but_not_across_gaps(run):
    rows = [
        make_version_between(T0, T1),
        make_version_between(T1, T2),
        make_version_between(T1, T2),
        make_version_between(T2, T3, url=None),
        make_version_between(T3, None),
    ]
    compacted_df = run("snapshot_compact", product_snapshot=rows).select(
        "valid_from", "valid_to", "n_versions"
    )
    assert_same_rows(compacted_df, [(T0, T2, 3), (T2, T3, 1), (T3, None, 1)])


def test_history_gaps_returns_uncovered_intervals(run):
    rows = [
        make_version_between(*interval)
        for interval in [
            (T0, T2),
            (T0, T1),
            (T3, T4),
            (T3, T2),
            (T0, T1, 2),
            (T1, None, 2),
        ]
    ]
    assert_same_rows(
        run("history_gaps", dim_products=rows), [(1, T2, T3), (1, T4, None)]
    )


def test_history_diff_reports_only_net_changes(run):
    changed_at = datetime(2024, 2, 15)
    reverted = [
        make_version_between(T0, None, 4),
        make_version_between(changed_at, T2, 4, price=Decimal(1)),
    ]
    changed = [
        make_version_between(T0, changed_at, 3),
        make_version_between(changed_at, None, 3, description=None),
    ]
    diff_df = run(
        "history_diff",
        product_snapshot=[
            make_version_between(T2, None, 1),
            make_version_between(T1, T2, 2),
            *changed,
            *reverted,
        ],
    )
    expected = [
        (1, "ADDED", None, 10),
        (2, "REMOVED", 10, None),
        (3, "CHANGED", 10, 10),
    ]
    assert_same_rows(
        diff_df.select("product_id", "change_type", "old_price", "new_price"), expected
    )


def test_stockouts_are_classified_as_restocked_ongoing_or_other(run):
    out_of_stock = [
        make_version_between(*interval, availability="OutOfStock")
        for interval in [(T0, T1), (T1, T2), (T3, None), (T0, T1, 2)]
    ]
    stockouts_df = run(
        "stockout_spells",
        product_snapshot=[
            *out_of_stock,
            make_version_between(T2, T3),
            make_version_between(T2, None, 2),
        ],
    )
    assert_same_rows(
        stockouts_df,
        [(1, T0, T2, "restocked"), (1, T3, None, "ongoing"), (2, T0, T1, "other")],
    )


def test_churn_counts_each_product_once(run):
    first_load = [raw_row(product_id, loaded_at=T2) for product_id in range(1, 5)]
    updates = {
        2: {"price": 11, "updated_at": T2},
        3: {"updated_at": None},
        4: {"description": None},
        5: {},
    }
    second_load = [
        raw_row(product_id, loaded_at=T3, **overrides)
        for product_id, overrides in updates.items()
    ]
    churn_df = run("load_diff", raw_loads=[*first_load, *second_load, raw_row(None)])
    assert_same_rows(
        churn_df,
        [(T2, None, 4, 0, 0, 0, 0), (T3, T2, 1, 1, 1, 1, 1), (T4, T3, 0, 4, 0, 0, 0)],
    )


def test_late_arrivals_are_detected_against_earlier_loads_only(run):
    timestamps = [
        (T2, T0),
        (T2, T1),
        (T3, T0),
        (T3, T0),
        (T3, T1),
        (T3, T2),
        (T4, None),
    ]
    rows = [
        raw_row(loaded_at=loaded_at, updated_at=updated_at)
        for loaded_at, updated_at in timestamps
    ]
    assert_same_rows(run("late_arrivals", raw_loads=rows), [(1, T3, T0, T1, 2)])


def test_prices_are_weighted_by_days_in_effect(run):
    rows = [
        make_version_between(T0, T1),
        make_version_between(T1, None, price=Decimal(70)),
        make_version_between(T3, None, price=Decimal(1)),
    ]
    assert_same_rows(
        run("time_weighted_price", dim_products=rows),
        [(1, "USD", 2, 10, 70, (31 * 10 + 29 * 70) / 60)],
    )


def test_untracked_drift_reports_changes_that_open_no_version(run):
    rows = [
        raw_row(1, currency="eur", description=None),
        raw_row(2, currency="EUR", price=11),
        raw_row(3, url=None),
    ]
    drift_df = run(
        "untracked_drift",
        raw_products=rows,
        dim_products=[version(1), version(1), version(2)],
    )
    assert_same_rows(
        drift_df, [(1, "currency", "USD", "EUR"), (1, "description", "a", None)]
    )


def test_dimension_and_snapshot_are_reconciled_per_product(run):
    snapshot_rows = [*map(version, (1, 3, 5)), version(4, price=Decimal(9), url=None)]
    mismatches_df = run(
        "dim_snapshot_reconcile",
        dim_products=map(version, (2, 3, 3, 4, 5)),
        product_snapshot=snapshot_rows,
    )
    expected = [
        (1, "only_snapshot", 0, 1, None),
        (2, "only_dim", 1, 0, None),
        (3, "ambiguous", 2, 1, None),
    ]
    assert_same_rows(mismatches_df, [*expected, (4, "differs", 1, 1, "price,url")])


def test_timeline_splits_when_dimension_or_snapshot_changes(run):
    dimension_rows = [
        make_version_between(T0, T3),
        make_version_between(T1, T2, price=Decimal(5)),
    ]
    timeline_df = run(
        "history_timeline",
        dim_products=dimension_rows,
        product_snapshot=[make_version_between(T2, T4), make_version_between(T4, None)],
    )
    assert_same_rows(
        timeline_df.select("valid_from", "valid_to", "coverage", "dim_price"),
        [
            (T0, T1, "only_dim", 10),
            (T1, T2, "only_dim", 5),
            (T2, T3, "both", 10),
            (T3, None, "only_snapshot", None),
        ],
    )
