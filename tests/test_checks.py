"""Tests for staging, data quality checks and the quality gate, using deliberately invalid data."""

from datetime import date
from decimal import Decimal

import pytest

from shelfline.errors import QualityError
from shelfline.jobs.verdicts import run_gate, run_tests
from shelfline.jobs.views import STAGED_VIEW
from shelfline.operators.checks import AcceptedRange, NoOverlaps
from shelfline.operators.gate import build_gate_report
from shelfline.plans.staging import stage_products
from shelfline.products import feed, staging
from shelfline.products.model import GATE
from shelfline.sources.parquet import read_table
from tests.support.compare import assert_same_rows
from tests.support.tables import T0, T1, T2, T3, feed_record, make_df, raw_row, version


def test_brand_is_defaulted_before_it_is_trimmed(spark):
    raw_df = make_df(
        spark,
        "raw_products",
        [raw_row(brand=brand) for brand in (None, "", "  ", " Acme ", "\tAcme")],
    )
    expected = [
        (brand, brand) for brand in ("Unbranded", "Unbranded", "", "Acme", "\tAcme")
    ]
    assert_same_rows(staging.stage(raw_df).select("brand", "category"), expected)


def test_every_raw_row_is_either_staged_or_rejected(spark, awkward_dir):
    raw_df = read_table(spark, awkward_dir, "raw_loads")
    assert (
        staging.stage(raw_df).count() + staging.get_rejected_rows(raw_df).count()
        == raw_df.count()
    )


def test_staging_view_reflects_raw_table_appends_and_overwrites(spark, tmp_path):
    def write_raw(mode, *rows):
        make_df(spark, "raw_products", rows).write.mode(mode).parquet(
            str(tmp_path / "raw_products.parquet")
        )

    write_raw("append", raw_row(1))
    stage_products(spark, str(tmp_path))
    write_raw("append", raw_row(2))
    assert_same_rows(spark.table(STAGED_VIEW).select("product_id"), [(1,), (2,)])
    write_raw("overwrite", raw_row(3), raw_row(4, price=0))
    assert_same_rows(spark.table(STAGED_VIEW).select("product_id"), [(3,)])


@pytest.mark.parametrize(
    ("bounds", "outside"),
    [
        ({"low": 1, "high": 3}, [0, 4]),
        ({"low": 1, "low_inclusive": False}, [0, 1]),
        ({"high": 3, "high_inclusive": False}, [3, 4]),
        ({}, []),
    ],
)
def test_accepted_range_supports_inclusive_and_exclusive_bounds(spark, bounds, outside):
    df = spark.range(6).selectExpr("nullif(id, 5) AS value")
    assert (
        sorted(
            row.value
            for row in AcceptedRange("value", **bounds).violations(df).collect()
        )
        == outside
    )


def test_overlap_check_detects_non_adjacent_overlaps_and_ignores_equal_starts(spark):
    intervals = [(T0, None), (T1, T2), (T1, T2), (T2, T3)]
    dim_df = make_df(
        spark,
        "dim_products",
        [version(valid_from=start, valid_to=end) for start, end in intervals],
    )
    overlaps_df = (
        NoOverlaps("product_id")
        .violations(dim_df)
        .select("range1_start", "range2_start")
    )
    assert_same_rows(overlaps_df, [(T0, T1), (T0, T1), (T0, T2)])


def test_suite_reports_all_failed_checks(spark):
    raw_df = make_df(spark, "raw_products", [raw_row(None)])
    result = run_tests(
        raw_df,
        make_df(
            spark,
            "dim_products",
            [version(1, currency="JPY"), version(2, currency=None)],
        ),
    )
    assert result.failures == (
        "dim.accepted_values.currency",
        "raw.not_null.product_id",
    )
    assert result.report.count() == 20
    with pytest.raises(QualityError, match="raw.not_null.product_id"):
        result.raise_on_failure()


@pytest.mark.parametrize(
    ("n_good", "faulty", "failures", "warnings"),
    [
        (0, [], ("current_count", "row_count"), ()),
        (99, [], (), ("row_count",)),
        (100, [], (), ()),
        (100, [{"price": Decimal(0)}], ("invalid_price",), ()),
        (100, [{"price": None}], ("invalid_price", "required_fields"), ()),
        (100, [{"is_current": False}], ("unclosed_history",), ()),
        (100, [{"is_current": None}], (), ()),
        (100, [{}, {}], ("duplicate_current",), ()),
    ],
)
def test_gate_blocks_on_errors_but_not_on_warnings(
    spark, n_good, faulty, failures, warnings
):
    rows = [version(product_id) for product_id in range(n_good)] + [
        version(-1, **overrides) for overrides in faulty
    ]
    result = run_gate(make_df(spark, "dim_products", rows))
    assert (result.failures, result.warnings, result.passed) == (
        failures,
        warnings,
        not failures,
    )
    assert result.report.count() == 8


def test_gate_rejects_unknown_check_name(spark):
    with pytest.raises(ValueError, match="no check rowcount"):
        build_gate_report(make_df(spark, "dim_products", []), GATE, ["rowcount"])
