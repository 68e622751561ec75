"""Quality gate: eight checks on a dimension table that determine whether a run can be published."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfline.functions.instants import instant
from shelfline.functions.logic import any_of, first_matching_label, is_true
from shelfline.operators.checks import PASS, SingleCurrent

WARN, ERROR = "WARN", "ERROR"
REPORT_SCHEMA = (
    "check_name string, status string, observed bigint, latest_valid_from timestamp_ntz"
)

CHECK_NAMES = (
    "row_count",
    "current_count",
    "historical_count",
    "invalid_price",
    "required_fields",
    "duplicate_current",
    "unclosed_history",
    "freshness",
)


@dataclass(frozen=True)
class QualityGateSpec:
    """Quality gate configuration for a dimension table.

    Attributes:
        key: The natural key column. Each key can have at most one current row.
        required: The columns that must not be null.
        price: The price column, which must be positive.
        warn_below: Row counts below this threshold produce a non-blocking warning.
    """

    key: str
    required: tuple[str, ...]
    price: str = "price"
    warn_below: int = 100


def build_gate_report(
    dimension: DataFrame, spec: QualityGateSpec, names: Collection[str] = CHECK_NAMES
) -> DataFrame:
    """Return one row per check: `check_name`, `status`, the `observed` count and, for freshness, `latest_valid_from`.

    Seven checks share one scan; only `duplicate_current` needs a shuffle.
    """
    if unknown := set(names) - set(CHECK_NAMES):
        raise ValueError(f"the gate has no check {', '.join(sorted(unknown))}")
    check_groups = [
        (dimension, _build_row_checks(spec)),
        (
            SingleCurrent(spec.key).violations(dimension),
            {"duplicate_current": _expect_zero(F.count("*"))},
        ),
    ]
    selected_groups = [
        (df, {name: checks[name] for name in checks if name in names})
        for df, checks in check_groups
    ]
    reports = [
        df.agg(_build_results_array(checks).alias("lines"))
        for df, checks in selected_groups
        if checks
    ]
    return reduce(DataFrame.union, reports).select(F.inline("lines"))


def aggregate_row_checks(spec: QualityGateSpec) -> Column:
    """Return the results of the seven shuffle-free checks as one aggregate that can share an existing scan."""
    return _build_results_array(_build_row_checks(spec))


def build_duplicate_current_result(n_keys: int) -> Row:
    """Build the `duplicate_current` report row from a precomputed count of keys with multiple current rows."""
    status = ERROR if n_keys else PASS
    return Row(
        check_name="duplicate_current",
        status=status,
        observed=n_keys,
        latest_valid_from=None,
    )


def _build_results_array(checks: dict[str, list[Column]]) -> Column:
    return F.array(
        *[
            F.struct(F.lit(name).alias("check_name"), *result)
            for name, result in checks.items()
        ]
    )


def _build_row_checks(spec: QualityGateSpec) -> dict[str, list[Column]]:
    is_current = F.col("is_current")
    n_rows = F.count("*")
    n_current = F.count_if(is_current)
    return {
        "row_count": _build_check_result(
            n_rows, {ERROR: n_rows == 0, WARN: n_rows < spec.warn_below}
        ),
        "current_count": _build_check_result(n_current, {ERROR: n_current == 0}),
        "historical_count": _build_check_result(F.count_if(~is_current)),
        "invalid_price": _expect_zero(F.count_if(~is_true(F.col(spec.price) > 0))),
        "required_fields": _expect_zero(
            F.count_if(any_of(F.isnull(name) for name in spec.required))
        ),
        "unclosed_history": _expect_zero(
            F.count_if(~is_current & F.isnull("valid_to"))
        ),
        "freshness": _build_check_result(
            F.lit(None).cast("bigint"), latest=F.max("valid_from")
        ),
    }


def _expect_zero(observed: Column) -> list[Column]:
    return _build_check_result(observed, {ERROR: observed > 0})


def _build_check_result(
    observed: Column,
    conditions: dict[str, Column] | None = None,
    latest: Column | None = None,
) -> list[Column]:
    return [
        (
            first_matching_label(conditions, otherwise=PASS)
            if conditions
            else F.lit(PASS)
        ).alias("status"),
        observed.alias("observed"),
        (instant(None) if latest is None else latest).alias("latest_valid_from"),
    ]
