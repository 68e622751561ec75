"""Run the declared data tests and the quality gate, and report their results."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from shelfline.errors import QualityError
from shelfline.operators import gate
from shelfline.operators.checks import (
    FAIL,
    SUITE_SCHEMA,
    SingleCurrent,
    SuiteResult,
    run_suite,
)
from shelfline.products.model import GATE, DATA_TESTS
from shelfline.products.staging import stage
from shelfline.sources.parquet import create_report_df

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CheckReport:
    """Collected check results, with one row per check. The first column identifies the check."""

    subject: str
    spark: SparkSession
    schema: str | StructType
    lines: Sequence[Row]
    fails: Callable[[Row], bool]
    warns: Callable[[Row], bool] = lambda _: False

    def __post_init__(self) -> None:
        if self.failures:
            _log.error("%s failed: %s", self.subject, ", ".join(self.failures))
        if self.warnings:
            _log.warning("%s warns: %s", self.subject, ", ".join(self.warnings))

    @property
    def report(self) -> DataFrame:
        """The check results as a DataFrame."""
        return create_report_df(self.spark, self.lines, self.schema)

    @property
    def failures(self) -> tuple[str, ...]:
        """The names of the failed checks, which block the run."""
        return tuple(sorted(str(row[0]) for row in self.lines if self.fails(row)))

    @property
    def warnings(self) -> tuple[str, ...]:
        """The names of the checks with non-blocking warnings."""
        return tuple(sorted(str(row[0]) for row in self.lines if self.warns(row)))

    @property
    def passed(self) -> bool:
        """Whether the run can proceed. Warnings do not block it."""
        return not self.failures

    def raise_on_failure(self) -> None:
        """Raise `QualityError` if any check failed."""
        if self.failures:
            raise QualityError(f"{self.subject} failed: {', '.join(self.failures)}")


def run_tests(raw: DataFrame, dimension: DataFrame) -> CheckReport:
    """Run every declared data test on the raw table, its staged rows and the dimension."""
    return _build_test_report(
        raw.sparkSession, run_suite(_build_layers(raw, dimension), DATA_TESTS)
    )


def run_gate(dimension: DataFrame) -> CheckReport:
    """Run all quality gate checks on the dimension."""
    return _build_gate_report(
        dimension.sparkSession, gate.build_gate_report(dimension, GATE).collect()
    )


def run_tests_and_gate(
    raw: DataFrame, dimension: DataFrame
) -> tuple[CheckReport, CheckReport]:
    """Run the tests and the gate with no extra scans: the gate adds aggregates to one test scan and reuses another."""
    result = run_suite(
        _build_layers(raw, dimension),
        DATA_TESTS,
        extras={"dim": gate.aggregate_row_checks(GATE)},
    )
    n_duplicate_current = result.failures[f"dim.{SingleCurrent(GATE.key).name}"]
    gate_results = [
        *result.extras["dim"],
        gate.build_duplicate_current_result(n_duplicate_current),
    ]
    return _build_test_report(raw.sparkSession, result), _build_gate_report(
        raw.sparkSession, gate_results
    )


def _build_layers(raw: DataFrame, dimension: DataFrame) -> dict[str, DataFrame]:
    return {"raw": raw, "staged": stage(raw), "dim": dimension}


def _build_test_report(spark: SparkSession, result: SuiteResult) -> CheckReport:
    return CheckReport(
        "data tests",
        spark,
        SUITE_SCHEMA,
        result.lines(),
        fails=lambda test: test.status == FAIL,
    )


def _build_gate_report(spark: SparkSession, lines: Sequence[Row]) -> CheckReport:
    return CheckReport(
        "quality gate",
        spark,
        gate.REPORT_SCHEMA,
        lines,
        fails=lambda check: check.status == gate.ERROR,
        warns=lambda check: check.status == gate.WARN,
    )
