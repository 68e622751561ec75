"""Declared data tests. Each rule yields the rows that violate it, so a failure can be traced and fixed."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import ChainMap
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfline.functions.logic import any_of, matching_labels
from shelfline.operators.intervals import count_overlaps, find_overlapping_pairs
from shelfline.operators.scd2 import current_versions
from shelfline.sources.concurrency import run_concurrently

PASS, FAIL = "PASS", "FAIL"
SUITE_SCHEMA = "test_name string, failures bigint, status string"


class Rule(ABC):
    """Something that must hold for a table."""

    @property
    @abstractmethod
    def name(self) -> str:
        """The rule's part of a test name."""

    @abstractmethod
    def violations(self, rows: DataFrame) -> DataFrame:
        """What breaks the rule; no rows means that it holds."""

    def count(self, rows: DataFrame) -> int:
        """The number of violations."""
        return self.violations(rows).count()


class RowRule(Rule):
    """A rule that each row keeps or breaks on its own. All such rules of a table share one scan."""

    @abstractmethod
    def is_broken(self) -> Column:
        """Whether a row breaks the rule."""

    def violations(self, rows: DataFrame) -> DataFrame:
        return rows.filter(self.is_broken())


@dataclass(frozen=True)
class NotNull(RowRule):
    """The column has a value in every row."""

    column: str

    @property
    def name(self) -> str:
        return f"not_null.{self.column}"

    def is_broken(self) -> Column:
        return F.isnull(self.column)


@dataclass(frozen=True)
class AcceptedRange(RowRule):
    """The column's values lie within the bounds that are given. Null passes."""

    column: str
    low: float | Decimal | None = None
    high: float | Decimal | None = None
    low_inclusive: bool = True
    high_inclusive: bool = True

    @property
    def name(self) -> str:
        return f"accepted_range.{self.column}"

    def is_broken(self) -> Column:
        value = F.col(self.column)
        low = F.lit(self.low)
        high = F.lit(self.high)
        too_low = value < low if self.low_inclusive else value <= low
        too_high = value > high if self.high_inclusive else value >= high
        return any_of([too_low, too_high])


@dataclass(frozen=True)
class Unique(Rule):
    """No non-null value occurs twice. Violations are the repeated values with their `n_rows`."""

    column: str

    @property
    def name(self) -> str:
        return f"unique.{self.column}"

    def violations(self, rows: DataFrame) -> DataFrame:
        return _count_by_value(
            rows.filter(F.isnotnull(self.column)), self.column
        ).filter("n_rows > 1")


@dataclass(frozen=True)
class AcceptedValues(Rule):
    """Every non-null value is one of a list. Violations are the other values with their `n_rows`."""

    column: str
    values: tuple

    @property
    def name(self) -> str:
        return f"accepted_values.{self.column}"

    def is_broken(self) -> Column:
        """Whether a row has another value."""
        return ~F.col(self.column).isin(*self.values)

    def violations(self, rows: DataFrame) -> DataFrame:
        return _count_by_value(rows.filter(self.is_broken()), self.column)


@dataclass(frozen=True)
class SingleCurrent(Rule):
    """No key, null included, has several current rows. Violations are the keys with their `current_count`."""

    key: str

    @property
    def name(self) -> str:
        return "multiple_current"

    def violations(self, rows: DataFrame) -> DataFrame:
        counts = _count_by_value(current_versions(rows), self.key).filter("n_rows > 1")
        return counts.withColumnRenamed("n_rows", "current_count")


@dataclass(frozen=True)
class NoOverlaps(Rule):
    """No version of a key starts inside another. Violations are the overlapping pairs."""

    key: str

    @property
    def name(self) -> str:
        return "interval_overlaps"

    def violations(self, rows: DataFrame) -> DataFrame:
        return find_overlapping_pairs(rows, self.key)

    def count(self, rows: DataFrame) -> int:
        return count_overlaps(rows, self.key).first().n_pairs


class SuiteResult(NamedTuple):
    """The number of violations by test name, and the values of any extra aggregates by table."""

    failures: dict[str, int]
    extras: dict[str, Any]

    def lines(self) -> list[Row]:
        """A report in the shape of `SUITE_SCHEMA`."""
        return [
            Row(test_name=name, failures=n, status=FAIL if n else PASS)
            for name, n in self.failures.items()
        ]


def run_suite(
    tables: Mapping[str, DataFrame],
    suite: Mapping[str, Sequence[Rule]],
    extras: Mapping[str, Column] | None = None,
) -> SuiteResult:
    """Count the violations of each table's rules. A test is named `<table>.<rule>`.

    One scan of a table settles its row rules, the value lists that hold, and an aggregate from `extras`. Only the
    rules that group rows, and value lists that are broken, need a job of their own.
    """
    extras = extras or {}

    def scan(layer: str, rules: list[Rule]) -> SuiteResult:
        counts = F.array(*[F.count_if(rule.is_broken()) for rule in rules])
        n_rows, extra = (
            tables[layer].agg(counts, extras.get(layer, F.count("*"))).first()
        )
        failures = {
            f"{layer}.{rule.name}": (
                n if n == 0 or isinstance(rule, RowRule) else rule.count(tables[layer])
            )
            for rule, n in zip(rules, n_rows, strict=True)
        }
        return SuiteResult(failures, {layer: extra} if layer in extras else {})

    def group(layer: str, rule: Rule) -> SuiteResult:
        return SuiteResult({f"{layer}.{rule.name}": rule.count(tables[layer])}, {})

    by_row = {
        layer: [
            rule for rule in suite[layer] if isinstance(rule, RowRule | AcceptedValues)
        ]
        for layer in suite
    }
    groupings = [
        partial(group, layer, rule)
        for layer in suite
        for rule in suite[layer]
        if rule not in by_row[layer]
    ]
    scans = [partial(scan, layer, rules) for layer, rules in by_row.items()]
    results = run_concurrently(
        next(iter(tables.values())).sparkSession, *groupings, *scans
    )
    return SuiteResult(
        *(
            dict(sorted(ChainMap(*parts).items()))
            for parts in zip(*results, strict=True)
        )
    )


def find_row_violations(
    rows: DataFrame, rules: Mapping[str, RowRule], label: str
) -> DataFrame:
    """Each row once for every rule that it breaks, with that rule's label in a first column. One scan."""
    broken = {name: rule.is_broken() for name, rule in rules.items()}
    return rows.filter(any_of(broken.values())).select(
        F.explode(matching_labels(broken)).alias(label), "*"
    )


def _count_by_value(rows: DataFrame, column: str) -> DataFrame:
    return rows.groupBy(column).agg(F.count("*").alias("n_rows"))
