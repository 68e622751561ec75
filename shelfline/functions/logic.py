"""Multi-column conditions with explicit null handling."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(condition: Column | str) -> Column:
    """Coalesce a null condition to false so that it can be negated safely."""
    return F.coalesce(condition, F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Check if any condition is true. Never returns null."""
    return is_true(reduce(operator.or_, conditions))


def first_matching_label(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, treating null conditions as false."""
    (label, condition), *rest = cases.items()
    case_expr = F.when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def matching_labels(cases: Mapping[str, Column]) -> Column:
    """Return an array of the labels of all true conditions, in order."""
    return F.array_compact(
        F.array(*[F.when(condition, label) for label, condition in cases.items()])
    )


def differs(left: Column, right: Column) -> Column:
    """Check for null-safe inequality: null equals null and differs from every other value."""
    return ~left.eqNullSafe(right)


def fields_differ(
    left: Column, right: Column, fields: Sequence[str], *, null_safe: bool
) -> Column:
    """Check if two structs differ in any of `fields`. Comparisons with null are ignored unless `null_safe` is set."""
    compare = differs if null_safe else operator.ne
    return any_of(compare(left[name], right[name]) for name in fields)
