"""Strict parsing of feed strings into typed values.

Spark's casts accept some invalid feed values ('1d' as a double, '2024' as a timestamp) and reject some valid ones
('123.0' as an integer). Each type therefore has a validation regex (`form`) and its own conversion. The two are
separate so that the expensive regex matches run once per record, regardless of how the query plan uses the values.

The rules are SQL templates with `{0}` as the column placeholder. Feeds have many columns, and Spark parses one
string per column much faster than Python can build the same expression tree through the Column API.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

# Missing-value markers written by spreadsheets and DataFrame libraries, in addition to the empty string.
MISSING_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_IS_MISSING_SQL = (
    "coalesce({0}, '') IN ('', "
    + ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    + ")"
)

# Capture groups: sign, integer digits, fractional digits, exponent.
_NUMBER_PATTERN = r"\A(?> *([+-]?)(?=\.?\d)(\d*)\.?(\d*)(?:[eE]([+-]?\d+))? *)\z"
_TIMESTAMP_PATTERN = (
    r"\A *(?!0000)\d\d\d\d-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)? *\z"
)

# Extract a number's integer part as a string by truncating or zero-padding its significant digits according to the
# exponent. The width is capped at 20 digits, which is enough to overflow a long. The lambda binds the parts (sign,
# all digits, fraction, exponent) to a variable. It also makes Spark codegen split a record's conversions into several
# small methods instead of one that is too large to JIT-compile.
_NUMBER_PARTS_SQL = (
    f"split(regexp_replace({{0}}, r'{_NUMBER_PATTERN}', '$1;$2$3;$3;$4'), ';')"
)
_DIGITS_SQL = "trim(LEADING '0' FROM get(part, 1))"
_DECIMAL_POSITION_SQL = f"length({_DIGITS_SQL}) - length(get(part, 2)) + coalesce(try_cast(get(part, 3) AS double), 0)"
_INTEGER_WIDTH_SQL = f"int(greatest(0, least({_DECIMAL_POSITION_SQL}, 20)))"
_INTEGER_PART_SQL = f"transform(array({_NUMBER_PARTS_SQL}), part -> part[0] || '0' || rpad({_DIGITS_SQL}, {_INTEGER_WIDTH_SQL}, '0'))[0]"


class _TypeRule(NamedTuple):
    form: str | None
    conversion: str


_TYPE_RULES = {
    StringType(): _TypeRule(None, f"if({_IS_MISSING_SQL}, NULL, {{0}})"),
    # Truncate toward zero on the digit string so that ids above 2**53 do not lose precision.
    LongType(): _TypeRule(
        _NUMBER_PATTERN,
        f"coalesce(try_cast({{0}} AS bigint), try_cast({_INTEGER_PART_SQL} AS bigint))",
    ),
    DoubleType(): _TypeRule(
        _NUMBER_PATTERN,
        "if(abs(try_cast({0} AS double)) < double('Infinity'), try_cast({0} AS double), NULL)",
    ),
    TimestampNTZType(): _TypeRule(_TIMESTAMP_PATTERN, "try_cast({0} AS timestamp_ntz)"),
}


def is_missing(column: str) -> Column:
    """Check if a string is null, empty or an exact match for a missing-value marker. Never returns null."""
    return _apply_sql_template(_IS_MISSING_SQL, column)


def is_castable(column: str, data_type: DataType) -> Column:
    """Check if a string is missing or a valid value of `data_type`. Never returns null."""
    pattern, conversion = _get_type_rule(data_type)
    if pattern is None:
        return F.lit(True)
    return is_missing(column) | (
        F.rlike(column, F.lit(pattern))
        & _apply_sql_template(f"{conversion} IS NOT NULL", column)
    )


def cast_to_type(column: str, data_type: DataType) -> Column:
    """Cast a string to `data_type`, mapping missing values to null. The result is undefined unless `is_castable`."""
    return _apply_sql_template(_get_type_rule(data_type).conversion, column)


def _get_type_rule(data_type: DataType) -> _TypeRule:
    if data_type not in _TYPE_RULES:
        raise ValueError(
            f"feed columns cannot have the type {data_type.simpleString()}"
        )
    return _TYPE_RULES[data_type]


def _apply_sql_template(template: str, column: str) -> Column:
    return F.expr(template.format(f"`{column}`"))
