"""Test column expressions on edge cases where they differ from Spark's default behaviour."""

import itertools
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from shelfline.functions import instants, keys, logic, money, parsing, text
from shelfline.products.model import FEED_SCHEMA
from shelfline.sources.parquet import create_report_df
from tests.support.by_hand import parse_value

IN_DAYLIGHT_SAVING_GAP = datetime(2024, 3, 10, 2, 30)

SIGNS = ["", "-", " +"]
WHOLES = ["", "0", "007", "123"]
FRACTIONS = ["", ".", ".0", ".99"]
NUMBERS = [
    *map(
        "".join,
        itertools.product(SIGNS, WHOLES, FRACTIONS, ["", "e2", "E-1", "e", " "]),
    ),
    *[
        "9007199254740993.0",
        "9223372036854775807.9",
        "9223372036854775808",
        "-9223372036854775808.5",
    ],
    *[
        "9.223372036854775807e18",
        "1e19",
        "0e999999999999",
        "1e999999999999",
        "1e-999999999999",
    ],
    *["0." + "9" * 60, "0" * 50 + "5", "0." + "0" * 50 + "5e51"],
    *[
        "1d",
        "1f",
        "0x1p3",
        "Infinity",
        "inf",
        "1_000",
        "\N{ARABIC-INDIC DIGIT ONE}",
        "1\n",
        "\t1",
        "1 1",
    ],
]
TIMESTAMPS = [
    *[
        "2024-03-10",
        " 2024-03-10 02:30:00 ",
        "2024-03-10T02:30:00.5",
        "2024-02-29 23:59:59.999999",
    ],
    *[
        "0001-01-01",
        "1582-10-10",
        "9999-12-31 23:59:59",
        "0000-01-01",
        "2023-02-29",
        "2024-13-01",
        "2024-1-1",
    ],
    *[
        "2024-03-10 24:00:00",
        "2024-03-10 23:59:60",
        "2024-03-10 02:30:00.",
        "2024-03-10 02:30:00.1234567",
    ],
    *[
        "2024",
        "2024-03-10 02:30",
        "2024-03-10 02:30:00Z",
        "2024-03-10T",
        "2024-03-10\n",
        "now",
        "epoch",
    ],
]


def evaluate(spark, schema, rows, build_expr):
    """Call `build_expr` with the input columns and return the expression's value for each row."""
    df = create_report_df(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )
    return [row[0] for row in df.select(build_expr(*map(F.col, df.columns))).collect()]


@pytest.mark.parametrize(
    ("column", "texts"),
    [
        ("product_id", NUMBERS),
        ("price", NUMBERS),
        ("updated_at", TIMESTAMPS),
        ("title", [" x ", "na", "NA,"]),
    ],
)
def test_parsers_match_reference_implementation(spark, column, texts):
    texts = [*texts, None, "", " ", " NA", *parsing.MISSING_MARKERS]

    def reference_parse(value):
        try:
            return (parse_value(column, value),)
        except ValueError:
            return None

    data_type = FEED_SCHEMA[column].dataType
    parsed_struct = F.when(
        parsing.is_castable("v", data_type),
        F.struct(parsing.cast_to_type("v", data_type)),
    )
    parsed = evaluate(spark, "v string", texts, lambda _: parsed_struct)
    assert dict(zip(texts, parsed, strict=True)) == {
        value: reference_parse(value) for value in texts
    }


def test_cast_rejects_unsupported_feed_type(spark):
    with pytest.raises(ValueError, match="boolean"):
        parsing.cast_to_type("v", BooleanType())


def test_prices_round_half_up_using_decimal_representation(spark):
    amounts = [
        1.005,
        0.004,
        2.675,
        99999999.994,
        money.PRICE_OVERFLOW_THRESHOLD,
        float("nan"),
    ]
    expected = [
        Decimal("1.01"),
        Decimal("0.00"),
        Decimal("2.68"),
        Decimal("99999999.99"),
        None,
        None,
    ]
    assert evaluate(spark, "v double", amounts, money.to_price) == expected


def test_percent_change_rounds_half_away_from_zero(spark):
    pairs = [
        (Decimal(20), Decimal("20.01")),
        (Decimal(20), Decimal("19.99")),
        (Decimal(0), Decimal(1)),
    ]
    changes = evaluate(
        spark, "old decimal(10,2), new decimal(10,2)", pairs, money.percent_change
    )
    assert changes == [Decimal("0.1"), Decimal("-0.1"), None]


def test_relative_change_exceeds_double_precision(spark):
    pairs = [
        (Decimal("99999999.99"), Decimal("0.01")),
        (Decimal("99999999.98"), Decimal("0.01")),
    ]
    larger_drop, smaller_drop = evaluate(
        spark, "old decimal(10,2), new decimal(10,2)", pairs, money.relative_change
    )
    assert larger_drop < smaller_drop


def test_surrogate_key_is_md5_of_id_and_timestamp(spark):
    rows = [(1, datetime(2024, 1, 1))]
    assert evaluate(spark, "id bigint, at timestamp_ntz", rows, keys.surrogate_key) == [
        "29ab6b2f56a369156e0e4b6decfa6476"
    ]


def test_random_ints_are_uniform_and_independent_across_purposes(spark):
    random_cols = [
        keys.random_int_below(2, F.col("id"), 42, purpose)
        for purpose in ("one", "other")
    ]
    assert [
        900 < row["count"] < 1100
        for row in spark.range(4000).groupBy(*random_cols).count().collect()
    ] == [True] * 4


def test_time_functions_ignore_daylight_saving(spark):
    def apply_time_functions(timestamp):
        seconds_since_midnight = instants.seconds_between(
            instants.start_of_day(timestamp), timestamp
        )
        return F.struct(
            instants.start_of_hour(timestamp),
            seconds_since_midnight,
            timestamp == instants.instant(IN_DAYLIGHT_SAVING_GAP),
        )

    assert evaluate(
        spark, "at timestamp_ntz", [IN_DAYLIGHT_SAVING_GAP], apply_time_functions
    ) == [(datetime(2024, 3, 10, 2), 9000, True)]


@pytest.mark.parametrize(
    ("null_safe", "expected"),
    [(False, [False, True, False, False]), (True, [False, True, True, False])],
)
def test_null_differs_from_value_only_when_null_safe(spark, null_safe, expected):
    def compare(left, right):
        return logic.fields_differ(
            F.struct(left.alias("v")),
            F.struct(right.alias("v")),
            ["v"],
            null_safe=null_safe,
        )

    assert (
        evaluate(
            spark,
            "a string, b string",
            [("x", "x"), ("x", "X"), ("x", None), (None, None)],
            compare,
        )
        == expected
    )


def test_word_ngrams_are_consecutive_lowercase_words(spark):
    results = evaluate(
        spark,
        "v string",
        ['12" Crème-Saw', None],
        lambda v: text.word_ngrams(text.words(v), 2),
    )
    assert [sorted(ngrams) for ngrams in results] == [
        ["12", "12 crème", "crème", "crème saw", "saw"],
        [],
    ]
