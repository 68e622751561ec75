"""Cleaning of raw rows and deduplication of loads to one row per product.

The rules are SQL fragments so that the DataFrame transformation and the published view share one definition.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.logic import first_matching_label, is_true
from shelfline.functions.money import PRICE_OVERFLOW_THRESHOLD, PRICE_TYPE
from shelfline.functions.reshape import unpivot_columns
from shelfline.operators.dedupe import deduplicate_per_load, deduplicate_by_key
from shelfline.products.model import CURRENCIES, DEFAULT_BRAND, KEY, LATEST_ORDER

PRICE_TOO_LARGE = "price_too_large"

# Maximum number of loads whose rows are collected into one array per product.
MAX_LOADS_AT_ONCE = 31

# The feed has no category, so the brand is used instead. A brand of only spaces is trimmed to '', not defaulted.
_BRAND_EXPRESSION = f"if(brand != '', trim(brand), '{DEFAULT_BRAND}')"

# SQL expression for each staged column, in output order. `trim` strips spaces only.
_STAGING_EXPRESSIONS = {
    "product_id": "product_id",
    "uniq_id": "uniq_id",
    "sku": "sku",
    "gtin13": "gtin13",
    "title": "trim(title)",
    "brand": _BRAND_EXPRESSION,
    "category": _BRAND_EXPRESSION,
    "description": "trim(description)",
    "url": "trim(url)",
    "price": f"try_cast(price AS {PRICE_TYPE})",
    "currency": "upper(trim(currency))",
    "availability": "trim(availability)",
    "created_at": "created_at",
    "updated_at": "updated_at",
    "loaded_at": "loaded_at",
}

# Conditions a raw row must meet to be staged, keyed by rejection reason. The price is validated
# before rounding, so 0.004 is staged as 0.00 and left for the data tests to catch.
_VALIDATION_RULES = {
    "null_id": "product_id IS NOT NULL",
    "null_title": "title IS NOT NULL",
    "null_price": "price IS NOT NULL AND NOT isnan(price)",
    "price_not_positive": "price > 0",
    PRICE_TOO_LARGE: f"price < {PRICE_OVERFLOW_THRESHOLD}D",
}

TRIMMED_COLUMNS = ("title", "brand", "description", "url", "currency", "availability")

_SELECT_LIST = [
    f"{expression} AS {name}" for name, expression in _STAGING_EXPRESSIONS.items()
]
_IS_VALID = " AND ".join(_VALIDATION_RULES.values())


def stage(raw: DataFrame) -> DataFrame:
    """Drop invalid rows, trim strings, default the brand, derive the category and round the price."""
    return get_valid_rows(raw).selectExpr(*_SELECT_LIST)


def create_staging_view(
    spark: SparkSession, raw_table: str, view_name: str
) -> DataFrame:
    """Create a temp view of the staged rows. It resolves `raw_table` on every query, so it stays up to date."""
    query = f"SELECT {', '.join(_SELECT_LIST)} FROM {raw_table} WHERE {_IS_VALID}"
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {view_name} AS {query}")
    return spark.table(view_name)


def get_valid_rows(raw: DataFrame) -> DataFrame:
    """Return the unmodified raw rows that pass staging validation."""
    return raw.filter(_IS_VALID)


def get_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the unmodified raw rows that fail staging validation, each with its `reason`."""
    return raw.withColumn("reason", reject_reason()).filter(F.isnotnull("reason"))


def reject_reason() -> Column:
    """Return the name of the first validation rule a raw row fails, or null if the row is valid."""
    return first_matching_label(
        {reason: ~is_true(F.expr(rule)) for reason, rule in _VALIDATION_RULES.items()}
    )


def staged_value(name: str) -> Column:
    """Return the expression that computes the given staged column from a raw row."""
    return F.expr(_STAGING_EXPRESSIONS[name])


def has_unknown_currency() -> Column:
    """Check whether a raw row's cleaned currency is non-null and not in `CURRENCIES`."""
    return is_true(~staged_value("currency").isin(*CURRENCIES))


def latest_rows(staged: DataFrame) -> DataFrame:
    """Return the most recently updated row for each product."""
    return deduplicate_by_key(staged, [KEY], LATEST_ORDER)


def get_latest_per_load(staged: DataFrame, load_times: Sequence[datetime]) -> DataFrame:
    """Return the latest row per product and load. `load_times` lists the `loaded_at` values in `staged`.

    For up to `MAX_LOADS_AT_ONCE` loads, the result is partitioned by product, so windows across loads avoid a shuffle.
    """
    if len(load_times) > MAX_LOADS_AT_ONCE:
        return deduplicate_by_key(staged, [KEY, "loaded_at"], LATEST_ORDER)
    by_product = deduplicate_per_load(
        staged, KEY, "loaded_at", load_times, LATEST_ORDER
    )
    return (
        by_product.select(KEY, F.inline_outer("rows"))
        .filter(F.isnotnull("loaded_at"))
        .select(*staged.columns)
    )


def summarize_cleaning_changes(
    raw: DataFrame,
    columns: Sequence[str],
    clean_column: Callable[[str], Column] = staged_value,
) -> DataFrame:
    """Count the string values changed by staging or one of its steps, as `raw_value`, `staged_value` and `n_rows`."""
    value_pairs = unpivot_columns(columns, raw_value=F.col, staged_value=clean_column)
    changed = (
        get_valid_rows(raw)
        .select(value_pairs)
        .filter("raw_value IS DISTINCT FROM staged_value")
    )
    return changed.groupBy(*changed.columns).agg(F.count("*").alias("n_rows"))
