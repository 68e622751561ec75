"""Bulk price updates and pricing reports."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.instants import instant, seconds_between
from shelfline.functions.keys import random_int_below
from shelfline.functions.money import percent_change, scale_price
from shelfline.operators.coercion import CAST_FAILED, restore_original_records
from shelfline.operators.dedupe import deduplicate_by_key
from shelfline.operators.scd2 import current_versions
from shelfline.operators.skew import find_hot_keys, salted_join
from shelfline.products import staging
from shelfline.products.feed import coerce_feed
from shelfline.products.model import KEY

# Allowed range of price multipliers, and the prefix added when a request also updates the title.
MIN_FACTOR = Decimal("1.10")
MAX_FACTOR = Decimal("1.30")
RETITLE_PREFIX = "Updated - "

_FACTOR_STEP = Decimal("0.0001")


def generate_random_requests(products: DataFrame, seed: int) -> DataFrame:
    """Generate a seeded random repricing request per product, dated at its `loaded_at`. About half set `retitle`."""
    key = F.col(KEY)
    n_factors = int((MAX_FACTOR - MIN_FACTOR) / _FACTOR_STEP) + 1
    factor = (
        random_int_below(n_factors, key, seed, "factor") * _FACTOR_STEP + MIN_FACTOR
    )
    return products.select(
        key.alias("request_id"),
        key,
        factor.cast("decimal(6,4)").alias("factor"),
        (random_int_below(2, key, seed, "retitle") == 1).alias("retitle"),
        F.col("loaded_at").alias("requested_at"),
    )


def reprice(staged: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply each product's latest valid request to all of its rows and add a `repriced` flag.

    Rows are left unchanged if they have no request or if the new price would overflow the price type.
    """
    priced = _with_new_price(staged, requests, F.col("price"))
    updated = priced.withColumns(
        _build_update_expressions(F.col("new_price"), F.col("requested_at"))
    )
    return updated.select(*staged.columns, F.isnotnull("new_price").alias("repriced"))


def reprice_records(records: DataFrame, requests: DataFrame) -> DataFrame:
    """Reprice an extract's string records, updating only those whose staged row `reprice` would change.

    All other records and values are preserved. The title prefix is prepended to the untrimmed title.
    """
    is_valid = ~F.col(CAST_FAILED) & staging.reject_reason().isNull()
    priced = _with_new_price(
        coerce_feed(records), requests, F.when(is_valid, staging.staged_value("price"))
    )
    updates = _build_update_expressions(
        F.col("new_price").cast("string"), F.col("requested_at").cast("string")
    )
    return restore_original_records(priced).withColumns(updates).select(records.columns)


def _with_new_price(df: DataFrame, requests: DataFrame, price: Column) -> DataFrame:
    """Join each product's latest valid request and add `new_price`, which is null for rows that should not change."""
    valid_requests = requests.filter(
        F.isnotnull(KEY) & F.col("factor").between(MIN_FACTOR, MAX_FACTOR)
    )
    latest_requests = deduplicate_by_key(
        valid_requests, [KEY], ["requested_at", "request_id"]
    )
    return salted_join(df, latest_requests, [KEY], "left").withColumn(
        "new_price", scale_price(price, F.col("factor"))
    )


def _build_update_expressions(price: Column, updated_at: Column) -> dict[str, Column]:
    title = F.when(
        F.col("retitle"), F.concat(F.lit(RETITLE_PREFIX), "title")
    ).otherwise(F.col("title"))
    new_values = {"price": price, "title": title, "updated_at": updated_at}
    return {
        name: F.when(F.isnotnull("new_price"), value).otherwise(F.col(name))
        for name, value in new_values.items()
    }


def get_price_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return differing old and new prices with the signed percent change. `after` must have one row per product."""
    old, new = F.col("old_price"), F.col("new_price")
    old_prices = before.select(KEY, F.col("price").alias("old_price")).dropna()
    new_prices = after.select(KEY, F.col("price").alias("new_price"))
    joined = salted_join(
        old_prices.distinct(), new_prices, [KEY], hot=find_hot_keys(old_prices, [KEY])
    )
    return joined.filter(old != new).withColumn("change_pct", percent_change(old, new))


def compute_time_weighted_prices(dimension: DataFrame, end_time: datetime) -> DataFrame:
    """Compute the minimum, maximum and time-weighted average price per product and currency.

    Open versions are treated as ending at `end_time`.
    """
    price, seconds = F.col("price"), F.col("seconds")
    duration = seconds_between(
        F.col("valid_from"), F.coalesce("valid_to", instant(end_time))
    )
    return (
        dimension.withColumn("seconds", duration)
        .filter(F.isnotnull(KEY) & (price > 0) & (seconds > 0))
        .groupBy(KEY, "currency")
        .agg(
            F.count("*").alias("n_versions"),
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
            (
                F.sum(price * seconds).cast("double") / F.sum(seconds).cast("double")
            ).alias("avg_price"),
        )
    )


def get_current_prices(dimension: DataFrame) -> DataFrame:
    """Return one `current_price` per product: the highest positive price among its current rows."""
    return (
        current_versions(dimension)
        .filter("price > 0")
        .groupBy(KEY)
        .agg(F.max("price").alias("current_price"))
    )


def price_alerts(
    staged: DataFrame, current_prices: DataFrame, tolerance: Decimal
) -> DataFrame:
    """Return distinct incoming prices that deviate from `get_current_prices` by more than `tolerance` (a fraction)."""
    price = F.col("price")
    current_price = F.col("current_price")
    incoming_prices = staged.select(KEY, price)
    return (
        salted_join(
            incoming_prices.distinct(),
            current_prices,
            [KEY],
            hot=find_hot_keys(incoming_prices, [KEY]),
        )
        .filter(F.abs(price - current_price) > current_price * tolerance)
        .withColumn("direction", F.when(price > current_price, "UP").otherwise("DOWN"))
    )
