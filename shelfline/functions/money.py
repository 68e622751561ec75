"""Exact decimal arithmetic on prices."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(10,2)"

# The smallest amount that overflows PRICE_TYPE when rounded to cents.
PRICE_OVERFLOW_THRESHOLD = 99_999_999.995


def to_price(amount: Column) -> Column:
    """Round half up to cents using the decimal representation (1.005 becomes 1.01). Returns null on overflow."""
    return amount.try_cast(PRICE_TYPE)


def scale_price(price: Column, factor: Column) -> Column:
    """Multiply a decimal price by a decimal factor, rounding once. Returns null on overflow."""
    return to_price(price * factor)


def percent_change(old: Column, new: Column) -> Column:
    """Return the signed percent change, rounded half away from zero to one decimal place, or null if `old` is 0."""
    return F.try_divide((new - old) * 100, old).cast("decimal(15,1)")


def relative_change(old: Column, new: Column) -> Column:
    """Return the signed change as a fraction of `old`, with enough precision for exact ranking.

    Distinct ratios of ten-digit prices differ by at least 1e-20, and the division keeps 23 decimal places.
    """
    return F.try_divide((new - old).cast("decimal(21,12)"), old)
