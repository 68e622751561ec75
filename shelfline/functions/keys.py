"""Deterministic hash keys, stable across runs and sessions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_PLACEHOLDER = "_null_"


def surrogate_key(*parts: Column) -> Column:
    """Return the hex MD5 of the parts cast to strings and joined by '-', with a placeholder for nulls."""
    string_parts = [
        F.coalesce(part.cast("string"), F.lit(NULL_PLACEHOLDER)) for part in parts
    ]
    return F.md5(F.concat_ws("-", *string_parts))


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit row hash. Spark's hash skips nulls, so a null flag for each column is hashed too."""
    return F.xxhash64(*columns, *map(F.isnull, columns))


def draw(key: Column, seed: int, salt: str) -> Column:
    """Return a deterministic pseudorandom value for a key as 32 hex digits. Different salts give independent values."""
    return surrogate_key(F.lit(seed), F.lit(salt), key)


def random_int_below(limit: int, key: Column, seed: int, salt: str) -> Column:
    """Map `draw` to a uniformly distributed integer from 0 to `limit - 1`."""
    return (
        F.conv(F.substring(draw(key, seed, salt), 1, 15), 16, 10).cast("bigint") % limit
    )
