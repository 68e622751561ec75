"""Deterministic sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.keys import draw

# Broadcast threshold for the sampled keys: a few megabytes at most.
_MAX_BROADCAST_KEYS = 100_000


def sample_keys(df: DataFrame, key: str, n_keys: int, seed: int) -> DataFrame:
    """Return all rows for `n_keys` keys sampled without replacement, or for every key if there are fewer.

    Selects the keys with the smallest hashes, so the selection is independent of row order, partitioning and
    duplicates, and a smaller sample is a subset of a larger one. Only the key column is shuffled.
    """
    keys = df.select(key).dropna().distinct()
    sampled_keys = keys.orderBy(draw(F.col(key), seed, "sample"), key).limit(n_keys)
    sampled_df = df.join(
        F.broadcast(sampled_keys) if n_keys <= _MAX_BROADCAST_KEYS else sampled_keys,
        key,
        "left_semi",
    )
    return sampled_df.select(*df.columns)
