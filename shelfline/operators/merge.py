"""Upsert rows into a table by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace the `target` rows whose key is in `source` and insert the remaining `source` rows. Never deletes.

    Keys must be unique on both sides. Columns missing from one side are filled with null in that side's rows.
    """
    unmatched_df = target.join(source, list(keys), "left_anti").select(*target.columns)
    return unmatched_df.unionByName(source, allowMissingColumns=True)
