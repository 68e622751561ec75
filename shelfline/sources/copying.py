"""Table writes with read-back verification."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shelfline.errors import LoadError
from shelfline.functions.keys import row_hash
from shelfline.sources.concurrency import run_concurrently
from shelfline.sources.database import Transaction


def write_verified(
    changes: Transaction, name: str, rows: DataFrame, *, checksum: bool = False
) -> int:
    """Overwrite a table and return its row count. Raise `LoadError` if the result does not match the source.

    Source metrics are collected during the write, so the source is scanned only once. Only row counts are
    compared by default; set `checksum` to also compare a hash of all values.
    """
    metrics = [
        F.count("*").alias("n_rows"),
        *([_checksum(rows).alias("checksum")] if checksum else []),
    ]
    source_metrics = Observation()
    changes.replace(name, rows.observe(source_metrics, *metrics))
    target_metrics = changes.read(name).agg(*metrics).first().asDict()
    if target_metrics != source_metrics.get:
        raise LoadError(
            f"{name} was given {source_metrics.get} but holds {target_metrics}"
        )
    return target_metrics["n_rows"]


def copy_tables(
    changes: Transaction, tables: Mapping[str, DataFrame], *, checksum: bool = False
) -> dict[str, int]:
    """Write and verify tables concurrently, and return the row count of each."""
    copy_jobs = [
        partial(write_verified, changes, name, rows, checksum=checksum)
        for name, rows in tables.items()
    ]
    return dict(zip(tables, run_concurrently(changes.spark, *copy_jobs), strict=True))


def _checksum(rows: DataFrame) -> Column:
    """Build a checksum that is independent of row order by summing the row hashes."""
    return F.sum(row_hash(rows.columns).cast("decimal(28,0)")).cast("string")
