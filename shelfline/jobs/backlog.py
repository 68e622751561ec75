"""Track the loads applied to each table. Progress is committed with the table, so each load is applied exactly once."""

import logging
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.errors import LateLoadError
from shelfline.functions.instants import instant, timestamp_array
from shelfline.products.loads import get_load_times
from shelfline.products.staging import MAX_LOADS_AT_ONCE
from shelfline.sources.database import State, Transaction
from shelfline.sources.parquet import read_folders, write_partitioned
from shelfline.sources.scratch import create_scratch_folder

# Limits the rows merged per product in one batch. An interrupted job loses at most one batch of work.
LOADS_PER_BATCH = MAX_LOADS_AT_ONCE

_log = logging.getLogger(__name__)


def get_applied_loads(progress: dict, table: str) -> list[datetime]:
    """Return the `loaded_at` of each load applied to a table, in order, from database or backup progress metadata."""
    timestamps = progress.get(table) or []
    # Older databases stored only the latest timestamp.
    return list(
        map(
            datetime.fromisoformat,
            [timestamps] if isinstance(timestamps, str) else timestamps,
        )
    )


def get_last_applied_load(state: State, table: str) -> datetime | None:
    """Return the `loaded_at` of the latest load applied to a table, or `None` if unknown."""
    return max(get_applied_loads(state.progress, table), default=None)


def set_applied_loads(txn: Transaction, table: str, loads: Iterable[datetime]) -> None:
    """Overwrite the table's list of applied loads."""
    txn.progress[table] = [load.isoformat() for load in sorted(set(loads))]


def mark_loads_applied(txn: Transaction, table: str, loads: Iterable[datetime]) -> None:
    """Add `loads` to the table's list of applied loads."""
    set_applied_loads(txn, table, [*get_applied_loads(txn.progress, table), *loads])


def get_pending_loads(state: State, table: str, raw_df: DataFrame) -> list[datetime]:
    """Return the unapplied loads in `raw_df`, in order. Raises `LateLoadError` if any predates an applied load."""
    loads = get_load_times(raw_df)
    applied = get_applied_loads(state.progress, table)
    pending = sorted(set(loads) - set(applied))
    if late := [load for load in pending if applied and load < applied[-1]]:
        raise LateLoadError(
            f"{table} stands at {applied[-1]} but never saw the load of {', '.join(map(str, late))}"
        )
    if len(pending) < len(loads):
        _log.info(
            "%s has seen %d of the loads before", table, len(loads) - len(pending)
        )
    return pending


def split_into_batches(
    loads: Sequence[datetime], batch_size: int = LOADS_PER_BATCH
) -> list[Sequence[datetime]]:
    """Split a backlog into consecutive batches of at most `batch_size` loads."""
    return [
        loads[start : start + batch_size] for start in range(0, len(loads), batch_size)
    ]


def filter_by_loads(raw_df: DataFrame, loads: Sequence[datetime]) -> DataFrame:
    """Return the rows belonging to `loads`, which must be consecutive and in order."""
    return raw_df.filter(
        F.col("loaded_at").between(instant(loads[0]), instant(loads[-1]))
    )


def iter_loads(
    df: DataFrame, loads: Sequence[datetime]
) -> Iterator[tuple[datetime, DataFrame]]:
    """Yield the timestamp and DataFrame of each load. The DataFrames are only readable until the iteration ends.

    The input is partitioned by load in a single pass, since filtering would need a full scan for every load.
    """
    spark = df.sparkSession
    load_index = F.array_position(timestamp_array(loads), F.col("loaded_at"))
    with create_scratch_folder(spark, "loads") as folder:
        partitions = write_partitioned(
            df.filter(load_index > 0), load_index.cast("string"), folder
        )
        for position, load in enumerate(loads, start=1):
            paths = (
                [f"{folder.path}/{partitions[str(position)]}"]
                if str(position) in partitions
                else []
            )
            yield load, read_folders(spark, paths, df.schema)
