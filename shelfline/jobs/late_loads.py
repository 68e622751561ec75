"""Backfill late-arriving loads into both history tables.

The effect of a load depends on all earlier loads, and a backdated change cannot be reverted from the tables alone.
Both tables are therefore restored from the latest backup before the late load, and later loads are replayed in order.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.errors import LoadError, StorageError
from shelfline.jobs import backlog, dimension, snapshot
from shelfline.operators.dedupe import count_row_occurrences
from shelfline.products import staging
from shelfline.products.assortment import union_histories
from shelfline.products.loads import get_load_times
from shelfline.products.model import DIMENSION_TABLE, SNAPSHOT_TABLE
from shelfline.sources.backups import BackupStore
from shelfline.sources.concurrency import run_concurrently
from shelfline.sources.copying import copy_tables
from shelfline.sources.database import Database, State, Transaction

_HISTORY_TABLES = (DIMENSION_TABLE, SNAPSHOT_TABLE)
_REPLAYED_TABLES = (*_HISTORY_TABLES, dimension.WITHHELD_VERSIONS_TABLE)


def replay_late_loads(
    database: Database, backups: BackupStore, archive: DataFrame
) -> list[datetime]:
    """Backfill unapplied archived loads that predate a table's latest load, and return their load times.

    The archive must contain every load since the backup. Both tables and the quarantine are updated in one commit.
    """
    state = database.state()
    archived_loads = set(get_load_times(archive))
    applied_loads = [
        backlog.get_applied_loads(state.progress, table) for table in _HISTORY_TABLES
    ]
    late_loads = sorted(
        {
            load
            for loads in applied_loads
            if loads
            for load in archived_loads - set(loads)
            if load < loads[-1]
        }
    )
    if not late_loads:
        return []

    with database.transaction() as changes:
        _restore_history_tables(changes, backups, before=late_loads[0])
        dimension_loads, snapshot_loads = (
            sorted(
                {*loads, *late_loads}
                - set(backlog.get_applied_loads(changes.progress, table))
            )
            for table, loads in zip(_HISTORY_TABLES, applied_loads, strict=True)
        )
        if missing := sorted({*dimension_loads, *snapshot_loads} - archived_loads):
            raise LoadError(
                f"the archive lacks the load of {', '.join(map(str, missing))}, which has to be replayed"
            )

        def replay_dimension() -> None:
            for loads in backlog.split_into_batches(dimension_loads):
                dimension.merge_loads(changes, archive, loads)

        def replay_snapshot() -> None:
            for loads in backlog.split_into_batches(snapshot_loads):
                snapshot.merge_loads(
                    changes,
                    staging.stage(backlog.filter_by_loads(archive, loads)),
                    loads,
                )

        run_concurrently(changes.spark, replay_dimension, replay_snapshot)
    return late_loads


def _restore_history_tables(
    changes: Transaction, backups: BackupStore, before: datetime
) -> None:
    def is_before_cutoff(progress: dict) -> bool:
        return all(
            load < before
            for table in _HISTORY_TABLES
            for load in backlog.get_applied_loads(progress, table)
        )

    eligible_backups = {
        day: progress
        for day, progress in backups.progress_by_day().items()
        if is_before_cutoff(progress)
    }
    if not eligible_backups:
        raise StorageError(
            f"no backup precedes the load of {before}; rebuild the tables from the archive instead"
        )
    day = max(eligible_backups)
    for table in set(_REPLAYED_TABLES) & set(changes.names()):
        changes.drop(table)
    copy_tables(
        changes,
        {
            table: df
            for table, df in backups.read(day).items()
            if table in _REPLAYED_TABLES
        },
    )
    for table in _HISTORY_TABLES:
        backlog.set_applied_loads(
            changes, table, backlog.get_applied_loads(eligible_backups[day], table)
        )


def diff_history_tables(before: State, after: State) -> DataFrame:
    """Return the rows `REMOVED` from or `ADDED` to the history tables between two states, including duplicates."""
    versions = (
        union_histories(*map(state.read, _HISTORY_TABLES)) for state in (before, after)
    )
    count_delta = F.col("n_after") - F.col("n_before")
    diff = count_row_occurrences(*versions).filter(count_delta != 0)
    correction = F.array_repeat(
        F.when(count_delta > 0, "ADDED").otherwise("REMOVED"),
        F.abs(count_delta).cast("int"),
    )
    value_columns = diff.drop("history", "n_before", "n_after").columns
    return diff.select(
        "history", F.explode(correction).alias("correction"), *value_columns
    )
