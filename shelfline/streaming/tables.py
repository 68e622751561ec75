"""Stream raw rows into the product tables. Each function returns a writer for the caller to start."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shelfline.jobs import backlog, dimension, event_time, latest, snapshot
from shelfline.products.model import DIMENSION_TABLE, SNAPSHOT_TABLE
from shelfline.products.staging import stage
from shelfline.sources.database import Database, Transaction
from shelfline.streaming.sink import commit_each_batch


def maintain_dimension(loads: DataFrame, database: Database) -> DataStreamWriter:
    """Merge complete, in-order loads into the dimension. Duplicate loads are skipped; late loads fail."""

    def merge_batch(txn: Transaction, raw: DataFrame) -> None:
        for load_batch in backlog.split_into_batches(
            backlog.get_pending_loads(txn, DIMENSION_TABLE, raw)
        ):
            dimension.merge_loads(txn, raw, load_batch)

    return commit_each_batch(loads, database, DIMENSION_TABLE, merge_batch)


def maintain_snapshot(loads: DataFrame, database: Database) -> DataStreamWriter:
    """Merge complete, in-order loads into the snapshot. Duplicate loads are skipped; late loads fail."""

    def merge_batch(txn: Transaction, raw: DataFrame) -> None:
        for load_batch in backlog.split_into_batches(
            backlog.get_pending_loads(txn, SNAPSHOT_TABLE, raw)
        ):
            snapshot.merge_loads(
                txn, stage(backlog.filter_by_loads(raw, load_batch)), load_batch
            )

    return commit_each_batch(loads, database, SNAPSHOT_TABLE, merge_batch)


def maintain_newest(raw: DataFrame, database: Database) -> DataStreamWriter:
    """Maintain each product's latest record from unordered input. Read the result with `latest.get_latest_records`."""
    return commit_each_batch(
        stage(raw), database, latest.UPDATES_TABLE, latest.merge_newest
    )


def maintain_event_time_history(raw: DataFrame, database: Database) -> DataStreamWriter:
    """Maintain a dimension ordered by update time from unordered input. Read it with `event_time.history`."""
    return commit_each_batch(
        stage(raw), database, event_time.REVISIONS_TABLE, event_time.correct_history
    )
