"""Exactly-once delivery of micro-batches into a `Database`.

These streams have no watermark, so late rows are never dropped.

Spark cannot push column pruning through `foreachBatch`, so select only the required columns before passing a stream in.
"""

import json
from collections.abc import Callable, Collection
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shelfline.errors import StorageError
from shelfline.sources.database import Database, State, Transaction
from shelfline.sources.folders import Folder

_CHECKPOINT_DIR = "_streams"


class _Position(NamedTuple):
    """Stream progress committed to the database: checkpoint folder, stream ID and last batch ID."""

    checkpoint: str
    stream_id: str | None = None
    batch: int = -1

    @classmethod
    def of(cls, state: State, table: str) -> "_Position":
        return cls(**state.progress.get(_marker_key(table), {"checkpoint": table}))


def _marker_key(table: str) -> str:
    return f"{table}/stream"


def commit_each_batch(
    stream_df: DataFrame,
    database: Database,
    table: str,
    apply_batch: Callable[[Transaction, DataFrame], None],
) -> DataStreamWriter:
    """Return a writer that applies each micro-batch in one transaction. The caller sets a trigger and starts it.

    A stream is identified by its main output `table`, and its checkpoint is stored alongside the tables.

    The stream ID and batch ID are committed atomically with the data. When Spark replays the last batch after a
    restart, it is skipped if already committed. If the tables and checkpoint are out of sync, e.g. after a restore
    or in a copied database, the stream fails rather than lose or duplicate rows; see `reset_stream`.
    """
    position = _Position.of(database.state(), table)
    checkpoint = database.root / f"{_CHECKPOINT_DIR}/{position.checkpoint}"
    last_batch_id = max(map(int, (checkpoint / "commits").names()), default=-1)
    _validate_stream_progress(
        table, position, _read_stream_id(checkpoint), last_batch_id + 1
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        committed = _Position.of(database.state(), table)
        stream_id = _read_stream_id(checkpoint)
        _validate_stream_progress(table, committed, stream_id, batch_id)
        if batch_id == committed.batch:
            # Evaluate the skipped batch anyway: a stateful query only updates its state store when the batch runs.
            batch_df.write.format("noop").mode("overwrite").save()
            return
        with database.transaction() as txn:
            apply_batch(txn, batch_df)
            txn.progress[_marker_key(table)] = _Position(
                position.checkpoint, stream_id, batch_id
            )._asdict()
        database.reclaim()

    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint.path
    ).foreachBatch(process_batch)


def _read_stream_id(checkpoint: Folder) -> str | None:
    return (
        json.loads(checkpoint.read_text("metadata"))["id"]
        if checkpoint.has("metadata")
        else None
    )


def _validate_stream_progress(
    table: str, committed: _Position, stream_id: str | None, batch_id: int
) -> None:
    if committed.stream_id not in (
        None,
        stream_id,
    ) or batch_id - committed.batch not in (0, 1):
        raise StorageError(
            f"{table} is out of step with its stream: it holds {committed.batch + 1} batches of stream "
            f"{committed.stream_id}, but batch {batch_id} of stream {stream_id} is next. Start the stream over."
        )


def reset_stream(database: Database, tables: Collection[str]) -> None:
    """Drop a stream's tables and assign a new checkpoint, so it rebuilds them from the start of its source."""
    with database.transaction() as txn:
        for table in tables:
            if table in txn:
                txn.drop(table)
            txn.progress.pop(table, None)
            txn.progress[_marker_key(table)] = _Position(
                f"{table}-{uuid4().hex}"
            )._asdict()
