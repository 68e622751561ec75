"""Maintain the product snapshot table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.instants import instant
from shelfline.jobs import backlog
from shelfline.operators import snapshot
from shelfline.operators.intervals import merge_intervals
from shelfline.products import staging
from shelfline.products.loads import get_last_load_time
from shelfline.products.model import ATTRIBUTES, KEY, SNAPSHOT, SNAPSHOT_TABLE
from shelfline.sources.database import Database, Transaction
from shelfline.sources.scratch import scratch_table

COMPACT_TABLE = "snapshots.product_snapshot_compact"


def merge_loads(
    changes: Transaction, staged: DataFrame, run_times: Sequence[datetime]
) -> None:
    """Merge the full loads with the given `loaded_at` values into the snapshot, creating it if needed."""
    if SNAPSHOT_TABLE in changes:
        existing = changes.read(SNAPSHOT_TABLE)
        current = changes.read_live(SNAPSHOT_TABLE)
    else:
        existing = current = snapshot.empty_snapshot(staged, SNAPSHOT)
    with scratch_table(
        snapshot.plan_loads(existing, staged, run_times, SNAPSHOT)
    ) as plan:
        changes.replace_live(
            SNAPSHOT_TABLE,
            snapshot.apply_plan(current, plan, SNAPSHOT),
            stays_live=F.isnull("valid_to"),
        )
    changes.compact(SNAPSHOT_TABLE)
    backlog.mark_loads_applied(changes, SNAPSHOT_TABLE, run_times)


def merge_raw_table(changes: Transaction, raw: DataFrame) -> None:
    """Merge an entire raw table as a single load."""
    staged, run_times = stage_as_single_load(raw)
    if run_times:
        merge_loads(changes, staged, run_times)


def stage_as_single_load(raw: DataFrame) -> tuple[DataFrame, list[datetime]]:
    """Return the staged rows and their single run time, the maximum `loaded_at`. An empty table has no run time."""
    run_time = get_last_load_time(raw)
    return staging.stage(raw).withColumn("loaded_at", instant(run_time)), (
        [run_time] if run_time else []
    )


def catch_up(
    database: Database, raw: DataFrame, loads_per_batch: int = backlog.LOADS_PER_BATCH
) -> None:
    """Apply pending loads to the snapshot in order."""
    pending = backlog.get_pending_loads(database.state(), SNAPSHOT_TABLE, raw)
    for loads in backlog.split_into_batches(pending, loads_per_batch):
        with database.transaction() as changes:
            merge_loads(
                changes, staging.stage(backlog.filter_by_loads(raw, loads)), loads
            )
        database.reclaim()


def compact(changes: Transaction) -> None:
    """Write a compacted snapshot that merges timestamp-only changes while preserving point-in-time query results."""
    changes.replace(
        COMPACT_TABLE,
        merge_intervals(changes.read(SNAPSHOT_TABLE), KEY, alike=ATTRIBUTES),
    )
