"""Jobs that maintain the SCD Type 2 product dimension."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shelfline.functions.instants import instant
from shelfline.jobs import backlog
from shelfline.operators import scd2
from shelfline.operators.scd2 import DimensionSpec
from shelfline.operators.scd2_backlog import plan_backlog
from shelfline.products import rebuild, staging
from shelfline.products.loads import get_load_times
from shelfline.products.model import DIMENSION, DIMENSION_TABLE
from shelfline.sources.concurrency import run_concurrently
from shelfline.sources.database import Database, State, Transaction
from shelfline.sources.scratch import scratch_table

WITHHELD_VERSIONS_TABLE = "quarantine.withheld_versions"
DAMAGED_VERSIONS_TABLE = "quarantine.damaged_versions"

_FIRST_LOAD_KEY = f"{DIMENSION_TABLE}/first_load"

_log = logging.getLogger(__name__)


def create_dimension(
    txn: Transaction,
    staged_df: DataFrame,
    spec: DimensionSpec = DIMENSION,
    first_load: datetime | None = None,
) -> None:
    """Create the dimension with one current version per staged row. `first_load` is the load's `loaded_at`, if any."""
    txn.replace(DIMENSION_TABLE, scd2.build_initial_versions(staged_df, spec))
    _record_initial_load(txn, [first_load] if first_load else [])


def _record_initial_load(txn: Transaction, loads: Sequence[datetime]) -> None:
    txn.progress[_FIRST_LOAD_KEY] = loads[0].isoformat() if loads else None
    backlog.set_applied_loads(txn, DIMENSION_TABLE, loads)


def is_initial_load(state: State, load: datetime) -> bool:
    """Check if the dimension does not exist yet, or was created by this load and then fully rolled back."""
    was_first = state.progress.get(_FIRST_LOAD_KEY) == load.isoformat()
    return DIMENSION_TABLE not in state or (
        was_first and not backlog.get_last_applied_load(state, DIMENSION_TABLE)
    )


def merge_load(
    txn: Transaction,
    latest_df: DataFrame,
    spec: DimensionSpec = DIMENSION,
    label: str | None = None,
) -> int:
    """Merge a load with one row per product into the dimension and return the number of quarantined rows.

    The quarantined rows replace any previously quarantined under the same `label`.
    """
    return _apply_merge_plan(
        txn, scd2.plan_load(txn.read(DIMENSION_TABLE), latest_df, spec), spec, label
    )


def merge_loads(
    txn: Transaction,
    raw_df: DataFrame,
    loads: Sequence[datetime],
    spec: DimensionSpec = DIMENSION,
) -> None:
    """Merge consecutive loads from `raw_df` as one batch, creating the dimension from the first load if needed."""
    if is_initial_load(txn, loads[0]):
        first_load, *loads = loads
        create_dimension(
            txn,
            staging.latest_rows(
                staging.stage(backlog.filter_by_loads(raw_df, [first_load]))
            ),
            spec,
            first_load,
        )
    if loads:
        latest_df = staging.get_latest_per_load(
            staging.stage(backlog.filter_by_loads(raw_df, loads)), loads
        )
        _apply_merge_plan(
            txn, plan_backlog(txn.read(DIMENSION_TABLE), latest_df, spec), spec
        )
        backlog.mark_loads_applied(txn, DIMENSION_TABLE, loads)


def catch_up(
    database: Database,
    raw_df: DataFrame,
    spec: DimensionSpec = DIMENSION,
    batch_size: int = backlog.LOADS_PER_BATCH,
) -> None:
    """Backfill the dimension with pending loads in order, committing after each batch."""
    for loads in backlog.split_into_batches(
        backlog.get_pending_loads(database.state(), DIMENSION_TABLE, raw_df), batch_size
    ):
        with database.transaction() as txn:
            merge_loads(txn, raw_df, loads, spec)
        database.reclaim()


def rebuild_dimension(txn: Transaction, raw_df: DataFrame) -> None:
    """Fully rebuild the dimension from all loads in `raw_df`."""
    loads = get_load_times(raw_df)
    txn.replace(DIMENSION_TABLE, rebuild.rebuild_from_loads(raw_df, loads))
    _record_initial_load(txn, loads)


def roll_back(txn: Transaction, timestamp: datetime) -> None:
    """Roll the dimension back to `timestamp` so that later loads can be reapplied."""
    txn.replace(
        DIMENSION_TABLE, scd2.roll_back(txn.read(DIMENSION_TABLE), instant(timestamp))
    )
    applied = backlog.get_applied_loads(txn.progress, DIMENSION_TABLE)
    backlog.set_applied_loads(
        txn, DIMENSION_TABLE, [load for load in applied if load <= timestamp]
    )


def repair(txn: Transaction) -> None:
    """Repair the dimension so that it passes its data tests, and quarantine all removed rows."""
    repaired_df, quarantined_df = rebuild.repair(txn.read(DIMENSION_TABLE))
    txn.append(DAMAGED_VERSIONS_TABLE, quarantined_df)
    txn.replace(DIMENSION_TABLE, repaired_df)


def _apply_merge_plan(
    txn: Transaction, plan_df: DataFrame, spec: DimensionSpec, label: str | None = None
) -> int:
    """Apply a merge plan to the live part of the table. Versions closed by earlier runs are not rewritten."""
    observation = Observation()
    with scratch_table(plan_df) as stored_plan_df:
        quarantined_df = scd2.withheld_versions(stored_plan_df).observe(
            observation, F.count("*").alias("n_withheld")
        )
        merged_df = scd2.apply_plan(
            txn.read_live(DIMENSION_TABLE), stored_plan_df, spec
        )
        run_concurrently(
            txn.spark,
            lambda: txn.append(WITHHELD_VERSIONS_TABLE, quarantined_df, label),
            lambda: txn.replace_live(
                DIMENSION_TABLE, merged_df, stays_live=F.col("is_current")
            ),
        )
    for table in (DIMENSION_TABLE, WITHHELD_VERSIONS_TABLE):
        txn.compact(table)
    if n_quarantined := observation.get["n_withheld"]:
        _log.warning("withheld %d incoming versions", n_quarantined)
    return n_quarantined
