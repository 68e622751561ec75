"""Maintain a table with one row per product and no history (SCD Type 1)."""

from pyspark.sql import DataFrame

from shelfline.jobs import backlog
from shelfline.operators.merge import upsert
from shelfline.products import staging
from shelfline.products.model import KEY
from shelfline.sources.database import Database, State, Transaction

LAST_LOADED_TABLE = "core.products_last_loaded"
UPDATES_TABLE = "core.product_updates"


def merge_each_load(database: Database, raw: DataFrame) -> None:
    """Upsert each pending load in its own commit. Rows from later loads always overwrite earlier ones."""
    pending = backlog.get_pending_loads(database.state(), LAST_LOADED_TABLE, raw)
    latest = staging.get_latest_per_load(staging.stage(raw), pending)
    for load_time, updates in backlog.iter_loads(latest, pending):
        with database.transaction() as changes:
            if LAST_LOADED_TABLE in changes:
                changes.replace(
                    LAST_LOADED_TABLE,
                    upsert(changes.read(LAST_LOADED_TABLE), updates, [KEY]),
                )
            else:
                changes.replace(LAST_LOADED_TABLE, updates)
            backlog.mark_loads_applied(changes, LAST_LOADED_TABLE, [load_time])
        database.reclaim()


def merge_newest(changes: Transaction, staged: DataFrame) -> None:
    """Upsert possibly late or duplicate rows using merge-on-read, so the cost depends only on the batch size.

    The most recently updated row per product is appended. Superseded rows are filtered out by `get_latest_records`
    and removed during compaction.
    """
    changes.append(UPDATES_TABLE, staging.latest_rows(staged))
    changes.compact(UPDATES_TABLE, staging.latest_rows)


def get_latest_records(state: State) -> DataFrame:
    """Return each product's most recently updated row passed to `merge_newest`, regardless of arrival order."""
    return staging.latest_rows(state.read(UPDATES_TABLE))
