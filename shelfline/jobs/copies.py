"""Database copies: validated backups, development environments and point-in-time tables."""

from collections.abc import Collection
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.errors import StorageError
from shelfline.jobs.verdicts import CheckReport, run_gate
from shelfline.operators.as_of import get_versions_as_of_each
from shelfline.products.model import DIMENSION_TABLE
from shelfline.sources.backups import BackupStore
from shelfline.sources.copying import copy_tables
from shelfline.sources.database import Database, Transaction

POINT_IN_TIME_LAYER = "points"

# Maximum number of point-in-time tables written per scan of the dimension.
_POINTS_PER_SCAN = 64


def get_layer(table: str) -> str:
    """Return the layer prefix of a qualified table name."""
    return table.split(".")[0]


def validate_and_back_up(
    database: Database, backups: BackupStore, day: date
) -> tuple[CheckReport, dict[str, int]]:
    """Take the daily backup if the dimension passes the quality gate. Returns the report and copied row counts."""
    report = run_gate(database.read(DIMENSION_TABLE))
    return report, backups.take(database, day) if report.passed else {}


def copy_environment(
    source: Database, target: Database, layers: Collection[str] | None = None
) -> dict[str, int]:
    """Overwrite `target` with a deep copy of `source`, optionally limited to `layers`. Returns the row counts."""
    if source.root.path == target.root.path:
        raise StorageError("an environment cannot be copied onto itself")
    state = source.state()
    tables = {
        name: state.read(name)
        for name in state.names()
        if layers is None or get_layer(name) in layers
    }
    if not tables:
        raise StorageError(f"{source.root.path} has no tables to copy")
    with target.transaction() as txn:
        txn.clear()
        txn.progress = {
            name: marker
            for name, marker in state.progress.items()
            if name.split("/")[0] in tables
        }
        return copy_tables(txn, tables)


def copy_points_in_time(txn: Transaction, points_df: DataFrame) -> None:
    """Replace the `points.dim_products_<point_id>` tables with copies of the dimension at each `as_of` timestamp."""
    dimension_df = txn.read(DIMENSION_TABLE)
    txn.clear(prefix=f"{POINT_IN_TIME_LAYER}.")
    # Safe to collect: each point gets its own table, so the list is configuration rather than data.
    for batch in batched(
        points_df.select("point_id", "as_of").collect(), _POINTS_PER_SCAN
    ):
        as_of_by_id = dict(batch)
        tables = {
            str(point_id): f"{POINT_IN_TIME_LAYER}.dim_products_{point_id}"
            for point_id in as_of_by_id
        }
        txn.replace_each(
            tables,
            get_versions_as_of_each(dimension_df, as_of_by_id, "point_id"),
            F.col("point_id").cast("string"),
        )
