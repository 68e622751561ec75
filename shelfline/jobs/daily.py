"""Daily job: profile and load the extract, update the dimension and snapshot, run quality checks and take a backup.

All tables are published in a single commit after the quality gate, so a failed or interrupted run leaves them
unchanged and can be retried. Rerunning a completed day is idempotent: no rows change and the backup is refreshed.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfline.errors import LoadError, QualityError
from shelfline.jobs import backlog, dimension, handoff, ingest, snapshot
from shelfline.jobs.run_log import RunLog
from shelfline.jobs.verdicts import run_tests_and_gate
from shelfline.products import staging
from shelfline.products.model import (
    DIMENSION,
    DIMENSION_TABLE,
    RAW_TABLE,
    SNAPSHOT_TABLE,
    run_time,
)
from shelfline.sources.backups import BackupStore, backup_name
from shelfline.sources.concurrency import run_concurrently
from shelfline.sources.csv_folders import malformed_files_as_load_errors
from shelfline.sources.database import Database, State, Transaction
from shelfline.sources.folders import Folder

OK = "OK"
SKIPPED = "SKIPPED"
LOAD_FAILED = "LOAD_FAILED"
CHECK_FAILED = "CHECK_FAILED"

# With screening enabled, out-of-order changes to a product are quarantined like any other invalid row.
_SCREENED_DIMENSION = replace(DIMENSION, forward_only=True)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DayResult:
    """Outcome of a daily run. `problem` gives the reason for any status other than `OK`."""

    run_date: date
    status: str
    n_records: int
    backup_name: str | None = None
    problem: str | None = None

    def raise_on_failure(self) -> None:
        """Raise `LoadError` or `QualityError` if the run failed."""
        if self.status == LOAD_FAILED:
            raise LoadError(self.problem, self.n_records)
        if self.status == CHECK_FAILED:
            raise QualityError(self.problem)


class PipelineStorage(NamedTuple):
    """The daily job's tables, backups and logs, stored under one root folder."""

    database: Database
    backups: BackupStore
    logs: Database

    def unused_folders(self) -> list[str]:
        """List orphaned folders left by earlier or killed processes, for a retention job to remove."""
        return [
            folder
            for store in (self.database, self.backups.store, self.logs)
            for folder in store.unused_folders()
        ]


def open_storage(spark: SparkSession, location: str) -> PipelineStorage:
    """Open the tables, backups and logs under `location`, which need not exist yet.

    Instances are cached per session and path. This lets each run reclaim superseded files from the session's
    earlier runs, and keeps views on the tables up to date after every commit.
    """
    return _get_cached_storage(spark, Folder(spark, location).path)


@cache
def _get_cached_storage(spark: SparkSession, path: str) -> PipelineStorage:
    return PipelineStorage(
        Database(spark, f"{path}/tables"),
        BackupStore(spark, f"{path}/backups"),
        Database(spark, f"{path}/logs"),
    )


def run_day(
    spark: SparkSession,
    feed_folder: str,
    location: str,
    run_date: date,
    *,
    screen: bool = False,
    after_step: Callable[[str], None] = lambda step: _log.info(
        "finished step: %s", step
    ),
) -> DayResult:
    """Run the pipeline for one day, logging each step's results and stopping at the first failure.

    After a dimension rollback, the rolled-back days can be rerun. The snapshot already contains them, so the
    snapshot and those days' backups are left unchanged until the dimension catches up.

    Args:
        feed_folder: Feed root, with the day's CSV files in `feed_date=yyyy-MM-dd` or at the path in its manifest.
        location: Root folder for the tables, backups and run log.
        screen: Quarantine records that would fail the load or the data tests, instead of failing the run.
        after_step: Called with the name of each completed step: load, dimension, tests, snapshot, gate, publish.
    """
    database, backups, logs = open_storage(spark, location)
    if late_reason := _get_late_load_reason(database.state(), run_date):
        return DayResult(run_date, LOAD_FAILED, 0, problem=late_reason)

    log = RunLog(run_date)
    try:
        with database.transaction() as txn, malformed_files_as_load_errors():
            extract_df = ingest.read_records(
                spark, handoff.find_extract(spark, feed_folder, run_date), run_date
            )
            if has_rows := _load_extract(txn, extract_df, log, screen):
                after_step("load")
                _update_history_tables(txn, log, screen, after_step)
    except (LoadError, QualityError) as error:
        log.mark_stopped()
        log.store(logs)
        status = LOAD_FAILED if isinstance(error, LoadError) else CHECK_FAILED
        return DayResult(run_date, status, log.n_records, problem=str(error))
    database.reclaim()
    if not has_rows:
        log.store(logs)
        return DayResult(
            run_date, SKIPPED, log.n_records, problem="no record was admitted"
        )
    after_step("publish")

    if _snapshot_is_ahead(txn, run_date):
        log.store(logs)
        return DayResult(run_date, OK, log.n_records)
    run_concurrently(
        spark, lambda: backups.take(database, run_date), lambda: log.store(logs)
    )
    return DayResult(run_date, OK, log.n_records, backup_name(run_date))


def _get_late_load_reason(state: State, run_date: date) -> str | None:
    load = run_time(run_date)
    last_load = backlog.get_last_applied_load(state, DIMENSION_TABLE)
    if last_load and load < last_load:
        return f"the tables already hold the load of {last_load}; restore a backup to run {run_date}"
    if _snapshot_is_ahead(state, run_date) and load not in backlog.get_applied_loads(
        state.progress, SNAPSHOT_TABLE
    ):
        return f"the snapshot has passed {run_date} without it; restore a backup to run that day"
    return None


def _snapshot_is_ahead(state: State, run_date: date) -> bool:
    last_load = backlog.get_last_applied_load(state, SNAPSHOT_TABLE)
    return last_load is not None and last_load > run_time(run_date)


def _load_extract(
    txn: Transaction, extract_df: DataFrame, log: RunLog, screen: bool
) -> bool:
    """Profile the extract and overwrite the raw table. Returns whether there are rows to process."""
    if screen:
        profile, n_accepted = ingest.load_screened(
            txn, extract_df, label=str(log.run_date)
        )
        log.note("extract", profile)
        log.note("load", {"refused": log.n_records - n_accepted})
        return n_accepted > 0

    load_result = ingest.write_raw(txn, extract_df)
    log.note("extract", load_result.profile)
    log.expect_none(
        "load", "untypable", load_result.n_untypable, load_result.typing_error()
    )
    load_result.require_whole()
    # Staging drops rows whose price overflows, and no downstream test could detect that data loss.
    log.expect_none(
        "stage",
        "too_large",
        load_result.n_too_large,
        QualityError("a price is too large to be staged"),
    )
    return True


def _update_history_tables(
    txn: Transaction, log: RunLog, screen: bool, after_step: Callable[[str], None]
) -> None:
    raw_df = txn.read(RAW_TABLE)
    load = run_time(log.run_date)
    staged_df = staging.stage(raw_df)
    n_quarantined = 0
    if dimension.is_initial_load(txn, load):
        dimension.create_dimension(txn, staged_df, first_load=load)
    else:
        spec = _SCREENED_DIMENSION if screen else DIMENSION
        n_quarantined = dimension.merge_load(
            txn, staging.latest_rows(staged_df), spec, label=str(log.run_date)
        )
        backlog.mark_loads_applied(txn, DIMENSION_TABLE, [load])
    if screen:
        log.note("dimension", {"withheld": n_quarantined})
    else:
        collision_error = QualityError(
            f"{n_quarantined} changes start at the same instant as a stored version"
        )
        log.expect_none("dimension", "withheld", n_quarantined, collision_error)
    after_step("dimension")

    def update_snapshot() -> None:
        if not _snapshot_is_ahead(txn, log.run_date):
            snapshot.merge_loads(txn, staged_df, [load])

    # Safe to run concurrently: the checks do not read the snapshot, and it is not published if they fail.
    dimension_df = txn.read(DIMENSION_TABLE)
    (tests, gate), _ = run_concurrently(
        txn.spark, lambda: run_tests_and_gate(raw_df, dimension_df), update_snapshot
    )
    log.add("test", tests.lines)
    tests.raise_on_failure()
    after_step("tests")
    after_step("snapshot")
    log.add(
        "gate",
        [(check.check_name, check.observed, check.status) for check in gate.lines],
    )
    gate.raise_on_failure()
    after_step("gate")
