"""Log the results of each step of a daily run. The log is stored separately so that failed runs are recorded too."""

import logging
from collections.abc import Iterable, Mapping
from datetime import date
from typing import NamedTuple

from shelfline.operators.checks import FAIL, PASS
from shelfline.operators.gate import ERROR
from shelfline.sources.database import Database
from shelfline.sources.parquet import create_report_df

RUN_LOG_TABLE = "monitoring.run_log"
RUN_LOG_SCHEMA = (
    "feed_date date, step string, item string, observed bigint, status string"
)

_log = logging.getLogger(__name__)


class RunLogEntry(NamedTuple):
    """A single metric or check result in the run log."""

    step: str
    item: str
    observed: int | None
    status: str


class RunLog:
    """The log entries for one daily run, in step order."""

    def __init__(self, run_date: date):
        self.run_date = run_date
        self.findings: list[RunLogEntry] = []

    @property
    def n_records(self) -> int:
        """The extract's record count, or 0 if it could not be read."""
        return next(
            (entry.observed for entry in self.findings if entry.item == "records"), 0
        )

    def note(self, step: str, counts: Mapping[str, int]) -> None:
        """Record informational counts."""
        _log.info("%s of %s: %s", step, self.run_date, counts)
        self.add(step, ((item, count, PASS) for item, count in counts.items()))

    def expect_none(self, step: str, item: str, count: int, error: Exception) -> None:
        """Record a count and raise `error` if it is nonzero."""
        self.add(step, [(item, count, FAIL if count else PASS)])
        if count:
            raise error

    def add(self, step: str, entries: Iterable[tuple[str, int | None, str]]) -> None:
        """Append `(item, observed, status)` entries for a step."""
        self.findings += [RunLogEntry(step, *entry) for entry in entries]

    def mark_stopped(self) -> None:
        """Record a failure if none is logged yet, for runs aborted without a failing count (e.g. a missing file)."""
        if not any(entry.status in (FAIL, ERROR) for entry in self.findings):
            self.add("load", [("stopped", None, FAIL)])

    def store(self, log_database: Database) -> None:
        """Write the entries, overwriting those from earlier runs for the same date."""
        log_df = create_report_df(
            log_database.spark,
            [(self.run_date, *entry) for entry in self.findings],
            RUN_LOG_SCHEMA,
        )
        with log_database.transaction() as changes:
            changes.append(RUN_LOG_TABLE, log_df.coalesce(1), label=str(self.run_date))
        log_database.reclaim()
