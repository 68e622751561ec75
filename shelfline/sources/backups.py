"""Daily full backups of a database."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfline.errors import StorageError
from shelfline.sources.copying import copy_tables
from shelfline.sources.database import Database, Transaction

RETENTION_DAYS = 7


def backup_name(backup_date: date) -> str:
    """Return the backup name for a date, formatted as yyyyMMdd."""
    return f"{backup_date.year:04d}{backup_date.month:02d}{backup_date.day:02d}"


class BackupStore:
    """Manages the backups under one folder. Backups share no files with the source database."""

    def __init__(self, spark: SparkSession, location: str):
        self.store = Database(spark, location)

    def names(self) -> list[str]:
        """Return the names of completed backups, oldest first."""
        return sorted(self.store.state().progress)

    def progress_by_day(self) -> dict[date, dict]:
        """Return the job progress recorded in each completed backup, keyed by backup date."""
        return {
            date.fromisoformat(name): progress
            for name, progress in self.store.state().progress.items()
        }

    def read(self, backup_date: date) -> dict[str, DataFrame]:
        """Return the tables in the given date's backup, keyed by table name."""
        state = self.store.state()
        name = backup_name(backup_date)
        if name not in state.progress:
            raise StorageError(f"there is no backup {name} in {self.store.root.path}")
        return {
            table.removeprefix(f"{name}."): state.read(table)
            for table in state.names(f"{name}.")
        }

    def take(self, database: Database, backup_date: date) -> dict[str, int]:
        """Back up a database's tables and job progress, and return the row counts."""
        source = database.state()
        return self.write(
            backup_date,
            {table: source.read(table) for table in source.names()},
            source.progress,
        )

    def write(
        self,
        backup_date: date,
        tables: Mapping[str, DataFrame],
        progress: dict | None = None,
    ) -> dict[str, int]:
        """Atomically create or replace the given date's backup, and return the verified row counts."""
        name = backup_name(backup_date)
        with self.store.transaction() as txn:
            _drop_backup(txn, name)
            row_counts = copy_tables(
                txn, {f"{name}.{table}": df for table, df in tables.items()}
            )
            txn.progress[name] = progress or {}
        self.store.reclaim()
        return {table: row_counts[f"{name}.{table}"] for table in tables}

    def restore(self, backup_date: date, database: Database) -> dict[str, int]:
        """Restore a database's tables and job progress from a backup, and return the row counts.

        All restored tables are verified against the backup by checksum before any of them is committed.
        """
        tables = self.read(backup_date)
        with database.transaction() as txn:
            txn.clear()
            txn.progress = self.store.state().progress[backup_name(backup_date)]
            return copy_tables(txn, tables, checksum=True)

    def rotate(
        self, backup_date: date, retention_days: int = RETENTION_DAYS
    ) -> list[str]:
        """Drop backups dated at least `retention_days` before `backup_date`, and return their names.

        Nothing is dropped unless the backup for `backup_date` is complete. A dropped backup's files are
        deleted only if this instance wrote them; the rest are listed by `store.unused_folders()`.
        """
        if retention_days < 1:
            raise ValueError("backups must be kept for at least one day")
        names = self.names()
        if backup_name(backup_date) not in names:
            raise StorageError(
                f"old backups stay until the backup {backup_name(backup_date)} is complete"
            )
        expired = [
            name
            for name in names
            if name <= backup_name(backup_date - timedelta(days=retention_days))
        ]
        if expired:
            with self.store.transaction() as txn:
                for name in expired:
                    _drop_backup(txn, name)
            self.store.reclaim()
        return expired


def _drop_backup(txn: Transaction, name: str) -> None:
    txn.progress.pop(name, None)
    txn.clear(prefix=f"{name}.")
