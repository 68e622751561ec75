"""Ingest extracts into the database."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfline.errors import LoadError
from shelfline.functions.parsing import is_missing
from shelfline.jobs.verdicts import CheckReport
from shelfline.operators.coercion import (
    ORIGINAL,
    CAST_FAILED,
    get_castable_rows,
    untypable_records,
)
from shelfline.products import feed, staging
from shelfline.products.model import (
    FEED_ALIASES,
    FEED_COLUMNS,
    KEY,
    RAW_COLUMNS,
    RAW_TABLE,
)
from shelfline.sources import csv_text
from shelfline.sources.concurrency import run_concurrently
from shelfline.sources.copying import write_verified
from shelfline.sources.csv_folders import csv_writer, read_csv
from shelfline.sources.csv_text import PROBLEM_COLUMN
from shelfline.sources.database import Transaction
from shelfline.sources.folders import Folder
from shelfline.sources.scratch import materialize

ARCHIVE_TABLE = "staging.raw_archive"
ADMITTED_TABLE = "staging.admitted_products"
UNREADABLE_TABLE = "quarantine.unreadable_input"
UNCASTABLE_TABLE = "quarantine.untypable_records"
REJECTED_TABLE = "quarantine.refused_records"
UNSTAGED_TABLE = "quarantine.unstaged_rows"

_DATE_PARTITION_PREFIX = "feed_date="
# Columns that let the supplier identify the source file.
_LINEAGE_COLUMNS = ("file_name", "feed_date")

_log = logging.getLogger(__name__)


def write_daily_extracts(records: DataFrame, feed_folder: Folder) -> list[date]:
    """Write archived string records in the supplier's delivery layout and return the sorted feed dates.

    `feed_folder` must not exist yet. Each date is written as a `feed_date=yyyy-MM-dd` partition of CSV files.
    """
    csv_writer(records).partitionBy("feed_date").save(feed_folder.path)
    return list_feed_dates(feed_folder)


def list_feed_dates(feed_folder: Folder) -> list[date]:
    """Return the sorted dates that have an extract in the feed folder."""
    partition_values = [
        name.removeprefix(_DATE_PARTITION_PREFIX)
        for name in feed_folder.names()
        if name.startswith(_DATE_PARTITION_PREFIX)
    ]
    return [date.fromisoformat(value) for value in partition_values]


def get_partition_path(feed_folder: str, day: date) -> str:
    """Return the path of a date partition in the feed folder."""
    return f"{feed_folder}/{_DATE_PARTITION_PREFIX}{day}"


def read_extract(spark: SparkSession, feed_folder: str, day: date) -> DataFrame:
    """Read the partition at `get_partition_path` using `read_records`."""
    return read_records(spark, get_partition_path(feed_folder, day), day)


def read_records(spark: SparkSession, path: str, day: date) -> DataFrame:
    """Read a day's records as strings, matching columns by header. Raise `LoadError` on a missing extract or column."""
    return read_csv(spark, path, FEED_COLUMNS, FEED_ALIASES).select(
        F.lit(day).alias("feed_date"), "*"
    )


class RawLoadStats(NamedTuple):
    """Metrics collected while writing an extract to the raw table.

    `profile` holds the record count (`records`), missing-value counts (`null.<column>`) and `duplicate_ids`: the
    number of records beyond the first per product. All missing and uncastable ids count as a single product.
    """

    profile: dict[str, int]
    n_untypable: int
    n_too_large: int

    def typing_error(self) -> LoadError:
        """Build the error for a load with cast failures."""
        n_records = self.profile["records"]
        return LoadError(
            f"{self.n_untypable} of {n_records} records hold a value that fits no type",
            n_records,
        )

    def require_whole(self) -> None:
        """Raise `LoadError`, rolling back the write, if the extract is empty or any record failed to cast."""
        if self.n_untypable:
            raise self.typing_error()
        if self.profile["records"] == 0:
            raise LoadError(
                "the extract has no records; loading it would mark every product as vanished"
            )


def write_raw(changes: Transaction, records: DataFrame) -> RawLoadStats:
    """Overwrite the raw table with typed records. Profiling, casting, counting and writing share a single pass."""
    profile_metrics = Observation()
    error_metrics = Observation()
    is_too_large = staging.reject_reason() == staging.PRICE_TOO_LARGE
    error_counts = F.count_if(CAST_FAILED).alias("n_untypable"), F.count_if(
        is_too_large
    ).alias("n_too_large")
    coerced = feed.coerce_feed(
        records.observe(profile_metrics, *_profile_aggregates())
    ).observe(error_metrics, *error_counts)
    write_verified(
        changes, RAW_TABLE, feed.with_validated_ids(coerced).select(*RAW_COLUMNS)
    )
    return RawLoadStats(
        _build_profile(profile_metrics, changes.read(RAW_TABLE)), **error_metrics.get
    )


def load_raw(changes: Transaction, records: DataFrame) -> None:
    """Overwrite the raw table with typed records, failing the whole load if it is empty or any cast fails."""
    write_raw(changes, records).require_whole()


def load_screened(
    changes: Transaction, records: DataFrame, label: str | None = None
) -> tuple[dict[str, int], int]:
    """Quarantine records that fail validation and overwrite the raw table with the accepted records, if any.

    Returns the profile of all records (see `RawLoadStats`) and the accepted record count.
    """
    profile_metrics = Observation()
    validated = feed.screen(records.observe(profile_metrics, *_profile_aggregates()))
    n_accepted = feed.get_accepted_rows(validated).count()
    changes.append(REJECTED_TABLE, feed.refused_records(validated), label)
    if n_accepted:
        write_verified(changes, RAW_TABLE, feed.get_accepted_rows(validated))
    return (
        _build_profile(profile_metrics, feed.with_validated_ids(validated)),
        n_accepted,
    )


def _profile_aggregates() -> list[Column]:
    return [
        F.count("*").alias("records"),
        *[F.count_if(is_missing(name)).alias(name) for name in FEED_COLUMNS],
    ]


def _build_profile(profile_metrics: Observation, typed: DataFrame) -> dict[str, int]:
    counts = profile_metrics.get
    null_counts = {f"null.{name}": counts[name] for name in FEED_COLUMNS}
    n_products = typed.select(KEY).distinct().count()
    return {
        "records": counts["records"],
        **null_counts,
        "duplicate_ids": counts["records"] - n_products,
    }


def store_screened(changes: Transaction, validated: DataFrame) -> None:
    """Write validation results for any number of days: the staged accepted rows and the rejected records."""
    run_concurrently(
        changes.spark,
        lambda: changes.replace(
            ADMITTED_TABLE, staging.stage(feed.get_accepted_rows(validated))
        ),
        lambda: changes.replace(REJECTED_TABLE, feed.refused_records(validated)),
    )


def cast_records(changes: Transaction, records: DataFrame) -> DataFrame:
    """Return successfully cast records as raw rows and quarantine the rest unchanged."""
    coerced = materialize(
        feed.coerce_feed(records).withColumn(
            ORIGINAL, F.when(F.col(CAST_FAILED), F.col(ORIGINAL))
        )
    )
    changes.append(
        UNCASTABLE_TABLE, untypable_records(coerced).select(*records.columns)
    )
    return get_castable_rows(coerced).select(*RAW_COLUMNS)


def quarantine_unstaged(changes: Transaction, raw: DataFrame) -> None:
    """Overwrite the quarantine table with the raw rows that staging silently drops and their rejection reasons."""
    changes.replace(UNSTAGED_TABLE, staging.get_rejected_rows(raw))


def parse_files(
    files: DataFrame, keep: Sequence[str] = (), aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse landed files into records and materialize the result. Only rows with a `problem` retain `record_text`."""
    parsed = csv_text.extract_records(
        files.select(*_LINEAGE_COLUMNS, *keep, csv_text.TEXT_COLUMN),
        FEED_COLUMNS,
        aliases,
    )
    return materialize(
        parsed.withColumn(
            "record_text", F.when(F.isnotnull(PROBLEM_COLUMN), F.col("record_text"))
        )
    )


def extract_files(
    changes: Transaction,
    files: DataFrame,
    output: Folder,
    keep: Sequence[str] = (),
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Normalize landed files with varying headers to one CSV schema in a new folder, and return the records.

    The file-level columns in `keep` are passed through to each record. Rejected files and records are quarantined,
    and their counts are logged.
    """
    parsed = parse_files(files, keep, aliases)
    records = parsed.filter(F.isnull(PROBLEM_COLUMN)).select(*keep, *FEED_COLUMNS)
    run_concurrently(
        changes.spark,
        lambda: csv_writer(records).save(output.path),
        lambda: _quarantine_unreadable(changes, parsed),
    )
    return records


def archive_files(changes: Transaction, files: DataFrame) -> DataFrame:
    """Append typed records from landed files to the raw archive and quarantine unreadable input.

    Returns all records and rejected files, each with its `problem`, if any.
    """
    records = materialize(
        feed.parse_feed_files(files.select(*_LINEAGE_COLUMNS, csv_text.TEXT_COLUMN))
    )
    run_concurrently(
        changes.spark,
        lambda: changes.append(
            ARCHIVE_TABLE,
            records.filter(F.isnull(PROBLEM_COLUMN)).select("file_name", *RAW_COLUMNS),
        ),
        lambda: _quarantine_unreadable(changes, records),
    )
    changes.compact(ARCHIVE_TABLE)
    return records


def reconcile_archive(
    files: DataFrame, records: DataFrame, archive: DataFrame
) -> CheckReport:
    """Reconcile delivered file and record counts against archive row counts for each feed date."""
    problem = F.col(PROBLEM_COLUMN)
    is_record = F.isnotnull("record_number")
    source_counts = records.groupBy("feed_date").agg(
        F.count_if(~is_record).alias("n_refused"),
        F.count_if(is_record).alias("expected"),
        F.count_if(problem == csv_text.TOO_MANY_FIELDS).alias("n_overlong"),
        F.count_if(problem == CAST_FAILED).alias("n_untypable"),
    )
    archive_counts = archive.groupBy(
        F.col("loaded_at").cast("date").alias("feed_date")
    ).agg(F.count("*").alias("actual"))
    report = (
        files.groupBy("feed_date")
        .agg(F.count("*").alias("n_files"))
        .join(source_counts, "feed_date", "left")
        .join(archive_counts, "feed_date", "left")
        .fillna(0)
        .withColumn("ok", F.expr("n_refused = 0 AND actual = expected"))
    )
    return CheckReport(
        "load reconciliation",
        files.sparkSession,
        report.schema,
        report.collect(),
        lambda row: not row.ok,
    )


def unreadable_input(records: DataFrame) -> DataFrame:
    """Return rejected files and records with the details the supplier needs to locate and fix them."""
    return records.filter(F.isnotnull(PROBLEM_COLUMN)).select(
        *_LINEAGE_COLUMNS, "record_number", PROBLEM_COLUMN, "record_text"
    )


def _quarantine_unreadable(changes: Transaction, records: DataFrame) -> None:
    reject_metrics = Observation()
    unreadable = unreadable_input(records).observe(
        reject_metrics,
        F.count_if(F.isnull("record_number")).alias("files"),
        F.count("record_number").alias("records"),
    )
    changes.append(UNREADABLE_TABLE, unreadable)
    changes.compact(UNREADABLE_TABLE)
    if any(reject_metrics.get.values()):
        _log.warning(
            "refused %(files)d files and %(records)d records", reject_metrics.get
        )
