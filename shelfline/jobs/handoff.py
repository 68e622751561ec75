"""Export landed files as one normalized extract per day, with a manifest that the daily job uses to locate them."""

from collections.abc import Mapping
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.errors import LoadError
from shelfline.jobs import ingest
from shelfline.products.model import FEED_COLUMNS
from shelfline.sources.concurrency import run_concurrently
from shelfline.sources.csv_folders import csv_writer, read_csv
from shelfline.sources.csv_text import PROBLEM_COLUMN, TEXT_COLUMN
from shelfline.sources.database import Database
from shelfline.sources.folders import Folder
from shelfline.sources.parquet import read_folders, create_report_df, write_partitioned
from shelfline.sources.scratch import create_scratch_folder

MANIFEST_TABLE = "handoff.manifest"

_MANIFEST_SCHEMA = "feed_date date, folder string, n_files bigint, n_records bigint"


class Extract(NamedTuple):
    """The path of a daily extract and its record count, verified by reading it back."""

    path: str
    n_records: int


def open_manifest_store(spark: SparkSession, target: str) -> Database:
    """Open the database under the export's target folder that holds the manifest and quarantined unreadable input."""
    return Database(spark, f"{target}/manifest")


def export_extracts(
    files: DataFrame, target: str, aliases: Mapping[str, str] | None = None
) -> dict[date, Extract]:
    """Deduplicate each day's files, write their records to `<target>/yyyyMMdd`, and return the extracts by date.

    `files` must contain every file for the dates it covers. The export is idempotent: it appends only missing records
    and deletes nothing, so it can be rerun after an interruption or when late files arrive. The manifest is updated
    only after every extract has been read back and its record count verified.
    """
    spark = files.sparkSession
    feed_dates = [
        row.feed_date for row in files.select("feed_date").dropna().distinct().collect()
    ]
    unique_files = files.withColumn("digest", F.sha2(TEXT_COLUMN, 256)).dropDuplicates(
        ["file_name", "feed_date", "digest"]
    )
    parsed = ingest.parse_files(
        unique_files.filter(F.isnotnull("feed_date")), ["digest"], aliases
    )
    records = parsed.filter(F.isnull(PROBLEM_COLUMN))
    daily_counts = (
        records.groupBy("feed_date")
        .agg(F.count_distinct("file_name", "digest"), F.count("*"))
        .collect()
    )
    manifest_rows = {day: (day, None, 0, 0) for day in feed_dates} | {
        day: (day, _folder_name(day), *counts) for day, *counts in daily_counts
    }
    extracts = {
        day: Extract(Folder(spark, f"{target}/{_folder_name(day)}").path, n_records)
        for day, _, n_records in daily_counts
    }

    with create_scratch_folder(spark, "days") as scratch:
        feed_records = records.select("feed_date", *FEED_COLUMNS)
        partitions = write_partitioned(
            feed_records, F.col("feed_date").cast("string"), scratch
        )

        def export_partition(day: date) -> None:
            df = read_folders(
                spark, [f"{scratch.path}/{partitions[str(day)]}"], feed_records.schema
            )
            _finalize_extract(extracts[day], df.drop("feed_date"))

        run_concurrently(spark, *[partial(export_partition, day) for day in extracts])

    with open_manifest_store(spark, target).transaction() as changes:
        is_other_date = ~F.col("feed_date").isin(feed_dates)
        for table, df in (
            (
                MANIFEST_TABLE,
                create_report_df(spark, manifest_rows.values(), _MANIFEST_SCHEMA),
            ),
            (ingest.UNREADABLE_TABLE, ingest.unreadable_input(parsed)),
        ):
            changes.replace(
                table,
                df.unionByName(
                    changes.read_or_empty(table, like=df).filter(is_other_date)
                ),
            )
    return extracts


def _folder_name(day: date) -> str:
    return day.isoformat().replace("-", "")


def _finalize_extract(extract: Extract, records: DataFrame) -> None:
    spark = records.sparkSession
    if Folder(spark, extract.path).names():
        records = records.exceptAll(read_csv(spark, extract.path, FEED_COLUMNS))
    csv_writer(records).mode("append").save(extract.path)
    if (
        n_read := read_csv(spark, extract.path, FEED_COLUMNS).count()
    ) != extract.n_records:
        raise LoadError(
            f"{extract.path} holds {n_read} records, but the day's files give {extract.n_records}"
        )


def find_extract(spark: SparkSession, feed_folder: str, day: date) -> str:
    """Return a day's extract path from the manifest in `feed_folder`, falling back to `feed_date=yyyy-MM-dd`."""
    state = open_manifest_store(spark, feed_folder).state()
    entry = (
        MANIFEST_TABLE in state
        and state.read(MANIFEST_TABLE).filter(F.col("feed_date") == day).first()
    )
    return (
        f"{feed_folder}/{entry.folder}"
        if entry and entry.folder
        else ingest.get_partition_path(feed_folder, day)
    )
