"""Queries that read, cast, profile and load the feed."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfline.errors import LoadError
from shelfline.jobs import handoff, ingest
from shelfline.operators import coercion, profiling
from shelfline.plans.workbench import (
    delivered_feed,
    create_scratch_database,
    create_working_copy,
)
from shelfline.products import feed
from shelfline.products.model import FEED_COLUMNS, FEED_SCHEMA, KEY, RAW_TABLE
from shelfline.sources.csv_folders import export_csv, read_typed_csv
from shelfline.sources.parquet import read_table
from shelfline.sources.scratch import create_scratch_folder

_log = logging.getLogger(__name__)


def csv_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract records from the landed files, mapping columns by header name, and write them as standardized CSV."""
    output = create_scratch_folder(spark, "extract") / "records"
    with create_scratch_database(spark).transaction() as txn:
        return ingest.extract_files(
            txn, read_table(spark, data_dir, "feed_files"), output, keep=["file_id"]
        )


def extract_handoff(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the landed files as one extract per day, under `target` if provided, and return the manifest."""
    target = target or create_scratch_folder(spark, "extracts").path
    _log.info(
        "extracts: %s",
        handoff.export_extracts(read_table(spark, data_dir, "feed_files"), target),
    )
    return handoff.open_manifest_store(spark, target).read(handoff.MANIFEST_TABLE)


def csv_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the raw table to CSV and read it back. The files are kept if a new `folder` is provided."""
    raw = read_table(spark, data_dir, "raw_products").select(*FEED_COLUMNS)
    return read_typed_csv(spark, export_csv(raw, folder), raw.schema)


def raw_truncate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate and reload the raw table from each daily extract. A failed load leaves the table unchanged."""
    database = create_working_copy(spark, data_dir, RAW_TABLE)
    with delivered_feed(spark, data_dir) as (feed_folder, days):
        for day in days:
            try:
                with database.transaction() as txn:
                    ingest.load_raw(txn, ingest.read_extract(spark, feed_folder, day))
            except LoadError as error:
                _log.error("the load of %s failed: %s", day, error)
    database.reclaim()
    return database.read(RAW_TABLE)


def typed_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all extracts to the feed schema, quarantining records that fail to cast."""
    with create_scratch_database(spark).transaction() as txn:
        return ingest.cast_records(txn, read_table(spark, data_dir, "product_feed"))


def feed_type_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the uncastable values that would fail a load, by day and column, for the supplier to fix."""
    return coercion.count_cast_failures(
        read_table(spark, data_dir, "product_feed"), FEED_SCHEMA, by=["feed_date"]
    )


def feed_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the landed files for schema drift and duplicate deliveries."""
    return feed.audit_headers(read_table(spark, data_dir, "feed_files"))


def load_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the records in the landed files against the rows loaded into the archive table, per day."""
    files = read_table(spark, data_dir, "feed_files")
    database = create_scratch_database(spark)
    with database.transaction() as txn:
        records = ingest.archive_files(txn, files)
    return ingest.reconcile_archive(
        files, records, database.read(ingest.ARCHIVE_TABLE)
    ).report


def feed_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's valid records, and its quarantined records by reason."""
    screened = feed.screen(read_table(spark, data_dir, "product_feed"))
    with create_scratch_database(spark).transaction() as txn:
        ingest.store_screened(txn, screened)
    return feed.count_verdicts(screened)


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and columns of each daily extract."""
    records = read_table(spark, data_dir, "product_feed")
    return profiling.shape(records, "feed_date", records.drop("feed_date").columns)


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column in each daily extract."""
    return profiling.profile_missing_values(
        read_table(spark, data_dir, "product_feed"), "feed_date", FEED_COLUMNS
    )


def profile_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate product ids and exact duplicate rows in each load."""
    return profiling.profile_duplicates(
        read_table(spark, data_dir, "raw_loads"), "loaded_at", KEY
    )
