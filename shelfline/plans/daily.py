"""Queries that run the daily job over every `product_feed` extract, starting from an empty database."""

from contextlib import suppress
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.jobs.daily import OK, open_storage, run_day
from shelfline.jobs.ingest import get_partition_path
from shelfline.jobs.repricing import reprice_extract
from shelfline.jobs.run_log import RUN_LOG_SCHEMA, RUN_LOG_TABLE
from shelfline.operators.scd2 import build_initial_versions
from shelfline.operators.snapshot import empty_snapshot
from shelfline.plans.workbench import delivered_feed
from shelfline.products.assortment import union_histories
from shelfline.products.model import (
    DIMENSION,
    DIMENSION_TABLE,
    FEED_COLUMNS,
    RAW_SCHEMA,
    SNAPSHOT,
    SNAPSHOT_TABLE,
)
from shelfline.products.staging import stage
from shelfline.sources.csv_folders import csv_writer
from shelfline.sources.parquet import read_table, create_report_df
from shelfline.sources.scratch import create_scratch_folder

REPRICED_DAY = date(2024, 3, 12)

_DAY_SUMMARY = (
    "feed_date date, n_records bigint, status string, dim_rows bigint, dim_current bigint, "
    "snapshot_rows bigint, snapshot_open bigint, backup_name string"
)


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per day with the run status, the resulting published row counts and the backup name."""
    location = create_scratch_folder(spark, "daily").path
    summary_rows, row_counts = [], (0, 0, 0, 0)
    with delivered_feed(spark, data_dir) as (feed_folder, days):
        for day in days:
            result = run_day(spark, feed_folder, location, day)
            if result.status == OK:
                row_counts = _count_history_rows(
                    *_read_published_histories(spark, location)
                )
            summary_rows.append(
                (day, result.n_records, result.status, *row_counts, result.backup_name)
            )
    return create_report_df(spark, summary_rows, _DAY_SUMMARY)


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both history tables after simulated crash recovery. They must match those of uninterrupted runs.

    Each run crashes between the dimension and snapshot steps and is restarted. The last successful day is rerun.
    """
    location = create_scratch_folder(spark, "daily").path
    last_successful_day = None
    with delivered_feed(spark, data_dir) as (feed_folder, days):
        for day in days:
            with suppress(_SimulatedCrash):
                run_day(
                    spark, feed_folder, location, day, after_step=_crash_after_dimension
                )
            if run_day(spark, feed_folder, location, day).status == OK:
                last_successful_day = day
        if last_successful_day:
            run_day(spark, feed_folder, location, last_successful_day)
    return _read_published_versions(spark, location)


def daily_run_screened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension after all daily runs, quarantining invalid records instead of failing the run."""
    location = create_scratch_folder(spark, "daily").path
    with delivered_feed(spark, data_dir) as (feed_folder, days):
        for day in days:
            run_day(spark, feed_folder, location, day, screen=True).raise_on_failure()
    return _read_published_histories(spark, location)[0]


def daily_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run log: each extract's profile and each step's results, up to the step that stopped the run."""
    location = create_scratch_folder(spark, "daily").path
    with delivered_feed(spark, data_dir) as (feed_folder, days):
        for day in days:
            run_day(spark, feed_folder, location, day)
    empty_log = create_report_df(spark, [], RUN_LOG_SCHEMA)
    return (
        open_storage(spark, location)
        .logs.state()
        .read_or_empty(RUN_LOG_TABLE, like=empty_log)
    )


def reprice_rerun(
    spark: SparkSession,
    data_dir: str,
    day: date = REPRICED_DAY,
    feed_folder: str | None = None,
) -> DataFrame:
    """Return both history tables after two screened runs: an extract of the raw table, then its repriced copy.

    Both extracts are written to `feed_folder`, if provided.
    """
    location = create_scratch_folder(spark, "daily").path
    next_day = day + timedelta(days=1)
    feed_folder = feed_folder or f"{location}/feed"
    csv_writer(read_table(spark, data_dir, "raw_products").select(*FEED_COLUMNS)).save(
        get_partition_path(feed_folder, day)
    )
    reprice_extract(
        read_table(spark, data_dir, "reprice_requests"),
        feed_folder,
        day,
        feed_folder,
        next_day,
    )
    for run_date in (day, next_day):
        run_day(spark, feed_folder, location, run_date, screen=True).raise_on_failure()
    return _read_published_versions(spark, location)


class _SimulatedCrash(BaseException):
    """Simulates a killed process: the run ends without error handling or cleanup."""


def _crash_after_dimension(step: str) -> None:
    if step == "dimension":
        raise _SimulatedCrash


def _read_published_histories(
    spark: SparkSession, location: str
) -> tuple[DataFrame, DataFrame]:
    """Read the dimension and the snapshot. Both are empty until the first successful run."""
    state = open_storage(spark, location).database.state()
    empty_load = stage(create_report_df(spark, [], RAW_SCHEMA))
    return (
        state.read_or_empty(
            DIMENSION_TABLE, like=build_initial_versions(empty_load, DIMENSION)
        ),
        state.read_or_empty(SNAPSHOT_TABLE, like=empty_snapshot(empty_load, SNAPSHOT)),
    )


def _read_published_versions(spark: SparkSession, location: str) -> DataFrame:
    return union_histories(*_read_published_histories(spark, location)).drop(
        "is_current"
    )


def _count_history_rows(dimension: DataFrame, snapshot: DataFrame) -> tuple[int, ...]:
    return (
        *dimension.agg(F.count("*"), F.count_if("is_current")).first(),
        *snapshot.agg(F.count("*"), F.count_if(F.isnull("valid_to"))).first(),
    )
