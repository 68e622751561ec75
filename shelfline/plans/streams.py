"""Queries that replay archived tables through the streaming jobs in micro-batches and return each job's output table."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelfline.jobs import event_time, latest
from shelfline.jobs.ingest import ARCHIVE_TABLE
from shelfline.operators.scd2 import build_initial_versions
from shelfline.operators.snapshot import empty_snapshot
from shelfline.plans.workbench import create_scratch_database
from shelfline.products.model import (
    DIMENSION,
    DIMENSION_TABLE,
    SNAPSHOT,
    SNAPSHOT_TABLE,
)
from shelfline.products.staging import stage
from shelfline.sources.database import Database, State
from shelfline.sources.parquet import read_table
from shelfline.streaming import files, monitors, tables
from shelfline.streaming.replay import (
    replay,
    assign_batches_by_hash,
    assign_batches_by_load,
)

N_BATCHES = 3

_StreamJob = Callable[[DataFrame, Database], DataStreamWriter]


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw archive after ingesting the typed records of each distinct landed file exactly once."""
    landed_files = read_table(spark, data_dir, "feed_files")
    return _run(
        landed_files, assign_batches_by_hash(N_BATCHES, "file_id"), files.ingest_files
    ).read(ARCHIVE_TABLE)


def stream_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each product from a stream with late and duplicate raw rows."""
    return latest.get_latest_records(
        _run_out_of_order(spark, data_dir, tables.maintain_newest)
    )


def stream_late_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event-time history, by update time, from raw rows that arrive out of order."""
    return event_time.history(
        _run_out_of_order(spark, data_dir, tables.maintain_event_time_history)
    )


def stream_quality_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming and invalid rows by the hour they were scraped."""
    return _run_out_of_order(spark, data_dir, monitors.watch_quality).read(
        monitors.HOURLY_QUALITY_TABLE
    )


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per incoming price that deviates from the dimension's current price beyond the threshold."""
    dimension = read_table(spark, data_dir, "dim_products")
    state = _run_out_of_order(
        spark,
        data_dir,
        lambda raw, database: monitors.monitor_prices(raw, dimension, database),
    )
    return state.read(monitors.PRICE_ALERTS_TABLE)


def stream_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD2 dimension incrementally from an empty table as complete loads arrive."""
    raw = read_table(spark, data_dir, "raw_loads")
    state = _run(raw, assign_batches_by_load(raw, N_BATCHES), tables.maintain_dimension)
    return state.read_or_empty(
        DIMENSION_TABLE, like=build_initial_versions(stage(raw), DIMENSION)
    )


def stream_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the timestamp snapshot incrementally from an empty table as complete loads arrive."""
    raw = read_table(spark, data_dir, "raw_loads")
    state = _run(raw, assign_batches_by_load(raw, N_BATCHES), tables.maintain_snapshot)
    return state.read_or_empty(
        SNAPSHOT_TABLE, like=empty_snapshot(stage(raw), SNAPSHOT)
    )


def _run_out_of_order(spark: SparkSession, data_dir: str, job: _StreamJob) -> State:
    """Run a job on `raw_loads`, with every load split across all micro-batches."""
    raw = read_table(spark, data_dir, "raw_loads")
    return _run(raw, assign_batches_by_hash(N_BATCHES, "loaded_at", "row_index"), job)


def _run(rows: DataFrame, batch_id: Column, job: _StreamJob) -> State:
    database = create_scratch_database(rows.sparkSession)
    replay(rows, batch_id, lambda stream: job(stream, database))
    return database.state()
