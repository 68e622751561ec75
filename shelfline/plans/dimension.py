"""Queries that build and update the SCD Type 2 product dimension."""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.instants import instant
from shelfline.jobs import dimension, late_loads, snapshot
from shelfline.operators import history, scd2
from shelfline.operators.scd2 import DimensionSpec
from shelfline.plans.workbench import (
    create_scratch_database,
    read_deduplicated_load,
    read_staged_load,
    create_working_copy,
)
from shelfline.products import audits, rebuild
from shelfline.products.loads import get_load_times
from shelfline.products.model import DIMENSION, DIMENSION_TABLE, SNAPSHOT_TABLE
from shelfline.products.staging import stage
from shelfline.sources.backups import BackupStore
from shelfline.sources.parquet import read_table
from shelfline.sources.scratch import materialize, create_scratch_folder

ROLLBACK_INSTANT = datetime(2024, 2, 15)
AUDIT_INSTANT = datetime(2024, 3, 6)
LATE_LOAD = datetime(2024, 3, 5, 12)


def scd2_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial dimension from the pending load."""
    database = create_scratch_database(spark)
    with database.transaction() as txn:
        dimension.create_dimension(txn, read_staged_load(spark, data_dir))
    return database.read(DIMENSION_TABLE)


def scd2_incremental(
    spark: SparkSession, data_dir: str, spec: DimensionSpec = DIMENSION
) -> DataFrame:
    """Merge the pending load into the dimension, closing changed versions, inserting new ones and keeping history."""
    database = create_working_copy(spark, data_dir, DIMENSION_TABLE)
    with database.transaction() as txn:
        dimension.merge_load(txn, read_deduplicated_load(spark, data_dir), spec)
    return database.read(DIMENSION_TABLE)


def scd2_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a null-safe incremental merge: a tracked value changing to or from null also creates a version."""
    return scd2_incremental(spark, data_dir, replace(DIMENSION, null_safe=True))


def append_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge with `sku` and `gtin13` added to the model and `url` removed. Schema evolution never drops a column."""
    return scd2_incremental(
        spark,
        data_dir,
        DIMENSION.with_columns(added=["sku", "gtin13"], removed=["url"]),
    )


def change_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the pending load by classifying each staged row as an insert, an update or unchanged."""
    return scd2.classify_changes(
        read_table(spark, data_dir, "dim_products"),
        read_staged_load(spark, data_dir),
        DIMENSION,
    )


def scd2_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change set for the pending load: closed, new and carried-forward versions."""
    existing = read_table(spark, data_dir, "dim_products")
    plan = materialize(
        scd2.plan_load(existing, read_deduplicated_load(spark, data_dir), DIMENSION)
    )
    return scd2.build_change_set(scd2.current_versions(existing), plan, DIMENSION)


def scd2_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products whose pending rows would cause merge conflicts, with the conflict type."""
    return audits.find_merge_conflicts(
        read_table(spark, data_dir, "dim_products"), read_staged_load(spark, data_dir)
    )


def scd2_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the dimension from the load backlog, with the same result as sequential daily runs."""
    database = create_working_copy(spark, data_dir, DIMENSION_TABLE)
    dimension.catch_up(database, read_table(spark, data_dir, "raw_loads"))
    return database.read(DIMENSION_TABLE)


def late_load_replay(
    spark: SparkSession, data_dir: str, late_load: datetime = LATE_LOAD
) -> DataFrame:
    """Return the corrections to both history tables from replaying a load that arrives after all the others."""
    raw = read_table(spark, data_dir, "raw_loads")
    database = create_working_copy(spark, data_dir, DIMENSION_TABLE, SNAPSHOT_TABLE)
    with create_scratch_folder(spark, "backups") as folder:
        backups = BackupStore(spark, folder.path)
        on_time_loads = raw.filter(F.col("loaded_at") != instant(late_load))
        backups.take(
            database,
            min(get_load_times(raw), default=late_load).date() - timedelta(days=1),
        )
        dimension.catch_up(database, on_time_loads)
        snapshot.catch_up(database, on_time_loads)
        state_before_replay = database.state()
        late_loads.replay_late_loads(database, backups, raw)
    return late_loads.diff_history_tables(state_before_replay, database.state())


def scd2_bitemporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a bitemporal dimension from all loads, recording which load opened and closed each version."""
    raw = read_table(spark, data_dir, "raw_loads")
    database = create_scratch_database(spark)
    spec = DIMENSION.bitemporal()
    dimension.catch_up(database, raw, spec)
    return database.state().read_or_empty(
        DIMENSION_TABLE, like=scd2.build_initial_versions(stage(raw), spec)
    )


def scd2_as_stored(
    spark: SparkSession, data_dir: str, moment: datetime = AUDIT_INSTANT
) -> DataFrame:
    """Return the bitemporal dimension as of system time `moment`, before corrections from later loads."""
    return scd2.get_dimension_as_of_load(
        scd2_bitemporal(spark, data_dir), instant(moment)
    )


def scd2_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully rebuild the dimension from all loads, in load order."""
    database = create_scratch_database(spark)
    with database.transaction() as txn:
        dimension.rebuild_dimension(txn, read_table(spark, data_dir, "raw_loads"))
    return database.read(DIMENSION_TABLE)


def scd2_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension from all loads by event time (`updated_at`) instead of load time."""
    return rebuild.rebuild_by_update_time(
        stage(read_table(spark, data_dir, "raw_loads"))
    )


def scd2_user_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the SCD2 logic to user events, versioning each user's last event type per day."""
    events = read_table(spark, data_dir, "events").select(
        "user_id", "ts", "event_id", "event_type"
    )
    states = history.build_daily_history(
        events, key="user_id", time="ts", tracked=["event_type"], tie_break=["event_id"]
    )
    return states.drop("ts", "event_id")


def scd2_rollback(
    spark: SparkSession, data_dir: str, moment: datetime = ROLLBACK_INSTANT
) -> DataFrame:
    """Roll the dimension back to `moment` without using a backup."""
    database = create_working_copy(spark, data_dir, DIMENSION_TABLE)
    with database.transaction() as txn:
        dimension.roll_back(txn, moment)
    return database.read(DIMENSION_TABLE)


def scd2_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the dimension so that it passes its data quality checks."""
    database = create_working_copy(spark, data_dir, DIMENSION_TABLE)
    with database.transaction() as txn:
        dimension.repair(txn)
    return database.read(DIMENSION_TABLE)
