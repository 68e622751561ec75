"""Backups, restores, development environments and point-in-time copies."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.jobs import backlog, copies, dimension, snapshot
from shelfline.operators.dedupe import compare_tables
from shelfline.plans.workbench import (
    create_scratch_database,
    unqualified_name,
    create_working_copy,
)
from shelfline.products.loads import get_last_load_time, get_load_times
from shelfline.products.model import DIMENSION_TABLE, KEY, MAIN_TABLES, RAW_TABLE
from shelfline.products.staging import latest_rows, stage
from shelfline.sources.backups import BackupStore, backup_name
from shelfline.sources.database import Database
from shelfline.sources.parquet import read_table, create_report_df
from shelfline.sources.scratch import create_scratch_folder

_GATED_BACKUPS = "candidate string, table_name string, n_errors bigint, n_warnings bigint, backup_name string, n_rows bigint"

# Fallback date for naming a backup when the raw table is empty and there is no load date.
_NO_LOAD_DATE = date(1970, 1, 1)


def backup_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome of a quality-gated backup, both for the tables as stored and with the dimension repaired."""
    candidates = {
        name: create_working_copy(spark, data_dir, *MAIN_TABLES)
        for name in ("stored", "repaired")
    }
    with candidates["repaired"].transaction() as txn:
        dimension.repair(txn)
    load_date = _get_load_date(candidates["stored"])

    report_rows = []
    for candidate, database in candidates.items():
        validation, row_counts = copies.validate_and_back_up(
            database, _create_scratch_backups(spark), load_date
        )
        outcome = (
            len(validation.failures),
            len(validation.warnings),
            backup_name(load_date) if validation.passed else None,
        )
        report_rows += [
            (candidate, unqualified_name(table), *outcome, row_counts.get(table))
            for table in MAIN_TABLES
        ]
    return create_report_df(spark, report_rows, _GATED_BACKUPS)


def backup_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up, apply the pending load, then report how restoring the backup changes each table."""
    database = create_working_copy(spark, data_dir, *MAIN_TABLES)
    backups = _create_scratch_backups(spark)
    load_date = _get_load_date(database)
    backups.take(database, load_date)
    with database.transaction() as txn:
        raw_df = txn.read(RAW_TABLE)
        dimension.merge_load(txn, latest_rows(stage(raw_df)))
        snapshot.merge_raw_table(txn, raw_df)

    before = database.state()
    backups.restore(load_date, database)
    after = database.state()
    report_dfs = [
        compare_tables(before.read(table), after.read(table)).select(
            F.lit(unqualified_name(table)).alias("table_name"), "*"
        )
        for table in MAIN_TABLES
    ]
    return reduce(DataFrame.union, report_dfs)


def backup_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the backup for each daily load and the date on which the retention policy dropped it."""
    raw_df = read_table(spark, data_dir, "raw_loads")
    last_load_by_date = {
        load_time.date(): load_time for load_time in get_load_times(raw_df)
    }
    backups, row_counts, dropped_on = _create_scratch_backups(spark), {}, {}
    for load_time, load_df in backlog.iter_loads(
        raw_df, list(last_load_by_date.values())
    ):
        load_date = load_time.date()
        row_counts[backup_name(load_date)] = backups.write(
            load_date, {RAW_TABLE: load_df}
        )[RAW_TABLE]
        dropped_on |= dict.fromkeys(backups.rotate(load_date), load_date)
    report_rows = [
        (name, count, dropped_on.get(name)) for name, count in row_counts.items()
    ]
    return create_report_df(
        spark, report_rows, "backup_name string, n_rows bigint, dropped_on date"
    )


def env_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row and product counts per table for production and two copies, after a trial load in the dev copy."""
    prod = create_working_copy(spark, data_dir, *MAIN_TABLES)
    dev = create_scratch_database(spark)
    prototype = create_scratch_database(spark)
    environments = {
        "prod": (prod, MAIN_TABLES),
        "dev": (dev, copies.copy_environment(prod, dev)),
        "prototype": (
            prototype,
            copies.copy_environment(prod, prototype, layers=["core"]),
        ),
    }
    with dev.transaction() as txn:
        dimension.merge_load(txn, latest_rows(stage(txn.read(RAW_TABLE))))

    count_dfs = [
        database.read(table).agg(
            F.lit(environment).alias("environment"),
            F.lit(copies.get_layer(table)).alias("layer"),
            F.lit(unqualified_name(table)).alias("table_name"),
            F.count("*").alias("n_rows"),
            F.count_distinct(KEY).alias("n_products"),
        )
        for environment, (database, table_names) in environments.items()
        for table in table_names
    ]
    return reduce(DataFrame.union, count_dfs)


def point_in_time_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the dimension as of each of the `restore_points` and return the union of the copies."""
    database = create_working_copy(spark, data_dir, DIMENSION_TABLE)
    with database.transaction() as txn:
        copies.copy_points_in_time(txn, read_table(spark, data_dir, "restore_points"))
    state = database.state()
    empty_df = (
        state.read(DIMENSION_TABLE)
        .select(F.lit(None).cast("bigint").alias("point_id"), "*")
        .limit(0)
    )
    return reduce(
        DataFrame.union,
        map(state.read, state.names(f"{copies.POINT_IN_TIME_LAYER}.")),
        empty_df,
    )


def _create_scratch_backups(spark: SparkSession) -> BackupStore:
    return BackupStore(spark, create_scratch_folder(spark, "backups").path)


def _get_load_date(database: Database) -> date:
    load_time = get_last_load_time(database.read(RAW_TABLE))
    return load_time.date() if load_time else _NO_LOAD_DATE
