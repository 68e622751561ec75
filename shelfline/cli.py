"""Command-line interface: `python -m shelfline <command>`. Failed jobs exit with 1 so schedulers can detect them."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shelfline.errors import LoadError, ShelflineError
from shelfline.jobs import copies, dimension, handoff, ingest, snapshot, verdicts
from shelfline.jobs.daily import open_storage, run_day
from shelfline.jobs.late_loads import replay_late_loads
from shelfline.jobs.repricing import reprice_extract
from shelfline.plans.listing import all_queries
from shelfline.products.model import DIMENSION_TABLE, FEED_ALIASES, RAW_TABLE
from shelfline.session import build_session
from shelfline.sources.csv_folders import export_csv
from shelfline.sources.csv_text import read_landed_files
from shelfline.sources.folders import Folder

_log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfline").setLevel(logging.INFO)
    try:
        options.command(build_session(), options)
    except ShelflineError as error:
        _log.error("%s", error)
        return 1
    return 0


def _run_extract(spark: SparkSession, options: argparse.Namespace) -> None:
    """Normalize the headers of one day's landed files and write them as that day's extract."""
    files = read_landed_files(spark.read, options.landing).filter(
        F.col("feed_date") == options.date
    )
    output = Folder(spark, ingest.get_partition_path(options.feed, options.date))
    if output.exists():
        raise LoadError(f"{output.path} exists already")
    with open_storage(spark, options.location).database.transaction() as txn:
        ingest.extract_files(txn, files, output, aliases=FEED_ALIASES)


def _run_daily(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load one day's extract, update both history tables, run the quality checks and take a backup."""
    result = run_day(
        spark, options.feed, options.location, options.date, screen=options.screen
    )
    result.raise_on_failure()
    _log.info("%s", result)
    storage = open_storage(spark, options.location)
    if options.keep_days and result.backup_name:
        _log.info(
            "backups taken off the list: %s",
            storage.backups.rotate(options.date, options.keep_days),
        )
    if unused := storage.unused_folders():
        _log.warning(
            "%d folders of earlier processes are unused and still take space; remove these",
            len(unused),
        )
        print(*unused, sep="\n")


def _run_handoff(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export all landed files as one extract per day, with a manifest that `daily` uses to locate them."""
    files = read_landed_files(spark.read, options.landing)
    for feed_date, extract in sorted(
        handoff.export_extracts(files, options.feed, FEED_ALIASES).items()
    ):
        print(feed_date, *extract)


def _run_reprice(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply the requested price increases to a day's extract, write it under another date and print its path."""
    requests = spark.read.parquet(options.requests)
    print(
        reprice_extract(
            requests,
            options.feed,
            options.date,
            options.to or options.feed,
            options.as_date,
        )
    )


def _run_export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export a published table as CSV to a new folder and print its path."""
    target = Folder(spark, options.to)
    if target.exists():
        raise LoadError(f"{target.path} exists already")
    print(
        export_csv(
            open_storage(spark, options.location).database.read(options.table),
            target.path,
        )
    )


def _run_checks(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the data tests and the quality gate on the published tables."""
    state = open_storage(spark, options.location).database.state()
    results = verdicts.run_tests_and_gate(
        state.read(RAW_TABLE), state.read(DIMENSION_TABLE)
    )
    for result in results:
        result.report.show(len(result.lines), truncate=False)
    for result in results:
        result.raise_on_failure()


def _run_backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill both history tables from a Parquet archive of raw loads, skipping loads already applied."""
    (database, backups, _), raw_df = open_storage(
        spark, options.location
    ), spark.read.parquet(options.loads)
    if options.replay_late:
        _log.info(
            "late loads put into place: %s",
            list(map(str, replay_late_loads(database, backups, raw_df))),
        )
    dimension.catch_up(database, raw_df)
    snapshot.catch_up(database, raw_df)


def _run_repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Repair a dimension that fails its data tests."""
    with open_storage(spark, options.location).database.transaction() as txn:
        dimension.repair(txn)


def _run_rollback(spark: SparkSession, options: argparse.Namespace) -> None:
    """Roll the dimension back to a timestamp."""
    with open_storage(spark, options.location).database.transaction() as txn:
        dimension.roll_back(txn, options.to)


def _run_restore(spark: SparkSession, options: argparse.Namespace) -> None:
    """Restore all tables from a daily backup."""
    database, backups, _ = open_storage(spark, options.location)
    _log.info("restored rows: %s", backups.restore(options.date, database))


def _run_copy(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy all tables, or selected layers, to another location for testing."""
    source, target = (
        open_storage(spark, path).database for path in (options.location, options.to)
    )
    _log.info("copied rows: %s", copies.copy_environment(source, target, options.layer))


def _list_unused_folders(spark: SparkSession, options: argparse.Namespace) -> None:
    """List folders that are no longer referenced by any table or backup."""
    for folder in open_storage(spark, options.location).unused_folders():
        print(folder)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query on a folder of Parquet tables, then preview the result or write it in full."""
    result = all_queries()[options.name](spark, options.data)
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show()


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo:
        raise argparse.ArgumentTypeError("the tables' times have no zone, so give none")
    return timestamp


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfline", description="Keep product tables with full change history."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable, needs_location: bool = True
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        if needs_location:
            subparser.add_argument(
                "--location",
                required=True,
                help="the folder of the tables and their backups",
            )
        subparser.set_defaults(command=command)
        return subparser

    extract = add_command("extract", _run_extract)
    hand_off = add_command("hand-off", _run_handoff, needs_location=False)
    daily = add_command("daily", _run_daily)
    reprice = add_command("reprice", _run_reprice, needs_location=False)
    for feed_parser in (extract, hand_off, daily, reprice):
        feed_parser.add_argument(
            "--feed",
            required=True,
            help="the folder that holds a folder of CSV files per day",
        )
    for date_parser in (extract, daily, reprice):
        date_parser.add_argument("--date", required=True, type=date.fromisoformat)
    for landing_parser in (extract, hand_off):
        landing_parser.add_argument(
            "--landing",
            required=True,
            help="the delivered files, in feed_date=yyyy-MM-dd folders",
        )
    reprice.add_argument(
        "--requests", required=True, help="Parquet data with the wanted price rises"
    )
    reprice.add_argument(
        "--as-date",
        required=True,
        type=date.fromisoformat,
        help="the day of the edited extract",
    )
    reprice.add_argument(
        "--to", help="the feed folder for the edited extract, if it is not the same"
    )
    daily.add_argument(
        "--screen",
        action="store_true",
        help="quarantine bad records instead of failing the day",
    )
    daily.add_argument(
        "--keep-days",
        type=int,
        help="afterwards, drop the backups that are this many days old",
    )
    add_command("check", _run_checks)
    catch_up = add_command("catch-up", _run_backfill)
    export = add_command("export", _run_export)
    catch_up.add_argument("--loads", required=True, help="Parquet data with raw rows")
    catch_up.add_argument(
        "--replay-late",
        action="store_true",
        help="put missed loads into place instead of failing",
    )
    export.add_argument(
        "--table", required=True, help="its layer and name, such as core.dim_products"
    )
    export.add_argument("--to", required=True, help="a folder that does not exist yet")
    add_command("repair", _run_repair)
    add_command("roll-back", _run_rollback).add_argument(
        "--to", required=True, type=_parse_timestamp
    )
    add_command("restore", _run_restore).add_argument(
        "--date", required=True, type=date.fromisoformat
    )
    copy = add_command("copy", _run_copy)
    copy.add_argument("--to", required=True, help="the location of the copy")
    copy.add_argument(
        "--layer",
        action="append",
        help="copy only this layer; may be given several times",
    )
    add_command("unused", _list_unused_folders)
    query = add_command("query", _run_query, needs_location=False)
    query.add_argument(
        "name",
        choices=all_queries(),
        metavar="name",
        help="one of those in docs/queries.md",
    )
    query.add_argument(
        "--data", required=True, help="the folder that holds <table>.parquet"
    )
    query.add_argument("--out", help="a new folder for the result")
    return parser
