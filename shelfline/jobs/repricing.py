"""Apply price changes to the feed itself, so the daily job propagates them to tables, tests and backups."""

from datetime import date

from pyspark.sql import DataFrame

from shelfline.errors import LoadError
from shelfline.jobs import handoff, ingest
from shelfline.products.model import FEED_COLUMNS
from shelfline.products.pricing import reprice_records
from shelfline.sources.csv_folders import csv_writer, malformed_files_as_load_errors
from shelfline.sources.folders import Folder


def reprice_extract(
    requests: DataFrame,
    feed_folder: str,
    day: date,
    target_folder: str,
    target_day: date,
) -> str:
    """Write a full, repriced copy of a day's extract to the `target_day` partition and return its path.

    An existing extract is never overwritten.
    """
    spark = requests.sparkSession
    target = Folder(spark, ingest.get_partition_path(target_folder, target_day))
    if target.names():
        raise LoadError(f"{target.path} holds an extract already")
    with malformed_files_as_load_errors():
        records = ingest.read_records(
            spark, handoff.find_extract(spark, feed_folder, day), day
        )
        csv_writer(reprice_records(records, requests).select(*FEED_COLUMNS)).mode(
            "append"
        ).save(target.path)
    return target.path
