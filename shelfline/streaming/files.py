"""Streaming ingestion of landed CSV files into the raw archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfline.jobs.ingest import ARCHIVE_TABLE, archive_files
from shelfline.sources.csv_text import TEXT_COLUMN
from shelfline.sources.database import Database
from shelfline.streaming.sink import commit_each_batch


def ingest_files(files: DataFrame, database: Database) -> DataStreamWriter:
    """Deduplicate files and archive their records. `files` must have `file_name`, `feed_date` and `csv_text`.

    Redelivered files are identified by name, date and content hash, no matter how late they arrive. Spark's state
    store keeps one digest per file, so a micro-batch never reads the output of earlier batches.
    """
    hashed_df = files.select(
        "file_name", "feed_date", TEXT_COLUMN, F.sha2(TEXT_COLUMN, 256).alias("digest")
    )
    deduplicated_df = hashed_df.dropDuplicates(["file_name", "feed_date", "digest"])
    return commit_each_batch(deduplicated_df, database, ARCHIVE_TABLE, archive_files)
