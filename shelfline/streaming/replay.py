"""Replay archived rows through a streaming job, to bootstrap its tables or to test it."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfline.functions.instants import timestamp_array
from shelfline.products.loads import get_load_times
from shelfline.sources.parquet import write_partitioned
from shelfline.sources.scratch import create_scratch_folder


def replay(
    df: DataFrame, batch_id_expr: Column, job: Callable[[DataFrame], DataStreamWriter]
) -> None:
    """Stream `df` through `job`, one micro-batch per value of `batch_id_expr`, in ascending order.

    All files of a batch are moved into the stream's source folder at once. The query stops after each batch
    and resumes from its checkpoint for the next, like a periodically scheduled job.
    """
    spark = df.sparkSession
    with create_scratch_folder(spark, "waves") as staging_dir, create_scratch_folder(
        spark, "inbox"
    ) as source_dir:
        batch_dirs = write_partitioned(df, batch_id_expr.cast("string"), staging_dir)
        if not batch_dirs:
            # Run one empty batch so that the job still creates its tables.
            df.write.parquet(f"{staging_dir.path}/empty")
            batch_dirs = {"0": "empty"}
        stream_df = (
            spark.readStream.schema(df.schema)
            .option("recursiveFileLookup", True)
            .parquet(source_dir.path)
        )
        writer = job(stream_df).trigger(availableNow=True)
        for batch_id in sorted(batch_dirs, key=int):
            staging_dir.hand_over(batch_dirs[batch_id], source_dir)
            writer.start().awaitTermination()


def assign_batches_by_hash(n_batches: int, *columns: str) -> Column:
    """Assign batch IDs by hashing the given columns, ignoring time order."""
    return F.pmod(F.xxhash64(*columns), F.lit(n_batches))


def assign_batches_by_load(raw_df: DataFrame, n_batches: int) -> Column:
    """Assign batch IDs in load order, without splitting a load across batches."""
    load_times = get_load_times(raw_df)
    load_index = F.array_position(timestamp_array(load_times), F.col("loaded_at")) - 1
    return F.floor(load_index * n_batches / max(len(load_times), 1))
