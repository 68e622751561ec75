"""Helpers for reading and writing plain Parquet."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfline.sources.folders import OwnedFolder

_PART = "part"


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, `<data_dir>/<name>.parquet`, which may be a file or a folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def read_folders(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read zero or more folders into one DataFrame. Columns missing from older files are null."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_report_df(spark, [], schema.toNullable())
    )


def write_partitioned(
    df: DataFrame, partition_expr: Column, folder: OwnedFolder
) -> dict[str, str]:
    """Write `df` partitioned by `partition_expr` in one pass, and return the subfolder name for each value.

    Partition values must be non-null and path-safe without escaping: letters, digits and dashes.
    """
    partition_col = _PART
    while partition_col in df.columns:
        partition_col += "_"
    df.withColumn(partition_col, partition_expr).write.mode("append").partitionBy(
        partition_col
    ).parquet(folder.path)
    return {name.removeprefix(f"{partition_col}="): name for name in folder.names()}


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from a job's report rows. Uses Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
