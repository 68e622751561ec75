"""Measure data skew across Spark tasks."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()
