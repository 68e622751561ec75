"""Truncate lineage between iterations of a job so that disk usage does not accumulate across them."""

from pyspark.sql import DataFrame

from shelfline.sources.scratch import materialize

_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` as a reliable checkpoint and immediately clean up its upstream shuffle files.

    The files are no longer needed: if an executor is lost, its tasks recover from the checkpoint in shared storage.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_CLEANUP_SETTING)
    conf.set(_CLEANUP_SETTING, "true")
    try:
        # The setting is read when a DataFrame is created, so create a new one with select("*").
        return materialize(df.select("*"))
    finally:
        conf.set(_CLEANUP_SETTING, previous_value)
