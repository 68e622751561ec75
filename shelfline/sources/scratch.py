"""Working space that survives the loss of executors: the shared folder in `spark.checkpoint.dir`."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfline.errors import StorageError
from shelfline.sources.folders import Folder, OwnedFolder
from shelfline.sources.parquet import read_folders

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """Return the session's shared folder. In local mode only, fall back to a temporary folder deleted on exit."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise StorageError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="shelfline-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Create an empty, uniquely named folder in shared scratch space."""
    return Folder(spark, get_shared_root(spark)).create_child(prefix)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a reliable checkpoint, for repeated reads or iterative algorithms."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def scratch_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` as a temporary Parquet table that is deleted when the block exits.

    Unlike a checkpoint, this gives Spark accurate size statistics, so a small result can be broadcast in a join
    without shuffling the other side.
    """
    with create_scratch_folder(rows.sparkSession, "table") as folder:
        rows.write.mode("append").parquet(folder.path)
        yield read_folders(rows.sparkSession, [folder.path], rows.schema)
