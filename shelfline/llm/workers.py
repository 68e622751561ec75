"""Helpers for running vectorized code on executors while limiting how much text a Python worker holds in memory."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfline.sources.scratch import create_scratch_folder

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_PACKAGE = Path(__file__).resolve().parents[1]

_prepared_contexts: WeakSet[SparkContext] = WeakSet()

type Batches = Iterator[pa.RecordBatch]


def prepare_workers(spark: SparkSession) -> None:
    """Distribute the package to the Python workers and set a small Arrow batch size, unless one is configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))
    sc = spark.sparkContext
    # If the package is not a directory, it was imported from an archive that Spark has already distributed.
    if sc not in _prepared_contexts and _PACKAGE.is_dir():
        folder = create_scratch_folder(spark, "library")
        folder.publish_bytes(f"{folder.name}.zip", _build_package_archive())
        sc.addPyFile(f"{folder.path}/{folder.name}.zip")
        _prepared_contexts.add(sc)


def _build_package_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Prepare the Python workers, then apply `func` with `mapInArrow`."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def split_text_batches(batches: Iterable[pa.RecordBatch], max_bytes: int) -> Batches:
    """Split batches by row into slices with at most `max_bytes` of `text`. An oversized row gets its own slice."""
    for batch in batches:
        end_offsets = np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 1)
        start = 0
        while start < len(batch):
            consumed_bytes = end_offsets[start - 1] if start else 0
            stop = max(
                start + 1,
                int(np.searchsorted(end_offsets, consumed_bytes + max_bytes, "right")),
            )
            yield batch.slice(start, stop - start)
            start = stop


def find_run_starts(*sorted_keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.zeros(len(sorted_keys[0]), bool)
    is_start[:1] = True
    for key in sorted_keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)
