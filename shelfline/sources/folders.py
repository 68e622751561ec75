"""Folder operations on any file system that Spark is configured for.

Files are published by renaming. HDFS and other stores with a hierarchical namespace atomically reject a rename to an
existing name, so exactly one of two concurrent writers succeeds. On local disks and flat object stores such as S3,
the existence check and the rename are separate steps. This race condition can let both writers succeed, so the
scheduler must ensure that only one job writes to a location at a time.
"""

from __future__ import annotations

from collections.abc import Collection
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession

from shelfline.errors import StorageError


class _FileSystem:
    """JVM handles for a Hadoop file system client. Lookups are slow, so subfolders share one instance."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self.to_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self.streams = getattr(sc._jvm, "org.apache.commons.io.IOUtils")
        self.client = self.to_path(path).getFileSystem(sc._jsc.hadoopConfiguration())

    def move(self, source: str, target: str) -> None:
        if self.client.exists(self.to_path(target)) or not self.client.rename(
            *map(self.to_path, (source, target))
        ):
            raise StorageError(
                f"{target} could not be created; did another run get there first?"
            )


class Folder:
    """A folder that supports listing, reading and writing, but not deletion."""

    def __init__(
        self, spark: SparkSession, path: str, files: _FileSystem | None = None
    ):
        self.spark = spark
        self._files = files or _FileSystem(spark, path)
        self._location = self._files.client.makeQualified(self._files.to_path(path))
        self.path: str = self._location.toString()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}", self._files)

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._files.client.exists(self._location)

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with the given name."""
        return self._files.client.exists(self._files.to_path(f"{self.path}/{name}"))

    def names(self) -> list[str]:
        """Return the sorted entry names, skipping hidden entries as Spark's readers do."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._files.client.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.client.getContentSummary(self._location).getLength()

    def create_child(self, label: str) -> OwnedFolder:
        """Create an empty subfolder with a unique name prefixed by `label`."""
        return OwnedFolder(self, label)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file in the folder."""
        with closing(
            self._files.client.open(self._files.to_path(f"{self.path}/{name}"))
        ) as stream:
            return self._files.streams.toString(stream, "UTF-8")

    def read_head(self, file: str, n_bytes: int) -> bytes:
        """Read the first `n_bytes` of a file under the folder, given its name or full path."""
        with closing(
            self._files.client.open(self._files.to_path(self._location, file))
        ) as stream:
            return bytes(stream.readNBytes(n_bytes))

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Write a small file atomically. An existing file is never overwritten."""
        temp_path = f"{self.path}/_draft-{uuid4().hex}"
        with closing(
            self._files.client.create(self._files.to_path(temp_path), False)
        ) as stream:
            stream.write(content)
        self._files.move(temp_path, f"{self.path}/{name}")


class OwnedFolder(Folder):
    """A folder created by this process. Only owned folders can be deleted or have entries moved out.

    When used as a context manager, the folder is deleted on exit.
    """

    def __init__(self, parent: Folder, label: str):
        self.name = f"{label}-{uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}", parent._files)
        self._files.client.mkdirs(self._location)

    def __enter__(self) -> OwnedFolder:
        return self

    def __exit__(self, *_) -> None:
        self.remove()

    def hand_over(self, name: str, target: Folder) -> None:
        """Move an entry into `target` with a single rename, keeping its name."""
        self._files.move(f"{self.path}/{name}", f"{target.path}/{name}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.client.delete(self._location, True)

    def remove_all_but(self, names_to_keep: Collection[str]) -> None:
        """Delete all non-hidden entries except those in `names_to_keep`."""
        for name in set(self.names()) - set(names_to_keep):
            self._files.client.delete(self._files.to_path(f"{self.path}/{name}"), True)
