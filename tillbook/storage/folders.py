"""Folder operations on any file system Spark can write to, with staged publishing of completed output."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _get_publish_marker_name(fingerprint: str) -> str:
    return f"_PUBLISHED-{fingerprint}" if fingerprint else "_PUBLISHED"


class Folder:
    """A local, HDFS or object store path, accessed through the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._fs.makeQualified(hadoop_path)
        self.path: str = self._location.toString()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        entries = self._fs.listStatus(self._location) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def mark(self, name: str) -> None:
        """Create an empty marker file called ``name`` in the folder."""
        self._fs.createNewFile((self / name)._location)

    def temporary_child(self, prefix: str) -> Folder:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(child._location)
        self._fs.deleteOnExit(child._location)
        return child

    def is_published(self, fingerprint: str = "") -> bool:
        return (self / _get_publish_marker_name(fingerprint)).exists()

    def publish(self, write_fn: Callable[[str], None], fingerprint: str = "") -> None:
        """Call ``write_fn`` with a staging path, then rename that path to this folder and write the publish marker.

        If ``write_fn`` fails, this folder is unchanged. Previous contents are never deleted: they are moved to
        a sibling ``_replaced`` folder, which Spark readers ignore. The marker is written last because renames
        are not atomic on object stores. Concurrent writers to the same folder are not supported.

        :param fingerprint: included in the marker name to identify the input the contents were built from.
        """
        parent, name = self.path.rsplit("/", 1)
        attempt_id = uuid.uuid4().hex
        staging_folder = Folder(self.spark, f"{parent}/_staging/{attempt_id}")
        write_fn(staging_folder.path)
        if self.exists():
            self._rename(Folder(self.spark, f"{parent}/_replaced/{attempt_id}/{name}"))
        staging_folder._rename(self)
        self.mark(_get_publish_marker_name(fingerprint))

    def replaced_paths(self) -> list[str]:
        """Return the paths of this folder's previous versions archived by ``publish``, for a retention job to delete."""
        parent, name = self.path.rsplit("/", 1)
        archive_root = Folder(self.spark, f"{parent}/_replaced")
        return [
            archived.path
            for attempt_id in archive_root.names()
            if (archived := archive_root / attempt_id / name).exists()
        ]

    def _rename(self, target: Folder) -> None:
        self._fs.mkdirs(target._location.getParent())
        if not self._fs.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")
