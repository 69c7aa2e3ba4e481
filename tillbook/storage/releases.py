"""Versioned sets of tables that become visible to readers atomically."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.sources.dataset import table_path
from tillbook.storage.folders import Folder
from tillbook.storage.tables import KeyedTable


class ReleaseValidationError(RuntimeError):
    """Raised when a release's tables do not reconcile with their input. The release is not made current."""


def _get_release_pointer_table(output: Folder) -> KeyedTable:
    return KeyedTable(output / "current", "edition string", ["edition"])


def get_current_release(output: Folder) -> Folder | None:
    """Return the immutable dataset folder of the latest completed release under ``output``, if there is one."""
    row = _get_release_pointer_table(output).read().first()
    return output / "releases" / row.edition if row else None


class Release:
    """The tables built from the input version identified by ``fingerprint``, stored in their own dataset folder.

    A rerun reuses tables that are already published. Readers use ``get_current_release``, so they never mix two releases.
    """

    def __init__(self, output: Folder, fingerprint: str):
        self._output = output
        self._edition = fingerprint
        self._spark = output.spark
        self.folder = output / "releases" / fingerprint

    def store(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Write and publish the table using ``write_fn``, unless it is already published."""
        table_folder = Folder(self._spark, table_path(self.folder.path, name))
        if not table_folder.is_published():
            table_folder.publish(write_fn)

    def table(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read the table from storage, building and publishing it first if needed."""
        self.store(name, lambda path: build_fn().write.parquet(path))
        return self._spark.read.parquet(table_path(self.folder.path, name))

    def make_current(self) -> None:
        pointer_table = _get_release_pointer_table(self._output)
        if pointer_table.read().filter(F.col("edition") == self._edition).isEmpty():
            pointer_table.overwrite(
                self._spark.range(0, 1, numPartitions=1).withColumn(
                    "edition", F.lit(self._edition)
                )
            )
