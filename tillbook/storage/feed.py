"""Track a stored table's progress through the order change feed, so each run reads only new files."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from tillbook.operators.changes import (
    changed_order_ids,
    latest_changes,
    filter_newer_rows,
    drop_deleted_orders,
    get_changed_order_versions,
)
from tillbook.operators.joins import without_keys
from tillbook.sources.dataset import SalesData, SalesDataSource, load
from tillbook.sources.identity import compute_snapshot_fingerprint, list_table_files
from tillbook.sources.schemas import TABLES
from tillbook.storage.order_table import OrderStateTable
from tillbook.storage.scratch import materialize
from tillbook.storage.tables import KeyedTable, AppendOnlyTable


class SnapshotChanged(RuntimeError):
    """Raised when the stored table was built from a different snapshot and must not be mixed with the current one."""


class FeedFileTracker:
    """Pins ``table`` to one snapshot and records the processed feed files inside the table's folder.

    :param snapshot_tables: the tables from which ``table`` is built.
    :param snapshot_id: identifies the snapshot instead of its file metadata; see ``compute_snapshot_fingerprint``.
    """

    def __init__(
        self,
        table: KeyedTable,
        source: SalesDataSource,
        snapshot_tables: Sequence[str],
        snapshot_id: str | None,
    ):
        self._folder = table.folder
        self._source = source
        self._spark = table.folder.spark
        fingerprint = compute_snapshot_fingerprint(
            self._spark, source, snapshot_tables, snapshot_id
        )
        marker_folder = self._folder / "_snapshot"
        if not marker_folder.is_published(fingerprint):
            if table.exists():
                raise SnapshotChanged(
                    f"{self._folder.path} is not known to be of this snapshot; use a new output"
                )
            marker_folder.publish(self._spark.range(0).write.parquet, fingerprint)

    def new_changes(self) -> Iterator[DataFrame]:
        """Yield the changes from new or modified files as a single batch, if there are any.

        Files are recorded as processed only when the caller resumes the generator, so they are replayed after a failure.
        A ``SalesData`` source has no files to track, so its entire feed is yielded every time.
        """
        if isinstance(self._source, SalesData):
            yield self._source.order_changes
            return
        files = list_table_files(self._spark, self._source, ["order_changes"])
        processed_files = AppendOnlyTable(self._folder / "_feed_files", files.schema)
        new_files = materialize(
            files.join(processed_files.read(), files.columns, "left_anti")
        )
        if paths := [row.path for row in new_files.collect()]:
            yield self._spark.read.schema(TABLES["order_changes"].schema).parquet(
                *paths
            )
            processed_files.append(new_files)

    def new_corrections(self) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Like ``new_changes``, but yield the affected order versions and the latest change per order so far.

        Each order's latest change is persisted between runs, so processed files are never reread.
        """
        orders = load(self._spark, self._source).sales_orders
        state_table = OrderStateTable(self._folder / "_winning_changes")
        for changes in self.new_changes():
            previous_changes = materialize(
                state_table.read(keys=changed_order_ids(changes))
            )
            newer_changes = materialize(
                filter_newer_rows(
                    latest_changes(changes), previous_changes, "order_id", "change_id"
                )
            )
            merged_changes = without_keys(
                state_table.read(), newer_changes, ["order_id"]
            ).unionByName(newer_changes)
            yield get_changed_order_versions(orders, changes).unionByName(
                drop_deleted_orders(previous_changes)
            ), merged_changes
            state_table.upsert(newer_changes)
