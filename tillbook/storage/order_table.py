"""The order state table into which the change feed is merged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.operators.changes import (
    latest_changes,
    filter_newer_rows,
    drop_deleted_orders,
)
from tillbook.sources.schemas import ORDER_COLUMNS, TABLES
from tillbook.storage.folders import Folder
from tillbook.storage.tables import KeyedTable

_ORDER_STATE_SCHEMA = StructType(
    [
        TABLES["order_changes"].schema[name]
        for name in (*ORDER_COLUMNS, "change_id", "change_type")
    ]
)


class OrderStateTable(KeyedTable):
    """The current state of each order, with the id and type of the last change applied to it.

    Deleted orders are kept as tombstones so that an older, late-arriving change cannot restore them.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder, _ORDER_STATE_SCHEMA, ["order_id"])

    def create(self, snapshot: DataFrame) -> None:
        self.overwrite(
            snapshot.withColumns({"change_id": F.lit(None), "change_type": F.lit(None)})
        )

    def merge(self, changes: DataFrame, version: int | None = None) -> None:
        """Atomically upsert one batch of changes. The merge is idempotent, and batches may arrive in any order."""
        self.upsert(
            filter_newer_rows(
                latest_changes(changes), self.read(), "order_id", "change_id"
            ),
            version,
        )

    def orders(self) -> DataFrame:
        """Return the current orders, excluding tombstones."""
        return drop_deleted_orders(self.read())
