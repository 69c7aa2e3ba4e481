"""The order history as a Parquet table with one ``order_month=...`` folder per month."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tillbook.functions.dates import is_in_months, month_start
from tillbook.functions.money import total
from tillbook.sources.schemas import TABLES
from tillbook.storage.folders import Folder

_ORDERS_SCHEMA = TABLES["sales_orders"].schema
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ControlTotalMismatchError(RuntimeError):
    """Raised when the written files do not reconcile with the input. The files are not published."""


class IncompleteReloadError(RuntimeError):
    """Raised when a partition reload is in progress or was interrupted, so the table may be missing orders."""


def compute_control_totals(orders: DataFrame) -> DataFrame:
    """Return the order count, order id range and total amount for each ``order_month``."""
    return orders.groupBy("order_month").agg(
        F.count("*").alias("number_of_orders"),
        F.min("order_id").alias("first_order_id"),
        F.max("order_id").alias("last_order_id"),
        total("total_due").alias("total_amount"),
    )


def _with_order_month(orders: DataFrame) -> DataFrame:
    return orders.withColumn("order_month", month_start("order_ts"))


def _validate_control_totals(written_df: DataFrame, source_df: DataFrame) -> None:
    combined_totals = compute_control_totals(written_df).unionByName(
        compute_control_totals(_with_order_month(source_df))
    )
    mismatches = (
        combined_totals.groupBy(*combined_totals.columns)
        .count()
        .filter(F.col("count") != 2)
    )
    mismatched_months = sorted({str(row.order_month) for row in mismatches.collect()})
    if mismatched_months:
        raise ControlTotalMismatchError(
            f"stored and given orders differ in: {', '.join(mismatched_months)}"
        )


class MonthlyOrdersTable:
    """Orders partitioned by month, with undated orders in the null partition. Filters on ``order_month`` prune partitions.

    Every load is staged and reconciled with its input before it becomes visible. A reload records its month before
    moving any files. From then on, that partition is considered complete only if it has a publish marker.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self._reloaded = folder / "_reloaded"

    def unfinished_months(self) -> list[date | None]:
        """Return the months with an incomplete reload, to be retried with ``reload_month``."""
        partition_values = [
            value
            for value in self._reloaded.names()
            if not self._month_folder(value).is_published()
        ]
        return [
            None if value == _NULL_PARTITION else date.fromisoformat(value)
            for value in partition_values
        ]

    def read(self) -> DataFrame:
        """Read all orders, raising ``IncompleteReloadError`` rather than returning partial data."""
        if incomplete_months := self.unfinished_months():
            raise IncompleteReloadError(
                f"reload these months first: {', '.join(map(str, incomplete_months))}"
            )
        return self._read(self.folder.path)

    def read_months(self, months: Collection[date | None]) -> DataFrame:
        """Read only the partitions for ``months``, given as month start dates or ``None`` for undated orders."""
        order_month = F.col("order_month")
        partition_filter = order_month.isin([month for month in months if month]) | (
            order_month.isNull() & F.lit(None in months)
        )
        return self.read().filter(partition_filter).drop("order_month")

    def load(self, orders: DataFrame) -> None:
        """Overwrite the entire table with ``orders``."""

        def write_and_validate(path: str) -> None:
            # Rebalancing splits a large month across tasks and keeps a small one in a single file.
            _with_order_month(orders).hint(
                "rebalance", "order_month"
            ).write.partitionBy("order_month").parquet(path)
            _validate_control_totals(self._read(path), orders)

        self.folder.publish(write_and_validate)

    def reload_month(self, orders: DataFrame, month: date | None) -> None:
        """Overwrite only the partition for ``month`` (``None`` for undated orders) with its rows from ``orders``."""
        month = month and month.replace(day=1)
        month_orders = orders.filter(is_in_months("order_ts", [month]))
        partition_value = str(month or _NULL_PARTITION)

        def write_and_validate(path: str) -> None:
            month_orders.hint("rebalance").write.parquet(path)
            _validate_control_totals(
                _with_order_month(
                    self.folder.spark.read.schema(_ORDERS_SCHEMA).parquet(path)
                ),
                month_orders,
            )
            self._reloaded.mark(partition_value)

        self._month_folder(partition_value).publish(write_and_validate)

    def _month_folder(self, partition_value: str) -> Folder:
        return self.folder / f"order_month={partition_value}"

    def _read(self, path: str) -> DataFrame:
        schema = StructType([*_ORDERS_SCHEMA, StructField("order_month", DateType())])
        return self.folder.spark.read.schema(schema).parquet(path)
