"""Unified access to the input tables, whether backed by Parquet files, a catalog or DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    """Return a table's path within a dataset folder. It may be a single Parquet file or a folder of them."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def _table(name: str) -> property:
    return property(lambda self: self.table(name), doc=f"The ``{name}`` table.")


class SalesData:
    """Lazily loaded input tables. A job requires only the tables it actually reads."""

    individuals = _table("individuals")
    contacts = _table("contacts")
    customers = _table("customers")
    customer_addresses = _table("customer_addresses")
    addresses = _table("addresses")
    provinces = _table("provinces")
    territories = _table("territories")
    sales_orders = _table("sales_orders")
    tax_rates = _table("tax_rates")
    order_changes = _table("order_changes")
    order_export = _table("order_export")
    match_reviews = _table("match_reviews")

    def __init__(
        self,
        table_loader: Callable[[str], DataFrame],
        summaries: Mapping[SummaryBuilder, DataFrame] | None = None,
    ):
        self._open_table = table_loader
        self._opened: dict[str, DataFrame] = {}
        self._summaries = summaries or {}

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> SalesData:
        """Read ``<folder>/<table>.parquet`` with the declared schemas."""
        return cls(
            lambda name: spark.read.schema(TABLES[name].schema).parquet(
                table_path(folder, name)
            )
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> SalesData:
        """Read ``<database>.<table>``. The database name may be catalog-qualified."""
        return cls(
            lambda name: spark.table(f"{database}.{name}").select(*TABLES[name].columns)
        )

    @classmethod
    def from_frames(cls, **tables: DataFrame) -> SalesData:
        """Wrap DataFrames that already have the declared columns."""
        return cls(tables.__getitem__)

    def table(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open_table(name)
        return self._opened[name]

    def replace(self, **overrides: DataFrame) -> SalesData:
        """Return a copy with the given tables overridden, e.g. to report on corrected orders."""
        return SalesData(
            lambda name: overrides[name] if name in overrides else self.table(name)
        )

    def summary(self, builder: SummaryBuilder) -> DataFrame:
        """Return the precomputed result from ``with_summaries`` if there is one, otherwise ``builder(self)``."""
        return self._summaries[builder] if builder in self._summaries else builder(self)

    def with_summaries(
        self, summaries: Mapping[SummaryBuilder, DataFrame]
    ) -> SalesData:
        """Return a copy with precomputed summaries that multiple reports can reuse."""
        return SalesData(self.table, summaries)


SummaryBuilder = Callable[[SalesData], DataFrame]
SalesDataSource = str | SalesData


def load(spark: SparkSession, source: SalesDataSource) -> SalesData:
    """Load a folder of Parquet tables, or return ``source`` unchanged if it is already a ``SalesData``."""
    return (
        source
        if isinstance(source, SalesData)
        else SalesData.from_parquet(spark, source)
    )
