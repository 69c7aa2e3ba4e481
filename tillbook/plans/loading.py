"""Ingestion jobs for the branch order exports, the month-partitioned order history and the catalog dataset.

Jobs write to scratch space when no ``output`` folder is given.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.changes import latest_per_key, filter_newer_rows
from tillbook.sources.catalog import register_dataset
from tillbook.sources.dataset import SalesData, SalesDataSource, load
from tillbook.sources.order_export import get_rejected_lines, parse_valid_orders
from tillbook.sources.schemas import SNAPSHOT_TABLES
from tillbook.sources.validation import load_validated_snapshot
from tillbook.storage.monthly_orders import MonthlyOrdersTable, compute_control_totals
from tillbook.storage.scratch import resolve_output_folder
from tillbook.storage.tables import KeyedTable, AppendOnlyTable


def order_export_rejects(
    spark: SparkSession, source: SalesDataSource, output: str | None = None
) -> DataFrame:
    """Append malformed export lines to the ``quarantine`` table, skipping those already there, and return the table."""
    rejected_df = get_rejected_lines(load(spark, source).order_export)
    quarantine = AppendOnlyTable(
        resolve_output_folder(spark, output) / "quarantine", rejected_df.schema
    )
    quarantine.append(rejected_df.join(quarantine.read(), "line_id", "left_anti"))
    return quarantine.read()


def order_export_load(
    spark: SparkSession, source: SalesDataSource, output: str | None = None
) -> DataFrame:
    """Upsert the latest valid line for each order into ``branch_orders`` and quarantine malformed lines.

    The table stores each order's ``line_id``, so the load is idempotent and handles out-of-order files.
    """
    folder = resolve_output_folder(spark, output)
    order_export_rejects(spark, source, folder.path)
    latest_df = latest_per_key(
        parse_valid_orders(load(spark, source).order_export), "order_id", "line_id"
    )
    table = KeyedTable(folder / "branch_orders", latest_df.schema, ["order_id"])
    table.upsert(filter_newer_rows(latest_df, table.read(), "order_id", "line_id"))
    return table.read().drop("line_id")


def orders_by_month_write(
    spark: SparkSession, source: SalesDataSource, output: str | None = None
) -> DataFrame:
    """Write all orders to ``orders_by_month``, reload the latest month, and return the table's control totals.

    The latest month is reloaded because it is still open, so its orders may have changed during the full load.
    """
    orders_df = load(spark, source).sales_orders
    table = MonthlyOrdersTable(resolve_output_folder(spark, output) / "orders_by_month")
    table.load(orders_df)
    latest_order_ts = orders_df.agg(F.max("order_ts")).first()[0]
    if latest_order_ts is not None:
        table.reload_month(orders_df, latest_order_ts.date())
    return compute_control_totals(table.read())


def _table_counts(name: str, table: DataFrame) -> DataFrame:
    key = F.col(table.columns[0])
    row_counts_df = table.groupBy(*table.columns).count()
    key_counts_df = row_counts_df.groupBy(key).agg(
        F.sum("count").alias("rows"), F.count("*").alias("kinds")
    )
    return key_counts_df.agg(
        F.lit(name).alias("table_name"),
        F.sum("rows").alias("row_count"),
        F.sum("kinds").alias("distinct_rows"),
        F.count(key).alias("distinct_keys"),
        F.sum(F.when(key.isNull(), F.col("rows"))).alias("null_keys"),
    )


def _keyed_table_counts(name: str, table: DataFrame) -> DataFrame:
    """Count rows and keys without a deduplication shuffle. The key is validated as unique, so all rows are distinct."""
    row_count = F.count("*")
    key_count = F.count(table.columns[0])
    return table.agg(
        F.lit(name).alias("table_name"),
        row_count.alias("row_count"),
        row_count.alias("distinct_rows"),
        key_count.alias("distinct_keys"),
        (row_count - key_count).alias("null_keys"),
    )


def catalog_dataset_load(
    spark: SparkSession, folder: str, *, dataset: str | None = None
) -> DataFrame:
    """Validate the nine snapshot tables, register them in a catalog dataset, and return counts read via the catalog."""
    load_validated_snapshot(spark, folder)
    data = SalesData.from_catalog(spark, register_dataset(spark, folder, dataset))
    count_dfs = [
        (_keyed_table_counts if spec.key else _table_counts)(name, data.table(name))
        for name, spec in SNAPSHOT_TABLES.items()
    ]
    return reduce(DataFrame.unionByName, count_dfs).fillna(0)
