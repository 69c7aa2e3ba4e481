"""Apply the order change feed (CDC). The highest ``change_id`` per order wins, regardless of arrival order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import semi_join_null_safe, without_keys
from tillbook.sources.schemas import ORDER_COLUMNS

DELETE = "D"


def is_delete() -> Column:
    """Return whether a change is a delete. Every other change type is a full-row upsert."""
    return F.col("change_type").eqNullSafe(DELETE)


def latest_per_key(df: DataFrame, key: str, sequence_col: str) -> DataFrame:
    """Keep the row with the highest ``sequence_col`` per key. Partial aggregation reduces hot keys before the shuffle."""
    value_cols = [name for name in df.columns if name != key]
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct(*value_cols), sequence_col).alias("latest"))
        .select(key, "latest.*")
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each order, including deletes."""
    return latest_per_key(
        changes.select(*ORDER_COLUMNS, "change_id", "change_type"),
        "order_id",
        "change_id",
    )


def filter_newer_rows(
    incoming_df: DataFrame, existing_df: DataFrame, key: str, sequence_col: str
) -> DataFrame:
    """Keep incoming rows that have a new key or a higher ``sequence_col`` than the existing row.

    This drops duplicate deliveries and stale, out-of-order rows, which makes merging idempotent.
    """
    seen_df = existing_df.filter(F.col(sequence_col).isNotNull()).select(
        F.col(key).alias("_key"), F.col(sequence_col).alias("_seen")
    )
    return incoming_df.join(
        seen_df,
        (F.col(key) == F.col("_key")) & (F.col(sequence_col) <= F.col("_seen")),
        "left_anti",
    )


def drop_deleted_orders(changes: DataFrame) -> DataFrame:
    """Filter out delete records and select the order columns."""
    return changes.filter(~is_delete()).select(*ORDER_COLUMNS)


def changed_order_ids(changes: DataFrame) -> DataFrame:
    """Return the changed order ids, deduplicated so that a frequently updated order is not a hot join key."""
    return changes.select("order_id").distinct()


def apply_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the orders after applying all upserts and deletes in ``changes``."""
    unchanged_orders = without_keys(orders, changed_order_ids(changes), ["order_id"])
    return unchanged_orders.unionByName(drop_deleted_orders(latest_changes(changes)))


def get_changed_order_versions(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Return all versions of each changed order, which identify every group it moved into or out of."""
    original_orders = semi_join_null_safe(
        orders, changed_order_ids(changes), ["order_id"]
    )
    return original_orders.unionByName(drop_deleted_orders(changes))
