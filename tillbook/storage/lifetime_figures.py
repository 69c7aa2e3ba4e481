"""Customer lifetime metrics, updated incrementally from the order change feed at a cost proportional to the changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import total
from tillbook.operators.changes import is_delete, latest_changes, filter_newer_rows
from tillbook.operators.joins import is_broadcastable
from tillbook.storage.folders import Folder
from tillbook.storage.scratch import materialize
from tillbook.storage.tables import ClusteredTable, KeyedTable

# Orders whose ids differ only in this many low-order bits belong to the same block.
BLOCK_BITS = 12

_METRICS_SCHEMA = (
    "number_of_orders bigint, total_amount decimal(38,4), last_order_ts timestamp_ntz"
)
_ORDER_STATE_SCHEMA = """block bigint, order_id bigint, customer_id bigint, order_ts timestamp_ntz, total_due decimal(19,4),
    change_id bigint, change_type string"""
_PARTIAL_AGGREGATE_KEY = ["customer_id", "block"]


def _with_block_id(orders: DataFrame) -> DataFrame:
    return orders.withColumn("block", F.shiftright("order_id", BLOCK_BITS))


def _compute_partial_aggregates(
    orders: DataFrame, condition: Column, *extra_aggs: Column
) -> DataFrame:
    """Compute metrics per customer and block over the orders matching ``condition``, plus any ``extra_aggs``."""
    by_customer_block = orders.filter(F.col("customer_id").isNotNull()).groupBy(
        *_PARTIAL_AGGREGATE_KEY
    )
    return by_customer_block.agg(
        F.count(F.when(condition, 1)).alias("number_of_orders"),
        total(F.when(condition, F.col("total_due"))).alias("total_amount"),
        F.max(F.when(condition, F.col("order_ts"))).alias("last_order_ts"),
        *extra_aggs,
    )


def _recompute_partial_aggregates(
    stored_orders: DataFrame, newer_changes: DataFrame, changes: DataFrame
) -> DataFrame:
    """Recompute all partial aggregates for the blocks in ``stored_orders`` after applying ``newer_changes``.

    ``newer_changes`` are the rows of ``changes`` that supersede the stored state. ``is_touched`` flags aggregates
    that contain a previous, current or intermediate version of a changed order. These may have no orders left.
    """
    updated_order_ids = newer_changes.select(
        "order_id", F.lit(True).alias("is_touched")
    )
    order_versions = (
        stored_orders.join(updated_order_ids, "order_id", "left")
        .withColumn("is_current", F.col("is_touched").isNull())
        .unionByName(
            newer_changes.withColumn("is_current", F.lit(True)),
            allowMissingColumns=True,
        )
        .unionByName(
            _with_block_id(changes).withColumn("is_touched", F.lit(True)),
            allowMissingColumns=True,
        )
        .dropna(subset="block")
    )
    return _compute_partial_aggregates(
        order_versions,
        F.col("is_current") & ~is_delete(),
        F.bool_or("is_touched").alias("is_touched"),
    )


def _added_up(partials: DataFrame, *extra_aggs: Column) -> DataFrame:
    agg_functions = {
        "number_of_orders": F.sum,
        "total_amount": total,
        "last_order_ts": F.max,
    }
    by_customer = partials.groupBy("customer_id")
    return by_customer.agg(
        *[agg_fn(name).alias(name) for name, agg_fn in agg_functions.items()],
        *extra_aggs,
    )


class LifetimeMetricsTable(KeyedTable):
    """Order count, total spend and last order time per customer.

    The last order time cannot be retracted by subtraction, so two auxiliary tables are nested in this one: the orders,
    clustered by block, and partial aggregates per customer and block, clustered by customer. Applying a change reads
    the order's block and the affected customers' partial aggregates, but never their full order history.
    """

    def __init__(self, folder: Folder):
        super().__init__(
            folder, f"customer_id bigint, {_METRICS_SCHEMA}", ["customer_id"]
        )
        self._orders = ClusteredTable(
            folder / "_orders", _ORDER_STATE_SCHEMA, ["block", "order_id"]
        )
        self._parts = ClusteredTable(
            folder / "_parts",
            f"customer_id bigint, block bigint, {_METRICS_SCHEMA}",
            _PARTIAL_AGGREGATE_KEY,
        )

    def create(self, snapshot: DataFrame) -> None:
        null_change_columns = {"change_id": F.lit(None), "change_type": F.lit(None)}
        self._orders.overwrite(
            _with_block_id(snapshot).withColumns(null_change_columns)
        )
        self._parts.overwrite(
            _compute_partial_aggregates(self._orders.read(), F.lit(True))
        )
        self.overwrite(_added_up(self._parts.read()))

    def apply(self, changes: DataFrame) -> None:
        """Update the metrics of the previous and new customers of changed orders. Handles late and duplicate changes.

        Order state is written last, so retrying a failed batch, with or without additional changes, redoes the same work.
        """
        deduped_changes = materialize(
            _with_block_id(latest_changes(changes)).select(*self._orders.schema.names)
        )
        affected_blocks = materialize(deduped_changes.select("block").distinct())
        stored_orders = self._orders.read(keys=affected_blocks)
        newer_changes = materialize(
            filter_newer_rows(deduped_changes, stored_orders, "order_id", "change_id")
        )
        recomputed_partials = materialize(
            _recompute_partial_aggregates(stored_orders, newer_changes, changes)
        )
        affected_partials = materialize(recomputed_partials.filter("is_touched"))
        has_orders = F.col("number_of_orders") > 0
        affected_customers = affected_partials.select("customer_id").distinct()
        partials = self._parts_outside(affected_blocks, affected_customers).unionByName(
            recomputed_partials, allowMissingColumns=True
        )
        metrics = _added_up(
            partials, F.bool_or("is_touched").alias("is_touched")
        ).filter("is_touched")
        self._parts.upsert(
            affected_partials.filter(has_orders),
            replacing=affected_partials.filter(~has_orders),
        )
        self.upsert(metrics.filter(has_orders), replacing=affected_customers)
        self._orders.upsert(newer_changes)

    def _parts_outside(self, blocks: DataFrame, customers: DataFrame) -> DataFrame:
        """Return the stored partial aggregates of ``customers``, excluding ``blocks``. May include other customers."""
        if is_broadcastable(blocks):
            # Broadcasting keeps each customer's partials colocated, so map-side aggregation reduces them to about one row.
            return self._parts.read_buckets(customers).join(
                F.broadcast(blocks), "block", "left_anti"
            )
        return self._parts.read(keys=customers).join(blocks, "block", "left_anti")

    def obsolete_paths(self) -> list[str]:
        return [
            *super().obsolete_paths(),
            *self._orders.obsolete_paths(),
            *self._parts.obsolete_paths(),
        ]
