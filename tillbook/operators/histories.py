"""Order histories, pre-aggregated per customer to avoid skew in windows and joins keyed by customer."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import to_calendar_date, days_between
from tillbook.functions.money import total
from tillbook.operators.customers import filter_individuals
from tillbook.operators.joins import HotKeys, is_broadcastable, partition_by_key


def dated_orders(orders: DataFrame) -> DataFrame:
    """Keep the orders with a non-null ``customer_id`` and ``order_ts``."""
    return orders.filter(
        F.col("customer_id").isNotNull() & F.col("order_ts").isNotNull()
    )


def is_hot_customer(orders: DataFrame) -> Column:
    """Return whether an order's customer is a hot key. For small inputs it is faster to treat all customers as hot."""
    return (
        F.lit(True)
        if is_broadcastable(orders)
        else HotKeys(orders, ["customer_id"]).is_hot
    )


def _rollup_aggregates() -> list[Column]:
    return [
        F.min("first_order_ts").alias("first_order_ts"),
        F.max("last_order_ts").alias("last_order_ts"),
        F.sum("number_of_orders").alias("number_of_orders"),
        total("total_amount").alias("total_amount"),
    ]


def _added_up(df: DataFrame, grain: Mapping[str, Column]) -> DataFrame:
    return df.groupBy("customer_id", *grain).agg(*_rollup_aggregates())


def preaggregate_orders(
    orders: DataFrame, grain: Mapping[str, Column], keys_like: DataFrame | None = None
) -> DataFrame:
    """Reduce orders to few rows per customer, each with an order count, a total, and first and last timestamps.

    Hot customers' orders are aggregated per ``grain``, such as day or month, which leaves few rows even for a customer
    with a third of all orders. Other customers order too rarely to benefit, so their orders skip the shuffle.

    :param keys_like: the orders before any join, which are cheaper to use for size estimation and hot-key sampling.
    """
    projected_df = orders.select(
        "customer_id",
        *[column.alias(name) for name, column in grain.items()],
        F.col("order_ts").alias("first_order_ts"),
        F.col("order_ts").alias("last_order_ts"),
        F.lit(1).alias("number_of_orders"),
        F.col("total_due").alias("total_amount"),
    )
    is_hot = is_hot_customer(orders if keys_like is None else keys_like)
    return projected_df.filter(~is_hot).unionByName(
        _added_up(projected_df.filter(is_hot), grain)
    )


def aggregate_customer_history(
    orders: DataFrame, grain: Mapping[str, Column], keys_like: DataFrame | None = None
) -> DataFrame:
    """Aggregate like ``preaggregate_orders``, but to exactly one row per customer and ``grain``.

    The only large shuffle partitions by customer alone, so downstream windows and joins can reuse it.
    As the input grows, the number of tasks increases rather than their size.
    """
    preaggregated_df = preaggregate_orders(orders, grain, keys_like)
    return _added_up(
        partition_by_key(
            preaggregated_df, "customer_id", orders if keys_like is None else keys_like
        ),
        grain,
    )


def aggregate_daily_orders(orders: DataFrame, individuals: DataFrame) -> DataFrame:
    """Pre-aggregate individuals' dated orders into intervals of at most one day."""
    daily_df = preaggregate_orders(
        dated_orders(orders), {"order_date": to_calendar_date("order_ts")}
    )
    return filter_individuals(daily_df.drop("order_date"), individuals)


def sessionize_orders(intervals: DataFrame, inactive_days: int) -> DataFrame:
    """Merge each customer's order intervals into sessions (spells) separated by gaps of at least ``inactive_days``.

    An interval is a day of orders or a previously computed session, and intervals may overlap. New orders can only
    extend or merge sessions, so the sessions are the only state that needs to be kept for a customer.
    """
    customer_window = Window.partitionBy("customer_id").orderBy(
        "first_order_ts", "last_order_ts"
    )
    prev_end_ts = F.max("last_order_ts").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_days = days_between(prev_end_ts, "first_order_ts")
    return (
        intervals.withColumn("days_away", F.when(gap_days >= inactive_days, gap_days))
        .withColumn("spell_no", F.count("days_away").over(customer_window) + 1)
        .groupBy("customer_id", "spell_no")
        .agg(*_rollup_aggregates(), F.max("days_away").alias("days_away"))
    )
