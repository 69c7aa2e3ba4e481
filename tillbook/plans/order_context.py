"""Enrich orders with customer and territory metrics, without shuffling all of a hot customer's orders to one task."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import to_calendar_date, days_between
from tillbook.functions.money import TOTAL_TYPE, share
from tillbook.operators.customers import (
    INACTIVE_DAYS,
    LIFETIME_COLUMNS,
    activity_status,
)
from tillbook.operators.histories import dated_orders, is_hot_customer
from tillbook.operators.joins import is_broadcastable, skew_aware_join
from tillbook.operators.profiles import buyers
from tillbook.operators.sliced_windows import with_sliced_windows, running_sum
from tillbook.sources.dataset import SalesDataSource, load
from tillbook.storage.scratch import materialize

_PRIOR_FIGURES = ("prior_orders", "prior_amount", "days_since_previous")


def orders_with_customer_totals(
    spark: SparkSession, source: SalesDataSource
) -> DataFrame:
    """Return individuals' orders with lifetime metrics, the as-of timestamp and each order's share of customer spend."""
    data = load(spark, source)
    customer_metrics_df = buyers(data).select(
        "customer_id", *LIFETIME_COLUMNS, "as_of_ts"
    )
    return skew_aware_join(
        data.sales_orders, customer_metrics_df, "customer_id", spread_by="order_id"
    ).select(
        "order_id",
        "customer_id",
        "order_ts",
        "total_due",
        *LIFETIME_COLUMNS,
        "as_of_ts",
        share(F.col("total_due"), F.col("total_amount")).alias("share_of_customer"),
    )


def order_running_total(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Add running revenue totals per customer and per territory to each order. A total is null if its key is null.

    Orders with the same timestamp get the same total, and null timestamps sort first.
    """
    result_df = orders_df = load(spark, source).sales_orders.drop("salesperson_id")
    for partition_key, output_column in (
        ("customer_id", "customer_running_total"),
        ("territory_id", "territory_running_total"),
    ):
        measures = {
            output_column: running_sum(
                F.when(F.col(partition_key).isNotNull(), F.col("total_due"))
            )
        }
        result_df = with_sliced_windows(
            result_df,
            measures,
            by=[partition_key],
            order=[F.col("order_ts")],
            row_id="order_id",
            same_rows=orders_df,
        )
        result_df = result_df.withColumn(
            output_column, F.col(output_column).cast(TOTAL_TYPE)
        )
    return result_df


def _with_trailing_metrics(df: DataFrame, inactive_days: int) -> DataFrame:
    """Add trailing-window metrics. Each input row holds an order count (``orders``) for one customer and date."""
    customer_window = Window.partitionBy("customer_id").orderBy(
        F.unix_date("order_date")
    )
    prior_window = customer_window.rangeBetween(Window.unboundedPreceding, -1)
    expired_window = customer_window.rangeBetween(
        Window.unboundedPreceding, -inactive_days
    )

    def trailing_sum(column: str) -> Column:
        # Subtract two cumulative sums: Spark updates an expanding frame incrementally but recomputes a sliding one per row.
        return F.coalesce(F.sum(column).over(prior_window), F.lit(0)) - F.coalesce(
            F.sum(column).over(expired_window), F.lit(0)
        )

    return df.withColumns(
        {
            "prior_orders": trailing_sum("orders"),
            "prior_amount": trailing_sum("total_due").cast(TOTAL_TYPE),
            "days_since_previous": days_between(
                F.max("order_date").over(prior_window), "order_date"
            ),
        }
    )


def _with_trailing_metrics_by_day(df: DataFrame, inactive_days: int) -> DataFrame:
    """Compute trailing metrics on daily totals and join them back to the orders, which scales to skewed customers."""
    join_keys = ["customer_id", "order_date"]
    daily_totals_df = df.groupBy(*join_keys).agg(
        F.sum("orders").alias("orders"), F.sum("total_due").alias("total_due")
    )
    daily_metrics_df = _with_trailing_metrics(daily_totals_df, inactive_days).select(
        *join_keys, *_PRIOR_FIGURES
    )
    return skew_aware_join(
        df,
        (
            daily_metrics_df
            if is_broadcastable(daily_metrics_df)
            else materialize(daily_metrics_df)
        ),
        join_keys,
        spread_by="order_id",
    )


def order_trailing_year_totals(
    spark: SparkSession, source: SalesDataSource, *, inactive_days: int = INACTIVE_DAYS
) -> DataFrame:
    """Return each dated order with the customer's status, trailing order count and trailing spend before that day."""
    orders_df = dated_orders(load(spark, source).sales_orders)
    base_df = orders_df.select(
        "order_id",
        "customer_id",
        to_calendar_date("order_ts").alias("order_date"),
        F.lit(1).alias("orders"),
        "total_due",
    )
    # Only hot (skewed) customers need daily pre-aggregation; the rest need just a single shuffle.
    is_hot = is_hot_customer(orders_df)
    non_hot_df = _with_trailing_metrics(base_df.filter(~is_hot), inactive_days)
    metrics_df = non_hot_df.unionByName(
        _with_trailing_metrics_by_day(base_df.filter(is_hot), inactive_days)
    )
    days_since_previous = F.col("days_since_previous")
    status = F.when(days_since_previous.isNull(), "NEW").otherwise(
        activity_status(days_since_previous, inactive_days)
    )
    return metrics_df.select(
        "order_id",
        "customer_id",
        "order_date",
        *_PRIOR_FIGURES,
        status.alias("buyer_status"),
    )
