"""Intermediate results of the sales reports over all orders, for tracing monthly and lifetime metrics to their source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import to_calendar_date, days_between, month_start
from tillbook.functions.money import share
from tillbook.operators.customers import LIFETIME_COLUMNS, lifetime_totals
from tillbook.operators.geography import REGION_COLUMNS, with_region
from tillbook.operators.joins import skew_aware_join
from tillbook.operators.periods import (
    MONTH_REGION_COLUMNS,
    regional_revenue,
    with_rank,
    with_running_total,
)
from tillbook.sources.catalog import register_dataset
from tillbook.sources.dataset import SalesData, SalesDataSource, load


def catalog_orders(
    spark: SparkSession, folder: str, *, dataset: str | None = None
) -> DataFrame:
    """Read the orders as SQL users do, by fully qualified name (``catalog.dataset.table``)."""
    dataset = register_dataset(spark, folder, dataset)
    return SalesData.from_catalog(
        spark, f"`{spark.catalog.currentCatalog()}`.{dataset}"
    ).sales_orders


def order_dates(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Return the calendar date each order is reported under."""
    return load(spark, source).sales_orders.select(
        "order_id", "order_ts", to_calendar_date("order_ts").alias("order_date")
    )


def order_months(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Return the month each order is reported under."""
    return load(spark, source).sales_orders.select(
        "order_id", "order_ts", month_start("order_ts").alias("order_month")
    )


def orders_with_month(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Return all order columns plus ``order_month``, for use in a pivot table."""
    return load(spark, source).sales_orders.select(
        "*", month_start("order_ts").alias("order_month")
    )


def order_regions(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Return each order's reporting country and region. Orders without a known territory are excluded."""
    data = load(spark, source)
    return with_region(data.sales_orders, data.territories).select(
        "order_id", "territory_id", *REGION_COLUMNS
    )


def individual_orders(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Return the orders placed by individuals, which are the input to the customer reports."""
    data = load(spark, source)
    matched_orders = skew_aware_join(
        data.sales_orders,
        data.individuals,
        "customer_id",
        "left_semi",
        spread_by="order_id",
    )
    return matched_orders.select(*data.sales_orders.columns)


def orders_with_buyer_figures(
    spark: SparkSession, source: SalesDataSource
) -> DataFrame:
    """Join each order to its customer's lifetime metrics, for all customer types."""
    orders = load(spark, source).sales_orders
    joined = skew_aware_join(
        orders, lifetime_totals(orders), "customer_id", spread_by="order_id"
    )
    return joined.select("order_id", "customer_id", *LIFETIME_COLUMNS)


def orders_with_as_of_time(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Return each order's timestamp with the latest order timestamp, which is used in place of the current time."""
    orders = load(spark, source).sales_orders
    return orders.select(
        "order_id", "order_ts", orders.agg(F.max("order_ts")).scalar().alias("as_of_ts")
    )


def order_ages(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Return each order's age in calendar days as of the latest order."""
    age = days_between("order_ts", "as_of_ts").alias("age_days")
    return orders_with_as_of_time(spark, source).select("order_id", age)


def buyer_order_counts(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Count each customer's orders in total, with a timestamp and with an amount, to help explain null metrics."""
    count_columns = {
        "number_of_orders": "order_id",
        "dated_orders": "order_ts",
        "priced_orders": "total_due",
    }
    orders = load(spark, source).sales_orders.dropna(subset="customer_id")
    return orders.groupBy("customer_id").agg(
        *[F.count(column).alias(name) for name, column in count_columns.items()]
    )


def buyer_extremes(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Return the maximum order ID, order timestamp and order total per customer."""
    max_columns = {
        "last_order_id": "order_id",
        "last_order_ts": "order_ts",
        "largest_total": "total_due",
    }
    orders = load(spark, source).sales_orders.dropna(subset="customer_id")
    return orders.groupBy("customer_id").agg(
        *[F.max(column).alias(name) for name, column in max_columns.items()]
    )


def buyer_ratios(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Return each customer's repeat order count and spend per order."""
    order_count = F.col("number_of_orders")
    return lifetime_totals(load(spark, source).sales_orders).select(
        "customer_id",
        (order_count - 1).alias("repeat_orders"),
        share(F.col("total_amount"), order_count).alias("spend_per_order"),
    )


def territory_reach(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Return exact distinct counts of customers and salespeople per territory ID, including unknown IDs."""
    orders = load(spark, source).sales_orders
    return orders.groupBy("territory_id").agg(
        F.count_distinct("customer_id").alias("number_of_customers"),
        F.count_distinct("salesperson_id").alias("number_of_salespeople"),
    )


def territory_order_values(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Return the mean order total per territory ID, ignoring null totals."""
    orders = load(spark, source).sales_orders
    return orders.groupBy("territory_id").agg(
        F.avg("total_due").cast("double").alias("mean_total")
    )


def territory_peak_orders(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Average each customer's largest order total per territory ID, so frequent buyers count only once."""
    orders = load(spark, source).sales_orders.dropna(subset="customer_id")
    max_totals = orders.groupBy("territory_id", "customer_id").agg(
        F.max("total_due").alias("peak")
    )
    return max_totals.groupBy("territory_id").agg(
        F.avg("peak").cast("double").alias("mean_largest_total")
    )


def monthly_order_counts(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Count orders at the grain of the monthly reports: month, country and region."""
    data = load(spark, source)
    regional_orders = with_region(orders_with_month(spark, data), data.territories)
    return regional_orders.groupBy(*MONTH_REGION_COLUMNS).agg(
        F.count("*").alias("number_of_orders")
    )


def _unrounded_monthly_revenue(data: SalesData) -> DataFrame:
    return regional_revenue(
        data.sales_orders,
        data.territories,
        month_start("order_ts").alias("order_month"),
    )


def unrounded_running_revenue(
    spark: SparkSession, source: SalesDataSource
) -> DataFrame:
    """Return unrounded running revenue per region name, to show the rounding drift in the reported total."""
    return with_running_total(
        _unrounded_monthly_revenue(load(spark, source)),
        "revenue",
        ["region"],
        "order_month",
    )


def unrounded_month_ranks(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Rank unrounded monthly revenue within each country, to distinguish true ties from those caused by rounding."""
    return with_rank(
        _unrounded_monthly_revenue(load(spark, source)), "revenue", ["country_code"]
    )


def unrounded_month_standings(
    spark: SparkSession, source: SalesDataSource
) -> DataFrame:
    """Return unrounded monthly revenue with both its running total and its rank."""
    return with_rank(
        unrounded_running_revenue(spark, source), "revenue", ["country_code"]
    )
