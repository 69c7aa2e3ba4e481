"""Sales per period, country and region over all customer types, with running totals, ranks and tax rates.

Running totals and ranks are computed from the rounded totals in the report, so readers can verify them by hand.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import to_calendar_date, period_start, year_of
from tillbook.operators.geography import REGION_COLUMNS, with_region
from tillbook.operators.periods import (
    summarize_sales_by_period,
    summarize_monthly_regional_sales,
    regional_revenue,
    summarize_sales_by_buyer,
    with_rank,
    with_running_total,
)
from tillbook.operators.tax import country_tax_rates
from tillbook.sources.dataset import SalesData, SalesDataSource, load


def all_months(data: SalesData) -> DataFrame:
    """Build the monthly summary shared by the four monthly reports."""
    return summarize_monthly_regional_sales(data.sales_orders, data.territories)


def _with_rank_and_running_total(
    months: DataFrame,
    rank_column: str,
    rank_by: Sequence[str],
    cumulative_by: Sequence[str],
) -> DataFrame:
    ranked = with_rank(months, "total_with_tax", rank_by, rank_column)
    return with_running_total(ranked, "total_with_tax", cumulative_by, "order_month")


def monthly_sales(
    spark: SparkSession, source: SalesDataSource, *, country_code: str | None = None
) -> DataFrame:
    """Aggregate orders, customers, salespeople and revenue by month and order region, optionally for one country."""
    data = load(spark, source)
    if country_code is not None:
        data = data.replace(
            territories=data.territories.filter(F.col("country_code") == country_code)
        )
    return data.summary(all_months)


def monthly_sales_cumulative(
    spark: SparkSession,
    source: SalesDataSource,
    *,
    cumulative_by: Sequence[str] = ("region",),
) -> DataFrame:
    """Return monthly sales with running revenue. By default, same-named regions share one total across countries."""
    return with_running_total(
        monthly_sales(spark, source), "total_with_tax", cumulative_by, "order_month"
    )


def monthly_sales_ranked(
    spark: SparkSession,
    source: SalesDataSource,
    *,
    country_code: str | None = None,
    rank_by: Sequence[str] = ("country_code",),
    cumulative_by: Sequence[str] = ("region",),
) -> DataFrame:
    """Return monthly sales with running revenue and each row's revenue rank within its country, sorted by rank.

    The ``country_code`` filter is applied before ranks and running totals are computed.
    """
    ranked = _with_rank_and_running_total(
        monthly_sales(spark, source, country_code=country_code),
        "sales_rank",
        rank_by,
        cumulative_by,
    )
    return ranked.orderBy("sales_rank", *REGION_COLUMNS, "order_month")


def monthly_sales_ranked_per_region(
    spark: SparkSession, source: SalesDataSource
) -> DataFrame:
    """Return monthly sales with ranks and running totals per country and region. Each region's top month has rank 1."""
    return _with_rank_and_running_total(
        monthly_sales(spark, source), "sales_rank", REGION_COLUMNS, REGION_COLUMNS
    )


def country_tax_profile(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Return, per country, the mean of its provinces' maximum tax rates and the share of provinces that have a rate."""
    data = load(spark, source)
    return country_tax_rates(data.provinces, data.tax_rates)


def monthly_sales_with_tax(
    spark: SparkSession,
    source: SalesDataSource,
    *,
    country_code: str | None = None,
    rank_by: Sequence[str] = ("country_code",),
    cumulative_by: Sequence[str] = ("region",),
) -> DataFrame:
    """Return ranked, cumulative monthly sales with the country's mean tax rate and tax coverage.

    Countries without provinces are dropped first, so they do not affect running totals of same-named regions elsewhere.
    """
    months = monthly_sales(spark, source, country_code=country_code)
    rates = country_tax_profile(spark, source).select(
        "country_code", "mean_tax_rate", "tax_coverage"
    )
    ranked = _with_rank_and_running_total(
        months.join(rates, "country_code"), "country_sales_rank", rank_by, cumulative_by
    )
    return ranked.select(
        *months.columns,
        "country_sales_rank",
        "cumulative_sum",
        "mean_tax_rate",
        "tax_coverage",
    )


def country_sales_report(
    spark: SparkSession, source: SalesDataSource, *, country_code: str = "US"
) -> DataFrame:
    """Return the monthly sales and tax report for one country."""
    return monthly_sales_with_tax(spark, source, country_code=country_code)


def sales_by_period(
    spark: SparkSession,
    source: SalesDataSource,
    *,
    period: str = "quarter",
    dimensions: Sequence[str] = REGION_COLUMNS,
) -> DataFrame:
    """Aggregate sales metrics by day, week, month, quarter or year, for orders with a known territory.

    :param dimensions: columns to group by: any order column, ``country_code``, ``region`` or ``customer_type``.
    """
    data = load(spark, source)
    orders = with_region(data.sales_orders, data.territories)
    if "customer_type" not in dimensions:
        return summarize_sales_by_period(orders, dimensions, period)
    period_column = f"{period}_start"
    customer_types = data.customers.select("customer_id", "customer_type")
    orders_with_period = orders.withColumn(
        period_column, period_start("order_ts", period)
    )
    return summarize_sales_by_buyer(
        orders_with_period,
        customer_types,
        [period_column, *dimensions],
        data.sales_orders,
    )


def weekly_sales_by_customer_type(
    spark: SparkSession,
    source: SalesDataSource,
    *,
    period: str = "week",
    dimensions: Sequence[str] = ("country_code", "customer_type"),
) -> DataFrame:
    """Aggregate sales by week (starting Monday), country and customer type.

    Customer types are not normalized, and unknown customers have a null type.
    """
    return sales_by_period(spark, source, period=period, dimensions=dimensions)


def daily_revenue_to_date(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Return each region's unrounded daily revenue and its running total."""
    data = load(spark, source)
    daily_revenue = regional_revenue(
        data.sales_orders,
        data.territories,
        to_calendar_date("order_ts").alias("order_date"),
    )
    return with_running_total(daily_revenue, "revenue", REGION_COLUMNS, "order_date")


def yearly_region_ranking(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Rank regions across all countries by unrounded revenue within each year."""
    data = load(spark, source)
    yearly_revenue = regional_revenue(
        data.sales_orders, data.territories, year_of("order_ts").alias("order_year")
    )
    return with_rank(yearly_revenue, "revenue", ["order_year"])
