"""Customer acquisition, retention, lapse and win-back reports. Only orders with a customer and a timestamp are used."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import (
    to_calendar_date,
    days_between,
    month_index,
    month_start,
    month_sequence,
    year_of,
)
from tillbook.functions.money import share, sum_or_zero
from tillbook.operators.customers import (
    INACTIVE_DAYS,
    filter_individuals,
    with_is_individual,
)
from tillbook.operators.histories import (
    sessionize_orders,
    aggregate_customer_history,
    dated_orders,
    aggregate_daily_orders,
)
from tillbook.operators.percentiles import reaches, with_cumulative_counts
from tillbook.sources.dataset import SalesData, SalesDataSource, load
from tillbook.storage.scratch import materialize


def _get_purchase_months(data: SalesData, name: str) -> DataFrame:
    months = aggregate_customer_history(
        dated_orders(data.sales_orders), {name: month_start("order_ts")}
    )
    return filter_individuals(months, data.individuals)


def monthly_active_base(
    spark: SparkSession, source: SalesDataSource, *, inactive_days: int = INACTIVE_DAYS
) -> DataFrame:
    """Count active, inactive, new, newly lapsed and won-back individuals as of each month end.

    A customer's status between consecutive purchase months is derived from the month in which they would lapse.
    Customers with identical intervals are pre-aggregated before the intervals are exploded into months.
    """
    if inactive_days < 31:
        raise ValueError("month ends cannot show lapses that take less than a month")
    customer_window = Window.partitionBy("customer_id").orderBy("bought")
    purchase_month = F.col("bought")
    lapse_month = F.col("lapses")
    month = F.col("month")
    previous_lapse_month = F.lag(lapse_month).over(customer_window)
    intervals = materialize(
        _get_purchase_months(load(spark, source), "bought")
        .withColumn(
            "lapses",
            month_start(F.date_add(to_calendar_date("last_order_ts"), inactive_days)),
        )
        .withColumns(
            {
                "arrival": F.when(previous_lapse_month.isNull(), "new").when(
                    previous_lapse_month < purchase_month, "won_back"
                ),
                "until": F.add_months(F.lead(purchase_month).over(customer_window), -1),
            }
        )
        .groupBy("bought", "lapses", "arrival", "until")
        .count()
    )

    def count_customers(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        intervals.withColumn(
            "until", F.coalesce("until", intervals.agg(F.max(purchase_month)).scalar())
        )
        .withColumn("month", F.explode(month_sequence("bought", "until")))
        .groupBy(F.last_day(month).alias("month_end"))
        .agg(
            count_customers(month < lapse_month).alias("active_customers"),
            count_customers(month >= lapse_month).alias("inactive_customers"),
            count_customers(
                (month == purchase_month) & (F.col("arrival") == "new")
            ).alias("new_customers"),
            count_customers(month == lapse_month).alias("newly_lapsed"),
            count_customers(
                (month == purchase_month) & (F.col("arrival") == "won_back")
            ).alias("won_back"),
        )
    )


def customer_activity_spells(
    spark: SparkSession, source: SalesDataSource, *, inactive_days: int = INACTIVE_DAYS
) -> DataFrame:
    """Sessionize each individual's orders, starting a new numbered session after a gap of ``inactive_days`` or more."""
    data = load(spark, source)
    return sessionize_orders(
        aggregate_daily_orders(data.sales_orders, data.individuals), inactive_days
    )


def cohort_retention(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Return monthly buyers, retention and cumulative spend for cohorts of individuals by first purchase month."""
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    months_since = (month_index("order_month") - month_index("cohort_month")).cast(
        "long"
    )
    cohort_size = F.first("buyers").over(cohort_window)
    return (
        _get_purchase_months(load(spark, source), "order_month")
        .withColumn(
            "cohort_month", F.min("order_month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            F.count("*").alias("buyers"),
            sum_or_zero("total_amount").alias("total_amount"),
        )
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "buyers",
            share(F.col("buyers"), cohort_size).alias("retention"),
            "total_amount",
            F.sum("total_amount").over(cohort_window).alias("cumulative_amount"),
        )
    )


def reorder_intervals(
    spark: SparkSession, source: SalesDataSource, *, inactive_days: int = INACTIVE_DAYS
) -> DataFrame:
    """Summarize the days between a customer's order dates by year and ``is_individual``, to assess the inactivity threshold.

    Percentiles are exact. They are computed from a histogram with at most one row per group and gap length.
    """
    data = load(spark, source)
    previous_order_date = F.lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    days, count = F.col("days"), F.col("count")
    gaps = (
        aggregate_customer_history(
            dated_orders(data.sales_orders),
            {"order_date": to_calendar_date("order_ts")},
        )
        .withColumn("days", days_between(previous_order_date, "order_date"))
        .filter(days.isNotNull())
        .select("customer_id", year_of("order_date").alias("order_year"), days)
    )
    group_keys = ["order_year", "is_individual"]
    histogram = (
        with_is_individual(gaps, data.individuals).groupBy(*group_keys, days).count()
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(reaches(F.col("rows_so_far"), F.col("group_rows"), percent), days)
        )

    return (
        with_cumulative_counts(histogram, group_keys, "days")
        .groupBy(*group_keys)
        .agg(
            F.sum(count).alias("number_of_gaps"),
            share(F.sum(days * count), F.sum(count)).alias("mean_days"),
            percentile(50).alias("median_days"),
            percentile(90).alias("p90_days"),
            percentile(99).alias("p99_days"),
            share(
                F.sum(F.when(days >= inactive_days, count).otherwise(0)), F.sum(count)
            ).alias("lapse_share"),
        )
    )
