"""Point-in-time snapshots of individuals: features as of a cutoff date and labels from the following year."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import (
    to_calendar_date,
    days_between,
    is_in_months,
    month_start,
)
from tillbook.functions.money import sum_or_zero
from tillbook.operators.customers import filter_individuals
from tillbook.operators.histories import aggregate_customer_history, dated_orders
from tillbook.operators.profiles import individual_totals
from tillbook.sources.dataset import SalesData
from tillbook.storage.scratch import materialize

YEAR_DAYS = 365
SATURATION_ORDERS = 50


def latest_order_date(data: SalesData) -> date | None:
    """Return the date of the latest order by any individual, which serves as the as-of date."""

    def max_order_date(orders: DataFrame) -> date | None:
        return (
            individual_totals(data.replace(sales_orders=orders))
            .agg(to_calendar_date(F.max("last_order_ts")))
            .first()[0]
        )

    # The date is almost always in the latest month of orders, so try that first to avoid aggregating the full history.
    last_month = data.sales_orders.agg(month_start(F.max("order_ts"))).first()[0]
    return max_order_date(
        data.sales_orders.filter(is_in_months("order_ts", [last_month]))
    ) or max_order_date(data.sales_orders)


def build_snapshots(data: SalesData, cutoff: date | None, years: int = 1) -> DataFrame:
    """Build ``years`` yearly snapshots ending at ``cutoff``, each with one row per individual who had ordered by then.

    ``years_back`` identifies the snapshot. Only ``next_orders`` and ``next_spend`` use data after its cutoff.
    """
    last_cutoff = F.lit(cutoff).cast("date")
    grain = {"order_age": F.floor(days_between("order_ts", last_cutoff) / YEAR_DAYS)}
    age_years = F.col("order_age") - F.col("years_back")
    snapshot_cutoff = F.date_sub(last_cutoff, F.col("years_back") * YEAR_DAYS)

    def sum_orders(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("number_of_orders")).otherwise(0))

    def sum_spend(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("total_amount")))

    return (
        filter_individuals(
            aggregate_customer_history(dated_orders(data.sales_orders), grain),
            data.individuals,
        )
        .withColumn("years_back", F.explode(F.lit(list(range(years)))))
        .groupBy("customer_id", "years_back")
        .agg(
            days_between(
                F.max(F.when(age_years >= 0, F.col("last_order_ts"))), snapshot_cutoff
            ).alias("days_since_order"),
            days_between(F.min("first_order_ts"), snapshot_cutoff).alias(
                "days_since_first"
            ),
            sum_orders(age_years >= 0).alias("lifetime_orders"),
            sum_orders(age_years == 0).alias("prior_orders"),
            sum_orders(age_years == 1).alias("earlier_orders"),
            sum_spend(age_years >= 0).alias("lifetime_spend"),
            sum_spend(age_years == 0).alias("prior_spend"),
            sum_orders(age_years == -1).alias("next_orders"),
            sum_spend(age_years == -1).alias("next_spend"),
        )
        .filter(F.col("lifetime_orders") > 0)
    )


def build_training_and_scoring_sets(
    data: SalesData, cutoff: date | None
) -> tuple[DataFrame, DataFrame]:
    """Return the training snapshot, taken a year before ``cutoff``, and the scoring snapshot, taken at ``cutoff``.

    Training labels are fully observed by the cutoff. The cutoff defaults to a year before the latest order,
    which holds out the latest year for testing.
    """
    if cutoff is None and (as_of_date := latest_order_date(data)):
        cutoff = as_of_date - timedelta(days=YEAR_DAYS)
    snapshots = materialize(build_snapshots(data, cutoff, years=2))
    return snapshots.filter(F.col("years_back") == 1), snapshots.filter(
        F.col("years_back") == 0
    )


def order_rate() -> Column:
    """Return orders per year between the first and last order, adding one year to smooth short histories."""
    return F.col("lifetime_orders") / (
        (F.col("days_since_first") - F.col("days_since_order")) / YEAR_DAYS + 1
    )


def build_purchase_features(saturation: int) -> dict[str, Column]:
    """Build the model features. Counts are capped at ``saturation`` so that one outlier account cannot dominate a fit."""
    days_since_order = F.col("days_since_order")

    def capped_log(count: Column) -> Column:
        return F.log1p(F.least(count, F.lit(saturation)))

    return {
        "recency": F.log1p(days_since_order / 30),
        "tenure": F.log1p(F.col("days_since_first") / YEAR_DAYS),
        "lifetime_orders": capped_log(F.col("lifetime_orders")),
        "prior_orders": capped_log(F.col("prior_orders")),
        "earlier_orders": capped_log(F.col("earlier_orders")),
        "order_rate": capped_log(order_rate()),
        "missed_orders": capped_log(order_rate() * days_since_order / YEAR_DAYS),
        "one_time_buyer": (F.col("lifetime_orders") == 1).cast("double"),
    }
