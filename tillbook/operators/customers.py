"""Customer identity, lifetime order totals and activity status."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import days_between
from tillbook.functions.money import total
from tillbook.functions.text import (
    full_name,
    format_salutation,
    street_name,
    street_number,
    tidy_title,
)
from tillbook.operators.joins import skew_aware_join

# Business rules: days without an order until a customer is inactive, and the
# lifetime spend or number of orders that makes a customer high-value.
INACTIVE_DAYS = 365
HIGH_VALUE_TOTAL = 2500
HIGH_VALUE_ORDERS = 6

IDENTITY_COLUMNS = (
    "customer_id",
    "first_name",
    "last_name",
    "full_name",
    "addressing_title",
    "email_address",
    "phone",
    "account_number",
    "customer_type",
)
LIFETIME_COLUMNS = ("number_of_orders", "total_amount", "last_order_ts")
RECENCY_COLUMNS = ("as_of_ts", "days_since_order")

Amount = int | Decimal


def with_display_names(
    df: DataFrame, fallback: str = "Dear", normalize_title: bool = False
) -> DataFrame:
    """Add ``full_name`` and the salutation ``addressing_title``.

    :param normalize_title: normalize each title to exactly one full stop, and treat blank titles as missing.
    """
    title = tidy_title("title") if normalize_title else F.col("title")
    named_df = df.withColumn("full_name", full_name("first_name", "last_name"))
    return named_df.withColumn(
        "addressing_title", format_salutation(title, "last_name", fallback)
    )


def with_account(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the account number and type, or nulls if there is no account. Expects few rows per customer."""
    return df.join(customers, "customer_id", "left")


def with_contact(
    df: DataFrame, contacts: DataFrame, individuals: DataFrame, how: str = "left"
) -> DataFrame:
    """Join contact details on ``contact_id``, which may be skewed because many ``individuals`` share one or have none."""
    return skew_aware_join(
        df, contacts, "contact_id", how, spread_by="customer_id", keys_like=individuals
    )


def build_identities(
    individuals: DataFrame, contacts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the names, contact details and account of every individual, including those with no match."""
    enriched_df = with_contact(
        with_account(individuals, customers), contacts, individuals
    )
    return with_display_names(enriched_df).select(*IDENTITY_COLUMNS)


def filter_individuals(df: DataFrame, individuals: DataFrame) -> DataFrame:
    """Keep the rows that belong to individuals. Aggregate orders per customer first to avoid a skewed join."""
    # Use an inner join, because the optimizer would push a semi join below that aggregation.
    return df.join(individuals.select("customer_id"), "customer_id")


def with_is_individual(df: DataFrame, individuals: DataFrame) -> DataFrame:
    """Add the ``is_individual`` flag, which is false for a null id. Expects few rows per customer."""
    flagged_df = df.join(
        individuals.select("customer_id", F.lit(True).alias("is_individual")),
        "customer_id",
        "left",
    )
    return flagged_df.fillna({"is_individual": False})


def lifetime_totals(orders: DataFrame) -> DataFrame:
    """Compute the order count, unrounded spend and latest order timestamp of each customer with an order."""
    return (
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("number_of_orders"),
            total("total_due").alias("total_amount"),
            F.max("order_ts").alias("last_order_ts"),
        )
    )


def latest_order_time(totals: DataFrame) -> Column:
    """Return the latest ``last_order_ts`` in ``totals`` as a scalar subquery, for use as the as-of timestamp."""
    # Referencing every lifetime column keeps this aggregation identical to the outer query's,
    # so Spark reuses its shuffle instead of scanning the orders again.
    metric_cols = [
        name for name in reversed(LIFETIME_COLUMNS) if name in totals.columns
    ]
    return totals.agg(F.max(F.struct(*metric_cols))["last_order_ts"]).scalar()


def with_recency(df: DataFrame, as_of: Column) -> DataFrame:
    """Add ``as_of_ts`` and ``days_since_order``, the calendar days from ``last_order_ts`` to ``as_of_ts``."""
    return df.withColumn("as_of_ts", as_of).withColumn(
        "days_since_order", days_between("last_order_ts", "as_of_ts")
    )


def activity_status(
    days_since_order: Column, inactive_days: int = INACTIVE_DAYS
) -> Column:
    """Return ``INACTIVE`` at or above the threshold, and ``ACTIVE`` below it or when ``days_since_order`` is null."""
    return F.when(days_since_order >= inactive_days, "INACTIVE").otherwise("ACTIVE")


def with_activity_status(
    df: DataFrame, inactive_days: int = INACTIVE_DAYS
) -> DataFrame:
    """Add ``activity_status`` based on ``days_since_order``. Customers with no orders are inactive."""
    recency_status = activity_status(F.col("days_since_order"), inactive_days)
    return df.withColumn(
        "activity_status",
        F.when(F.col("number_of_orders") == 0, "INACTIVE").otherwise(recency_status),
    )


def is_high_value(
    min_total: Amount = HIGH_VALUE_TOTAL,
    min_orders: int = HIGH_VALUE_ORDERS,
    inactive_days: int = INACTIVE_DAYS,
) -> Column:
    """Return whether a customer has a known recent order and meets the spend or order count threshold.

    Evaluate this before rounding: 2499.996 does not meet a threshold of 2500.
    """
    meets_threshold = (F.col("total_amount") >= min_total) | (
        F.col("number_of_orders") >= min_orders
    )
    return (F.col("days_since_order") < inactive_days) & meets_threshold


def filter_high_value_customers(
    df: DataFrame,
    area_filter: Column,
    min_total: Amount = HIGH_VALUE_TOTAL,
    min_orders: int = HIGH_VALUE_ORDERS,
    inactive_days: int = INACTIVE_DAYS,
) -> DataFrame:
    """Keep the high-value customers that match ``area_filter``."""
    return df.filter(area_filter & is_high_value(min_total, min_orders, inactive_days))


def with_street_parts(df: DataFrame, address_col: str = "address_line1") -> DataFrame:
    """Add ``street_number`` and ``street_name`` by splitting ``address_col`` on its first space."""
    return df.withColumns(
        {
            "street_number": street_number(address_col),
            "street_name": street_name(address_col),
        }
    )
