"""Components of the customer profile as standalone tables, for analysts who need only one of them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.customers import (
    INACTIVE_DAYS,
    LIFETIME_COLUMNS,
    build_identities,
    latest_order_time,
    lifetime_totals,
    filter_high_value_customers,
    with_activity_status,
    with_display_names,
    with_recency,
    with_street_parts,
)
from tillbook.operators.geography import (
    get_home_addresses,
    with_latest_link,
    resolve_addresses,
    with_home_address,
)
from tillbook.operators.profiles import buyers, individual_totals
from tillbook.sources.dataset import SalesDataSource, load


def customer_identity(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Return each individual's names, salutation, contact details and account. Text values are not normalized."""
    data = load(spark, source)
    return build_identities(data.individuals, data.contacts, data.customers)


def contact_display_names(
    spark: SparkSession, source: SalesDataSource, *, normalize_title: bool = False
) -> DataFrame:
    """Return the full name and salutation of every contact, including store contacts."""
    contacts = with_display_names(
        load(spark, source).contacts, normalize_title=normalize_title
    )
    return contacts.select("contact_id", "full_name", "addressing_title")


def latest_address(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Return each individual's distinct address count and highest linked address id, even if that address does not exist."""
    data = load(spark, source)
    address_stats = (
        data.customer_addresses.distinct()
        .groupBy("customer_id")
        .agg(
            F.max("address_id").alias("latest_address_id"),
            F.count("address_id").alias("address_count"),
        )
    )
    return (
        data.individuals.select("customer_id")
        .join(address_stats, "customer_id", "left")
        .fillna({"address_count": 0})
    )


def account_addresses(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Return every account, including stores, with its latest address id, or null if it has none."""
    data = load(spark, source)
    return with_latest_link(data.customers, data.customer_addresses)


def address_geography(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Return every address that resolves to a province and a territory. The two country codes can differ."""
    return resolve_addresses(load(spark, source)).select(
        "address_id",
        "address_line1",
        "address_line2",
        "city",
        "state",
        "territory_id",
        "territory_name",
        "province_country_code",
        "territory_country_code",
    )


def customer_homes(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Return the city, province and territory of every customer, of any type, whose latest address resolves."""
    data = load(spark, source)
    return get_home_addresses(data, resolve_addresses(data)).select(
        "customer_id", "address_id", "city", "state", "territory_name"
    )


def split_street_address(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Split each ``address_line1`` at its first space into house number and street name."""
    return with_street_parts(
        load(spark, source).addresses.select("address_id", "address_line1")
    )


def lifetime_metrics(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Return the order count, unrounded spend and latest order time of every buyer, even those missing from other tables."""
    return lifetime_totals(load(spark, source).sales_orders)


def customer_recency(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Return the days between each individual's last order and the latest order of any individual."""
    last_orders = individual_totals(load(spark, source)).select(
        "customer_id", "last_order_ts"
    )
    return with_recency(last_orders, latest_order_time(last_orders))


def buyer_activity(
    spark: SparkSession, source: SalesDataSource, *, inactive_days: int = INACTIVE_DAYS
) -> DataFrame:
    """Return the activity status of every buyer, including stores, as of the latest order of any buyer."""
    totals = lifetime_metrics(spark, source)
    return with_activity_status(
        with_recency(totals, latest_order_time(totals)), inactive_days
    )


def high_value_individuals(
    spark: SparkSession, source: SalesDataSource, *, territory_like: str = "North%"
) -> DataFrame:
    """Return the ids and unrounded metrics of high-value individuals in matching territories, without personal details."""
    data = load(spark, source)
    segment = filter_high_value_customers(
        with_home_address(buyers(data), data),
        F.col("territory_name").like(territory_like),
    )
    return segment.select(
        "customer_id", "territory_name", *LIFETIME_COLUMNS, "days_since_order"
    )
