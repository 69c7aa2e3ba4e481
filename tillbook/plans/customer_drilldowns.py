"""Intermediate steps of the customer reports, run on full tables to trace the lineage of a name, location or metric."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import round_amount
from tillbook.functions.text import (
    first_space,
    full_name,
    format_salutation,
    street_name,
    street_number,
)
from tillbook.operators.customers import (
    INACTIVE_DAYS,
    LIFETIME_COLUMNS,
    is_high_value,
    lifetime_totals,
    with_contact,
)
from tillbook.operators.geography import (
    max_link_per_key,
    with_latest_link,
    resolve_addresses,
    with_home_address,
)
from tillbook.operators.joins import skew_aware_join
from tillbook.operators.profiles import buyers, build_profiles
from tillbook.operators.tax import max_tax_rate_per_province, with_max_tax_rate
from tillbook.sources.dataset import SalesDataSource, load


def contact_directory(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Return the name, email and phone of every contact, with short column names."""
    name = full_name("first_name", "last_name").alias("name")
    return load(spark, source).contacts.select(
        "contact_id", name, F.col("email_address").alias("email"), "phone"
    )


def contact_full_names(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Return each contact's first name, last name and derived full name."""
    names = load(spark, source).contacts.select("contact_id", "first_name", "last_name")
    return names.withColumn("full_name", full_name("first_name", "last_name"))


def contact_salutations(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Return each contact's salutation and whether it comes from a title or from the fallback."""
    return load(spark, source).contacts.select(
        "contact_id",
        format_salutation("title", "last_name").alias("addressing_title"),
        F.when(F.col("title").isNull(), "fallback")
        .otherwise("title")
        .alias("made_from"),
    )


def untitled_contacts(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Return contacts whose title is null. A blank title is not treated as missing."""
    return (
        load(spark, source)
        .contacts.filter(F.col("title").isNull())
        .select("contact_id", "first_name", "last_name")
    )


def individual_contacts(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Return each individual's email and phone, or nulls if the contact record is missing."""
    data = load(spark, source)
    individuals = with_contact(data.individuals, data.contacts, data.individuals)
    return individuals.select("customer_id", "contact_id", "email_address", "phone")


def address_links(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Return the deduplicated links between customers and addresses."""
    return load(spark, source).customer_addresses.distinct()


def individual_address_ids(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Return the address id that the reports use for each individual."""
    data = load(spark, source)
    return with_latest_link(
        data.individuals.select("customer_id"), data.customer_addresses
    )


def address_split_points(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Return the position at which each ``address_line1`` is split, or 0 if it contains no space."""
    position = first_space("address_line1").cast("long").alias("first_space")
    return load(spark, source).addresses.select("address_id", "address_line1", position)


def house_numbers(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Return the house number parsed from each address."""
    return load(spark, source).addresses.select(
        "address_id", street_number("address_line1").alias("street_number")
    )


def street_names(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Return the street name parsed from each address."""
    return load(spark, source).addresses.select(
        "address_id", street_name("address_line1").alias("street_name")
    )


def area_addresses(
    spark: SparkSession, source: SalesDataSource, *, territory_like: str = "North%"
) -> DataFrame:
    """Return the addresses whose territory matches ``territory_like``, to verify the pattern before a mailing."""
    matched = resolve_addresses(load(spark, source)).filter(
        F.col("territory_name").like(territory_like)
    )
    return matched.select(
        "address_id", "city", "territory_name", "territory_country_code"
    )


def address_tax_rates(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Return the tax rate for each address, or null if its province has none."""
    data = load(spark, source)
    with_rates = skew_aware_join(
        data.addresses,
        max_tax_rate_per_province(data.tax_rates),
        "province_id",
        "left",
        spread_by="address_id",
    )
    return with_rates.select("address_id", "province_id", "tax_rate")


def address_tax_coverage(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Return the fraction of addresses with a known tax rate per country, i.e. coverage weighted by address count."""
    data = load(spark, source)
    with_rates = skew_aware_join(
        data.addresses, with_max_tax_rate(data.provinces, data.tax_rates), "province_id"
    )
    return with_rates.groupBy("country_code").agg(
        (F.count("tax_rate") / F.count("address_id")).alias("coverage")
    )


def customer_spend(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Return each buyer's unrounded spend."""
    return lifetime_totals(load(spark, source).sales_orders).select(
        "customer_id", "total_amount"
    )


def spend_as_reported(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Return each buyer's spend, also rounded to three and two decimal places as in the reports."""
    rounded_cols = {
        "three_places": round_amount("total_amount", 3),
        "two_places": round_amount("total_amount", 2),
    }
    return customer_spend(spark, source).withColumns(rounded_cols)


def top_spenders(
    spark: SparkSession, source: SalesDataSource, *, limit: int = 200
) -> DataFrame:
    """Return the highest-spending buyers, before stores and customers without an address are filtered out."""
    return (
        customer_spend(spark, source)
        .orderBy(F.desc("total_amount"), "customer_id")
        .limit(limit)
    )


def lapsed_individuals(
    spark: SparkSession, source: SalesDataSource, *, inactive_days: int = INACTIVE_DAYS
) -> DataFrame:
    """Return all lapsed individuals, regardless of location."""
    lapsed = buyers(load(spark, source)).filter(
        F.col("days_since_order") >= inactive_days
    )
    return lapsed.select("customer_id", *LIFETIME_COLUMNS, "days_since_order")


def high_value_buyers(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Return all recently active individuals who meet the spend or order count threshold, regardless of location."""
    return (
        buyers(load(spark, source))
        .filter(is_high_value())
        .select("customer_id", *LIFETIME_COLUMNS)
    )


def profile_keys(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Return the join keys used to build each individual's profile, with their order count."""
    data = load(spark, source)
    return spark.sql(
        """
        WITH located AS (SELECT * FROM {individuals} LEFT JOIN {links} USING (customer_id)),
             counted AS (SELECT customer_id, count(*) AS number_of_orders FROM {orders} GROUP BY customer_id)
        SELECT * FROM located JOIN counted USING (customer_id)
        """,
        individuals=data.individuals,
        links=max_link_per_key(data.customer_addresses),
        orders=data.sales_orders,
    )


def profile_join_path(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Return the identifiers of the source rows joined into each profile."""
    data = load(spark, source)
    id_cols = (
        "customer_id",
        "account_number",
        "contact_id",
        "email_address",
        "address_id",
        "province_id",
        "territory_id",
    )
    return build_profiles(buyers(data), data).select(*id_cols, "number_of_orders")


def customers_by_place(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Return all reportable individuals in mailing order: by territory, province, last order time and id."""
    data = load(spark, source)
    sort_cols = ("territory_name", "state", "last_order_ts", "customer_id")
    return with_home_address(buyers(data), data).select(*sort_cols).orderBy(*sort_cols)
