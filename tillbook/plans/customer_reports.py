"""Reports on individual customers, covering identity, address, lifetime spend and activity status."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import round_amount
from tillbook.operators.customers import (
    HIGH_VALUE_ORDERS,
    HIGH_VALUE_TOTAL,
    IDENTITY_COLUMNS,
    INACTIVE_DAYS,
    LIFETIME_COLUMNS,
    RECENCY_COLUMNS,
    Amount,
    filter_high_value_customers,
    with_activity_status,
    with_contact,
    with_street_parts,
)
from tillbook.operators.geography import with_home_address
from tillbook.operators.profiles import (
    PROFILE_COLUMNS,
    DEFAULT_PROFILE_RULES,
    ProfileRules,
    buyers,
    build_profiles,
    get_top_profiles,
)
from tillbook.sources.dataset import SalesDataSource, load

# Country codes included in the North America report by default.
NORTH_AMERICA = ("US", "CA", "MX")


def _format_report(df: DataFrame, columns: Sequence[str], places: int) -> DataFrame:
    return df.withColumn("total_amount", round_amount("total_amount", places)).select(
        *columns
    )


def customer_profile(
    spark: SparkSession,
    source: SalesDataSource,
    *,
    rules: ProfileRules = DEFAULT_PROFILE_RULES,
) -> DataFrame:
    """Return the unrounded profile of each individual with at least one order and a resolvable latest address."""
    data = load(spark, source)
    return build_profiles(buyers(data, rules), data, rules).select(*PROFILE_COLUMNS)


def customer_overview(
    spark: SparkSession,
    source: SalesDataSource,
    *,
    limit: int | None = 200,
    rules: ProfileRules = DEFAULT_PROFILE_RULES,
) -> DataFrame:
    """Return the highest-spending individuals, sorted by rounded total with ties broken by ascending customer ID."""
    data = load(spark, source)
    sort_keys = [round_amount("total_amount", 3).desc(), F.col("customer_id")]
    buyers_df = buyers(data, rules).drop(*RECENCY_COLUMNS)
    return _format_report(
        get_top_profiles(buyers_df, data, sort_keys, limit, rules), PROFILE_COLUMNS, 3
    )


def lapsed_customers(
    spark: SparkSession,
    source: SalesDataSource,
    *,
    inactive_days: int = INACTIVE_DAYS,
    limit: int | None = 200,
    rules: ProfileRules = DEFAULT_PROFILE_RULES,
) -> DataFrame:
    """Return the top win-back candidates by unrounded spend: individuals inactive for at least ``inactive_days``."""
    data = load(spark, source)
    lapsed_df = buyers(data, rules).filter(F.col("days_since_order") >= inactive_days)
    sort_keys = [F.desc("total_amount"), F.col("customer_id")]
    return _format_report(
        get_top_profiles(lapsed_df, data, sort_keys, limit, rules),
        (*PROFILE_COLUMNS, *RECENCY_COLUMNS),
        3,
    )


def customer_activity(
    spark: SparkSession,
    source: SalesDataSource,
    *,
    inactive_days: int = INACTIVE_DAYS,
    limit: int | None = 500,
    rules: ProfileRules = DEFAULT_PROFILE_RULES,
) -> DataFrame:
    """Return the individuals with the highest IDs in descending order, each labeled ``ACTIVE`` or ``INACTIVE``."""
    data = load(spark, source)
    buyers_df = with_activity_status(buyers(data, rules), inactive_days)
    profiles_df = get_top_profiles(
        buyers_df, data, [F.desc("customer_id")], limit, rules
    )
    return _format_report(
        profiles_df, (*PROFILE_COLUMNS, *RECENCY_COLUMNS, "activity_status"), 3
    )


def active_regional_customers(
    spark: SparkSession,
    source: SalesDataSource,
    *,
    territory_like: str = "North%",
    country_codes: Sequence[str] | None = None,
    min_total: Amount = HIGH_VALUE_TOTAL,
    min_orders: int = HIGH_VALUE_ORDERS,
    inactive_days: int = INACTIVE_DAYS,
    rules: ProfileRules = DEFAULT_PROFILE_RULES,
    ordered: bool = True,
) -> DataFrame:
    """Build a mailing list of active, high-value individuals in an area, with street number and name split out.

    :param territory_like: ``LIKE`` pattern matched against the home territory name.
    :param country_codes: if set, filter on the territory's country code instead of ``territory_like``.
    :param ordered: whether to sort by country, state, last order timestamp and customer ID.
    """
    data = load(spark, source)
    if country_codes is None:
        area_filter = F.col("territory_name").like(territory_like)
    else:
        area_filter = F.col("territory_country_code").isin(list(country_codes))
    buyers_df = with_activity_status(buyers(data, rules), inactive_days)
    segment_df = filter_high_value_customers(
        build_profiles(buyers_df, data, rules),
        area_filter,
        min_total,
        min_orders,
        inactive_days,
    )
    address_columns = (
        "city",
        "address_line1",
        "street_number",
        "street_name",
        "address_line2",
        "state",
        "country",
    )
    report_df = _format_report(
        with_street_parts(segment_df),
        (
            *IDENTITY_COLUMNS,
            *address_columns,
            *LIFETIME_COLUMNS,
            *RECENCY_COLUMNS,
            "activity_status",
        ),
        2,
    )
    return (
        report_df.orderBy("country", "state", "last_order_ts", "customer_id")
        if ordered
        else report_df
    )


def all_individuals_overview(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Return a profile for each customer in ``individuals`` or with account type ``I``. Unmatched fields are null.

    For use in mailings, the salutation is normalized and ``country`` holds the country code.
    """
    data = load(spark, source)
    individual_accounts_df = data.customers.filter(
        F.col("customer_type") == "I"
    ).select("customer_id")
    unmatched_df = individual_accounts_df.join(
        data.individuals, "customer_id", "left_anti"
    )
    extended_data = data.replace(
        individuals=data.individuals.unionByName(unmatched_df, allowMissingColumns=True)
    )
    rules = ProfileRules(
        keep_incomplete=True, normalize_title=True, country_from="code"
    )
    return _format_report(
        build_profiles(buyers(extended_data, rules), extended_data, rules),
        PROFILE_COLUMNS,
        3,
    )


def north_america_active_customers(
    spark: SparkSession,
    source: SalesDataSource,
    *,
    country_codes: Sequence[str] = NORTH_AMERICA,
    min_total: Amount = HIGH_VALUE_TOTAL,
    min_orders: int = 5,
    inactive_days: int = INACTIVE_DAYS,
) -> DataFrame:
    """Return active, high-value individuals living in ``country_codes``, as of the latest order across all customers."""
    data = load(spark, source)
    buyers_df = with_home_address(buyers(data, ProfileRules(as_of_scope="all")), data)
    area_filter = F.col("territory_country_code").isin(list(country_codes))
    segment_df = filter_high_value_customers(
        buyers_df, area_filter, min_total, min_orders, inactive_days
    )
    renamed_df = segment_df.withColumnRenamed("territory_country_code", "country_code")
    contact_columns = (
        "customer_id",
        "first_name",
        "last_name",
        "email_address",
        "phone",
        "city",
        "state",
        "country_code",
    )
    return _format_report(
        with_contact(renamed_df, data.contacts, data.individuals),
        (*contact_columns, *LIFETIME_COLUMNS, *RECENCY_COLUMNS),
        2,
    )
