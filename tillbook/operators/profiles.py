"""Customer profiles: one row per individual with identity, home address and lifetime sales."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.customers import (
    IDENTITY_COLUMNS,
    LIFETIME_COLUMNS,
    latest_order_time,
    lifetime_totals,
    with_account,
    with_contact,
    with_display_names,
    with_recency,
)
from tillbook.operators.geography import max_link_per_key, with_home_address
from tillbook.operators.joins import is_broadcastable, skew_aware_join
from tillbook.sources.dataset import SalesData
from tillbook.storage.scratch import materialize

ADDRESS_COLUMNS = ("city", "address_line1", "address_line2", "state", "country")
PROFILE_COLUMNS = (*IDENTITY_COLUMNS, *ADDRESS_COLUMNS, *LIFETIME_COLUMNS)

_SHORTLIST_FACTOR = 10
_COUNTRY_COLUMNS = {"name": "territory_name", "code": "territory_country_code"}


@dataclass(frozen=True)
class ProfileRules:
    """Options for the ambiguous business rules in the customer reports.

    :param keep_incomplete: keep individuals with no orders or no resolvable address.
    :param normalize_title: format the stored title ``Ms.`` as ``Ms. Lake`` instead of ``Ms.. Lake``.
    :param country_from: use the territory's ``name`` or its country ``code`` as the country.
    :param as_of_scope: derive the as-of date from the orders of ``individuals`` or from ``all`` orders.
    """

    keep_incomplete: bool = False
    normalize_title: bool = False
    country_from: Literal["name", "code"] = "name"
    as_of_scope: Literal["individuals", "all"] = "individuals"

    def __post_init__(self):
        if self.country_from not in _COUNTRY_COLUMNS:
            raise ValueError(
                f"country_from must be 'name' or 'code', not {self.country_from!r}"
            )
        if self.as_of_scope not in ("individuals", "all"):
            raise ValueError(
                f"as_of_scope must be 'individuals' or 'all', not {self.as_of_scope!r}"
            )

    @property
    def join_type(self) -> str:
        return "left" if self.keep_incomplete else "inner"


DEFAULT_PROFILE_RULES = ProfileRules()


def individual_totals(data: SalesData, how: str = "inner") -> DataFrame:
    """Join individuals to their lifetime metrics. An inner join drops those without orders."""
    return data.individuals.join(lifetime_totals(data.sales_orders), "customer_id", how)


def buyers(data: SalesData, rules: ProfileRules = DEFAULT_PROFILE_RULES) -> DataFrame:
    """Return individuals with lifetime metrics and recency, as a narrow DataFrame for filtering and ranking.

    The as-of time is computed before addresses are resolved, so it may come from a customer who is later dropped.
    """
    individuals = (
        individual_totals(data, "left")
        if rules.keep_incomplete
        else data.summary(individual_totals)
    )
    if rules.as_of_scope == "all":
        as_of = data.sales_orders.agg(F.max("order_ts")).scalar()
    else:
        as_of = latest_order_time(individuals)
    return with_recency(individuals.fillna({"number_of_orders": 0}), as_of)


def build_profiles(
    buyers_df: DataFrame, data: SalesData, rules: ProfileRules = DEFAULT_PROFILE_RULES
) -> DataFrame:
    """Enrich rows from ``buyers`` with account, home address and contact details.

    The joins on ``customer_id`` run first so they share one partitioning; the widest table is joined last.
    """
    address_df = with_home_address(
        with_account(buyers_df, data.customers), data, rules.join_type
    )
    profiles = with_display_names(
        with_contact(address_df, data.contacts, data.individuals),
        normalize_title=rules.normalize_title,
    )
    return profiles.withColumn("country", F.col(_COUNTRY_COLUMNS[rules.country_from]))


def _filter_tables_to_customers(buyers_df: DataFrame, data: SalesData) -> SalesData:
    """Filter the customer tables to a small set of buyers, without shuffling the non-matching rows."""

    def semi_join(table: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
        return skew_aware_join(table, keys_df.select(key), key, "left_semi")

    address_links = materialize(
        max_link_per_key(semi_join(data.customer_addresses, buyers_df, "customer_id"))
    )
    return data.replace(
        individuals=buyers_df.select("customer_id", "contact_id"),
        customers=semi_join(data.customers, buyers_df, "customer_id"),
        contacts=semi_join(data.contacts, buyers_df, "contact_id"),
        customer_addresses=address_links,
        addresses=semi_join(data.addresses, address_links, "address_id"),
    )


def get_top_profiles(
    buyers_df: DataFrame,
    data: SalesData,
    order_by: Sequence[Column],
    limit: int | None,
    rules: ProfileRules = DEFAULT_PROFILE_RULES,
) -> DataFrame:
    """Return the first ``limit`` profiles sorted by ``order_by``, or all of them if ``limit`` is None.

    If the lookup tables are too large to broadcast, only the top candidates are enriched at first.
    If too few of those have an address to reach ``limit``, this falls back to enriching all buyers.
    """
    if limit is None:
        return build_profiles(buyers_df, data, rules).orderBy(*order_by)
    if not all(
        is_broadcastable(table)
        for table in (data.contacts, data.addresses, data.customers)
    ):
        candidates = materialize(
            buyers_df.orderBy(*order_by).limit(limit * _SHORTLIST_FACTOR)
        )
        profiles = materialize(
            build_profiles(
                candidates, _filter_tables_to_customers(candidates, data), rules
            )
        )
        if profiles.count() >= limit or candidates.count() < limit * _SHORTLIST_FACTOR:
            return profiles.orderBy(*order_by).limit(limit)
    return build_profiles(buyers_df, data, rules).orderBy(*order_by).limit(limit)
