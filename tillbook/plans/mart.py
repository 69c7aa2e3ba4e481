"""Sales mart: a star schema with an order fact table and four dimensions, where joins never drop an order.

Every ID referenced by an order has a dimension member, inferred if it is absent from the source tables. Null IDs map to
a single unknown member. Dimension keys are derived from the source ID alone, so they stay stable across loads as
members are added or removed, and the fact table gets its foreign keys without a join or shuffle.
"""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import to_calendar_date
from tillbook.functions.money import total
from tillbook.operators.customers import (
    IDENTITY_COLUMNS,
    with_account,
    with_contact,
    with_display_names,
)
from tillbook.operators.geography import with_home_address
from tillbook.operators.joins import skew_aware_join
from tillbook.operators.tax import country_tax_rates
from tillbook.session import run_concurrently
from tillbook.sources.dataset import SalesData, SalesDataSource
from tillbook.sources.identity import compute_snapshot_fingerprint
from tillbook.sources.schemas import SNAPSHOT_TABLES
from tillbook.sources.validation import load_validated_snapshot
from tillbook.storage.releases import Release, ReleaseValidationError
from tillbook.storage.scratch import resolve_output_folder

# Sentinel key of the unknown member, used for null IDs. A load fails validation if a real ID has this value.
MISSING_KEY = -9_000_000_000_000_000_001

_HOME = (
    *SNAPSHOT_TABLES["addresses"].columns,
    "state",
    "territory_id",
    "territory_name",
)


def _to_dimension_key(source_id: Column) -> Column:
    return F.coalesce(source_id, F.lit(MISSING_KEY))


def _to_date_key(day: Column) -> Column:
    return F.year(day).cast("long") * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def _build_dimension_members(
    name: str, source_df: DataFrame, referenced_df: DataFrame
) -> DataFrame:
    """Return ``member_key``, the ID column ``name`` and ``origin`` for each distinct ID in either input, plus null."""
    null_id_df = source_df.sparkSession.range(0, 1, numPartitions=1).select(
        F.lit(None).cast("long").alias(name)
    )
    referenced_ids_df = (
        referenced_df.select(name)
        .union(null_id_df)
        .withColumn("is_listed", F.lit(False))
    )
    ids_df = (
        referenced_ids_df.union(source_df.select(name, F.lit(True)))
        .groupBy(name)
        .agg(F.bool_or("is_listed").alias("is_listed"))
    )
    origin = (
        F.when(F.col(name).isNull(), "missing")
        .when(F.col("is_listed"), "listed")
        .otherwise("inferred")
    )
    return ids_df.select(
        _to_dimension_key(F.col(name)).alias("member_key"), name, origin.alias("origin")
    )


def customer_dimension(data: SalesData) -> DataFrame:
    """Build the customer dimension from accounts, individuals and buyers, with identity and latest address if known."""
    source_ids_df = data.customers.select("customer_id").union(
        data.individuals.select("customer_id")
    )
    accounts_df = with_account(
        _build_dimension_members("customer_id", source_ids_df, data.sales_orders),
        data.customers,
    )
    with_address_df = with_home_address(
        accounts_df.join(data.individuals, "customer_id", "left"), data, "left"
    )
    enriched_df = with_display_names(
        with_contact(with_address_df, data.contacts, data.individuals)
    )
    return enriched_df.select("member_key", "origin", *IDENTITY_COLUMNS, *_HOME)


def territory_dimension(data: SalesData) -> DataFrame:
    """Build the territory dimension from territories and orders, with each country's mean tax rate and tax coverage."""
    tax_rates_df = country_tax_rates(data.provinces, data.tax_rates).select(
        "country_code", "mean_tax_rate", "tax_coverage"
    )
    members_df = _build_dimension_members(
        "territory_id", data.territories, data.sales_orders
    )
    return members_df.join(
        skew_aware_join(data.territories, tax_rates_df, "country_code", "left"),
        "territory_id",
        "left",
    )


def salesperson_dimension(data: SalesData) -> DataFrame:
    """Infer the salesperson dimension from orders, since salespeople have no source table."""
    return _build_dimension_members(
        "salesperson_id", data.sales_orders.limit(0), data.sales_orders
    )


def date_dimension(data: SalesData) -> DataFrame:
    """Build the date dimension with every day from the first order to the last, including days without orders."""
    date_range_df = data.sales_orders.agg(
        F.sequence(
            to_calendar_date(F.min("order_ts")), to_calendar_date(F.max("order_ts"))
        ).alias("days")
    )
    dates_df = date_range_df.select(F.explode("days").alias("date")).withColumn(
        "date_id", _to_date_key(F.col("date"))
    )
    date_parts = {
        "year": F.year,
        "quarter": F.quarter,
        "month": F.month,
        "day_name": F.dayname,
    }
    calendar_df = _build_dimension_members("date_id", dates_df, dates_df.limit(0)).join(
        dates_df, "date_id", "left"
    )
    return calendar_df.withColumns(
        {name: extract_part("date") for name, extract_part in date_parts.items()}
    )


class Dimension(NamedTuple):
    """A dimension's builder function and optional label column."""

    build: Callable[[SalesData], DataFrame]
    label: str | None = None


DIMENSIONS = {
    "customer": Dimension(customer_dimension, "account_number"),
    "territory": Dimension(territory_dimension, "territory_name"),
    "salesperson": Dimension(salesperson_dimension),
    "date": Dimension(date_dimension),
}


def order_facts(orders: DataFrame) -> DataFrame:
    """Build the fact table, with one row per order and a ``<dimension>_key`` foreign key for each dimension."""
    foreign_keys = [
        _to_dimension_key(F.col(f"{name}_id")).alias(f"{name}_key")
        for name in DIMENSIONS
    ]
    with_date_id_df = orders.withColumn(
        "date_id", _to_date_key(to_calendar_date("order_ts"))
    )
    return with_date_id_df.select("order_id", *foreign_keys, "order_ts", "total_due")


def _aggregate_facts_by_member(
    name: str, members_df: DataFrame, facts_df: DataFrame
) -> DataFrame:
    """Aggregate order count and revenue per dimension member. Orphaned fact keys yield rows with a null ``origin``."""
    grouped = facts_df.groupBy(F.col(f"{name}_key").alias("member_key"))
    fact_totals_df = grouped.agg(
        F.count("*").alias("orders"), total("total_due").alias("total_amount")
    )
    label_column = DIMENSIONS[name].label
    return members_df.join(fact_totals_df, "member_key", "full").select(
        F.lit(name).alias("dimension"),
        F.col(f"{name}_id").alias("source_id"),
        "member_key",
        "origin",
        (F.col(label_column) if label_column else F.lit(None).cast("string")).alias(
            "label"
        ),
        F.coalesce("orders", F.lit(0)).alias("number_of_orders"),
        "total_amount",
    )


def _validate_star_schema(member_totals_df: DataFrame, orders: DataFrame) -> None:
    is_invalid = F.col("origin").isNull() | F.col("source_id").eqNullSafe(MISSING_KEY)
    control_totals = F.struct(
        F.sum("number_of_orders"), total("total_amount"), F.count_if(is_invalid)
    )
    actual = dict(member_totals_df.groupBy("dimension").agg(control_totals).collect())
    expected = (*orders.agg(F.count("*"), total("total_due")).first(), 0)
    if invalid_dimensions := [
        name for name in DIMENSIONS if actual.get(name) != expected
    ]:
        raise ReleaseValidationError(
            f"the facts do not resolve or add up to the orders by: {', '.join(invalid_dimensions)}"
        )


def sales_mart_build(
    spark: SparkSession,
    source: SalesDataSource,
    output: str | None = None,
    *,
    snapshot_id: str | None = None,
) -> DataFrame:
    """Write the star schema to ``sales_mart`` and return the stored order count and revenue per dimension member.

    A release contains ``order_facts``, a ``<name>_dimension`` table for each of ``DIMENSIONS``, and ``member_totals``.
    It becomes current (see ``get_current_release``) only if every foreign key resolves and each dimension's totals
    reconcile with the input orders.

    :param snapshot_id: identifies the snapshot instead of its files; see ``compute_snapshot_fingerprint``.
    """
    data = load_validated_snapshot(spark, source)
    fingerprint = compute_snapshot_fingerprint(
        spark, source, SNAPSHOT_TABLES, snapshot_id
    )
    release = Release(resolve_output_folder(spark, output) / "sales_mart", fingerprint)
    facts_df = release.table("order_facts", lambda: order_facts(data.sales_orders))

    def build_dimension_totals(name: str) -> DataFrame:
        return _aggregate_facts_by_member(
            name,
            release.table(f"{name}_dimension", lambda: DIMENSIONS[name].build(data)),
            facts_df,
        )

    dimension_totals = run_concurrently(spark, build_dimension_totals, DIMENSIONS)
    member_totals_df = release.table(
        "member_totals", lambda: reduce(DataFrame.unionByName, dimension_totals)
    )
    _validate_star_schema(member_totals_df, data.sales_orders)
    release.make_current()
    return member_totals_df
