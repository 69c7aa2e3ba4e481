"""Geography lookups for customer home addresses and for the territories where sales are booked."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.joins import skew_aware_join
from tillbook.sources.dataset import SalesData

REGION_COLUMNS = ("country_code", "region")


def max_link_per_key(
    links: DataFrame, key: str = "customer_id", link_id: str = "address_id"
) -> DataFrame:
    """Return the maximum ``link_id`` per key. Ids increase over time, so this is the latest link."""
    return (
        links.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(link_id).alias(link_id))
    )


def with_latest_link(
    entities: DataFrame,
    links: DataFrame,
    key: str = "customer_id",
    link_id: str = "address_id",
) -> DataFrame:
    """Add each entity's latest link, or null if it has none. Multiple links never cause join fan-out."""
    return entities.join(max_link_per_key(links, key, link_id), key, "left")


def with_province(df: DataFrame, provinces: DataFrame, how: str = "inner") -> DataFrame:
    """Resolve ``province_id`` to ``state``, ``province_country_code`` and the province's ``territory_id``."""
    lookup_df = provinces.withColumnsRenamed(
        {"province_name": "state", "country_code": "province_country_code"}
    )
    return skew_aware_join(df, lookup_df, "province_id", how)


def with_territory(
    df: DataFrame, territories: DataFrame, how: str = "inner"
) -> DataFrame:
    """Resolve ``territory_id`` to ``territory_name`` and ``territory_country_code``."""
    return skew_aware_join(
        df,
        territories.withColumnRenamed("country_code", "territory_country_code"),
        "territory_id",
        how,
    )


def resolve_addresses(data: SalesData, how: str = "inner") -> DataFrame:
    """Join addresses to their province and territory. An inner join drops unmatched addresses."""
    return with_territory(
        with_province(data.addresses, data.provinces, how), data.territories, how
    )


def with_geography(
    df: DataFrame, data: SalesData, how: str = "inner", places: DataFrame | None = None
) -> DataFrame:
    """Look up a customer's ``address_id`` in ``places``, which defaults to the output of ``resolve_addresses``.

    Many customers can share one address, such as a pickup point, so this uses a skew-aware join.
    """
    places = resolve_addresses(data, how) if places is None else places
    return skew_aware_join(
        df,
        places,
        "address_id",
        how,
        spread_by="customer_id",
        keys_like=data.customer_addresses,
    )


def with_home_address(
    df: DataFrame, data: SalesData, how: str = "inner", places: DataFrame | None = None
) -> DataFrame:
    """Add the geography of each customer's latest address, without falling back to older addresses."""
    return with_geography(
        with_latest_link(df, data.customer_addresses), data, how, places
    )


def get_home_addresses(data: SalesData, places: DataFrame) -> DataFrame:
    """Return one row per customer of any type whose latest address is in ``places``."""
    return with_geography(
        max_link_per_key(data.customer_addresses), data, places=places
    )


def with_region(df: DataFrame, territories: DataFrame, how: str = "inner") -> DataFrame:
    """Resolve the ``territory_id`` of a sale to ``country_code`` and ``region``."""
    return skew_aware_join(
        df,
        territories.withColumnRenamed("territory_name", "region"),
        "territory_id",
        how,
    )


def merge_territories(
    df: DataFrame,
    territories: DataFrame,
    group_cols: Sequence[str] = REGION_COLUMNS,
    how: str = "inner",
) -> DataFrame:
    """Map territories with equal ``group_cols`` to one canonical ``territory_id``. Unknown ids are dropped or set to null.

    Grouping orders by this id and joining the names afterwards with ``with_region`` gives the same groups
    as grouping by name, but keeps string columns out of the large aggregation and its shuffle.
    """
    id_mapping = territories.withColumnRenamed("territory_name", "region").select(
        "territory_id",
        F.min("territory_id").over(Window.partitionBy(*group_cols)).alias("_shared_id"),
    )
    return (
        skew_aware_join(df, id_mapping, "territory_id", how)
        .drop("territory_id")
        .withColumnRenamed("_shared_id", "territory_id")
    )
