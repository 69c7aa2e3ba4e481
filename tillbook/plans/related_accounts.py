"""Find related accounts: duplicate customers, households and fuzzy name matches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import total
from tillbook.functions.text import (
    normalize_email,
    normalize_text,
    full_name,
    normalize_phone,
)
from tillbook.operators.components import (
    connected_components,
    shared_key_edges,
    with_group_aggregates,
)
from tillbook.operators.customers import with_contact
from tillbook.operators.geography import with_home_address
from tillbook.operators.joins import skew_aware_join, get_shuffle_parallelism
from tillbook.operators.profiles import individual_totals
from tillbook.operators.spelling import find_one_edit_pairs
from tillbook.sources.dataset import SalesDataSource, load
from tillbook.storage.scratch import materialize

# Customers sharing a name and city are salted into buckets of about this size, so no single task builds all their pairs.
_NAMESAKES_PER_TILE = 256


def duplicate_customer_groups(
    spark: SparkSession, source: SalesDataSource
) -> DataFrame:
    """Assign each individual to a group of accounts linked by contact, email or phone, with the group's combined sales.

    Links are transitive. Placeholders such as ``n/a`` or ``000-000-0000`` are ignored.
    """
    data = load(spark, source)
    identifiers = {
        "contact": F.col("contact_id").cast("string"),
        "email": normalize_email("email_address"),
        "phone": normalize_phone("phone"),
    }
    customer_identifiers = materialize(
        with_contact(data.individuals, data.contacts, data.individuals)
        .withColumns(identifiers)
        .select("customer_id", *identifiers)
    )
    links = customer_identifiers.unpivot(
        "customer_id", list(identifiers), "kind", "identifier"
    ).dropna()
    labels = connected_components(
        shared_key_edges(links, "customer_id", ["kind", "identifier"])
    )
    members = individual_totals(data, "left").select(
        "customer_id",
        F.coalesce("number_of_orders", F.lit(0)).alias("group_orders"),
        F.col("total_amount").alias("group_amount"),
        F.col("last_order_ts").alias("group_last_order_ts"),
    )
    aggregations = {
        "group_orders": F.sum,
        "group_amount": total,
        "group_last_order_ts": F.max,
    }
    return with_group_aggregates(members, "customer_id", labels, aggregations)


def shared_address_groups(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Assign each customer with an address link to a group connected by current or former shared addresses."""
    links = load(spark, source).customer_addresses.dropna()
    labels = connected_components(
        shared_key_edges(links, "customer_id", ["address_id"])
    )
    # Assign each address to its lowest customer ID, so summing over a group gives its distinct address count.
    address_assignments = links.groupBy("address_id").agg(
        F.min("customer_id").alias("customer_id")
    )
    members = (
        address_assignments.unionByName(
            links.select("customer_id"), allowMissingColumns=True
        )
        .groupBy("customer_id")
        .agg(F.count("address_id").alias("group_addresses"))
    )
    return with_group_aggregates(
        members, "customer_id", labels, {"group_addresses": F.sum}
    )


def _expand_pairs_to_customers(
    pairs: DataFrame, side: str, salted_customers: DataFrame
) -> DataFrame:
    """Expand one ``side`` of each name pair to every customer with that name, using a salted join."""
    join_keys = ["spelling", "tile"]
    return (
        pairs.withColumn("spelling", F.col(f"{side}.spelling"))
        .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col(f"{side}.tiles") - 1)))
        # Fix the partition count, since AQE would size tasks by the join's input, which is much smaller than its output.
        .repartition(get_shuffle_parallelism(pairs.sparkSession), *join_keys)
        .join(
            salted_customers.withColumnRenamed("customer_id", f"person_{side}"),
            join_keys,
        )
        .drop(*join_keys)
    )


def similar_name_pairs(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Return pairs of individuals in the same city whose names are equal or one edit apart, ignoring case.

    Distinct names are matched first and only the matches are expanded to customers, so the remaining cost is
    proportional to the output size. For very common names, prefer the groups from ``person_match_model``.
    """
    data = load(spark, source)
    name_keys = ["province_id", "city", "name"]
    individuals_with_address = with_home_address(
        data.individuals, data, places=data.addresses
    )
    customer_names = materialize(
        with_contact(individuals_with_address, data.contacts, data.individuals, "inner")
        .withColumns(
            {
                "city": normalize_text("city"),
                "name": full_name(
                    normalize_text("first_name"), normalize_text("last_name")
                ),
            }
        )
        .select("customer_id", *name_keys)
    ).dropna()
    distinct_names = materialize(
        customer_names.groupBy(*name_keys).agg(
            F.min("customer_id").alias("spelling"), F.count("*").alias("namesakes")
        )
    ).withColumn("tiles", F.ceil(F.col("namesakes") / _NAMESAKES_PER_TILE))
    salted_customers = skew_aware_join(
        customer_names, distinct_names, name_keys, spread_by="customer_id"
    ).select(
        "customer_id",
        "spelling",
        F.pmod(F.xxhash64("customer_id"), F.col("tiles")).alias("tile"),
    )

    name_struct = F.struct("spelling", "tiles")
    exact_matches = distinct_names.filter(F.col("namesakes") > 1).select(
        name_struct.alias("a"), name_struct.alias("b")
    )
    fuzzy_matches = find_one_edit_pairs(
        distinct_names, "name", ["province_id", "city"], ["spelling", "tiles"]
    )
    pairs = _expand_pairs_to_customers(
        _expand_pairs_to_customers(
            exact_matches.unionByName(fuzzy_matches), "a", salted_customers
        ),
        "b",
        salted_customers,
    )
    id_a = F.col("person_a")
    id_b = F.col("person_b")
    names_differ = F.col("a") != F.col("b")
    return pairs.filter(names_differ | (id_a < id_b)).select(
        F.least(id_a, id_b).alias("customer_id_a"),
        F.greatest(id_a, id_b).alias("customer_id_b"),
        names_differ.cast("long").alias("distance"),
    )
