"""Merge duplicate customer accounts based on manual match reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.components import connected_components
from tillbook.operators.customers import lifetime_totals
from tillbook.operators.geography import max_link_per_key
from tillbook.operators.joins import skew_aware_join
from tillbook.operators.profiles import individual_totals
from tillbook.plans.publishing import SUITE
from tillbook.session import run_concurrently
from tillbook.sources.dataset import SalesData, SalesDataSource, load
from tillbook.sources.identity import compute_snapshot_fingerprint
from tillbook.sources.schemas import CUSTOMER_TABLES
from tillbook.storage.releases import Release, ReleaseValidationError
from tillbook.storage.scratch import materialize, resolve_output_folder

# An absorbed account's rows are deleted from ACCOUNT_TABLES and reassigned to the survivor in MOVING_TABLES.
ACCOUNT_TABLES = ("individuals", "customers")
MOVING_TABLES = ("customer_addresses", "sales_orders")
REPORTS = tuple(
    name for name, report in SUITE.items() if report.summary is individual_totals
)

_SIDES = ("customer_id_a", "customer_id_b")


def _get_intra_group_reviews(groups: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the reviews that compare two different accounts in the same group, with their ``group_id``."""
    pairs = reviews.filter(F.col("customer_id_a") != F.col("customer_id_b"))
    for id_col, group_col in zip(_SIDES, ("group_id", "other_group_id")):
        accounts = groups.select(
            F.col("customer_id").alias(id_col), F.col("group_id").alias(group_col)
        )
        pairs = skew_aware_join(
            pairs, accounts, id_col, spread_by="review_id", keys_like=reviews
        )
    return pairs.filter(F.col("group_id") == F.col("other_group_id")).select(
        *reviews.columns, "group_id"
    )


def resolve_review_outcomes(reviews: DataFrame, individuals: DataFrame) -> DataFrame:
    """Return the ``outcome`` and ``group_id`` (the group's lowest id) of each individual with a confirmed match.

    Matches are transitive. The lowest id is the ``survivor`` and the others are ``absorbed``. If any review rejects
    a match between two members of a group, all its members are marked ``conflict`` instead.
    """
    confirmed_matches = edges = reviews.filter(
        F.col("same_person") & (F.col("customer_id_a") != F.col("customer_id_b"))
    )
    for id_col in _SIDES:
        individual_ids = individuals.select(F.col("customer_id").alias(id_col))
        edges = skew_aware_join(
            edges,
            individual_ids,
            id_col,
            "left_semi",
            spread_by="review_id",
            keys_like=confirmed_matches,
        )
    components = connected_components(
        edges.select(*_SIDES).toDF("a", "b")
    ).withColumnRenamed("node", "customer_id")
    group_ids = components.groupBy("component").agg(
        F.min("customer_id").alias("group_id")
    )
    groups = materialize(
        skew_aware_join(
            components, group_ids, "component", spread_by="customer_id"
        ).drop("component")
    )
    rejected_matches = _get_intra_group_reviews(
        groups, reviews.filter(~F.col("same_person"))
    )
    conflict_groups = materialize(
        rejected_matches.select(
            "group_id", F.lit("conflict").alias("dispute")
        ).distinct()
    )
    merge_role = F.when(
        F.col("customer_id") == F.col("group_id"), "survivor"
    ).otherwise("absorbed")
    flagged_groups = skew_aware_join(
        groups, conflict_groups, "group_id", "left", spread_by="customer_id"
    )
    return flagged_groups.select(
        "customer_id", "group_id", F.coalesce("dispute", merge_role).alias("outcome")
    )


def merged_table(name: str, rows: DataFrame, id_map: DataFrame) -> DataFrame:
    """Apply ``id_map``: drop absorbed accounts from an account table, or remap them to ``surviving_id`` in any other."""
    if name in ACCOUNT_TABLES:
        return rows.join(id_map, "customer_id", "left_anti")
    joined = skew_aware_join(rows, id_map, "customer_id", "left")
    return joined.withColumn(
        "customer_id", F.coalesce("surviving_id", "customer_id")
    ).select(*rows.columns)


def _validate_merged_table(
    name: str, source_df: DataFrame, merged_df: DataFrame, id_map: DataFrame
) -> None:
    """Reconcile row counts and a checksum of the columns that must not change, and check that no absorbed ids remain."""

    def filter_absorbed(df: DataFrame) -> DataFrame:
        return skew_aware_join(df, id_map, "customer_id", "left_semi")

    def compute_control_totals(df: DataFrame) -> tuple:
        invariant_columns = (
            df.columns if name in ACCOUNT_TABLES else df.drop("customer_id").columns
        )
        checksum = F.sum(
            F.xxhash64(F.to_json(F.struct(*invariant_columns))).cast("decimal(38,0)")
        )
        return tuple(df.agg(F.count("*"), F.count("customer_id"), checksum).first())

    reconciled_df = (
        merged_df.unionByName(filter_absorbed(source_df))
        if name in ACCOUNT_TABLES
        else merged_df
    )
    if (
        compute_control_totals(reconciled_df) != compute_control_totals(source_df)
        or not filter_absorbed(merged_df.select("customer_id")).isEmpty()
    ):
        raise ReleaseValidationError(
            f"the merged copy of {name} has lost or changed a row, or kept an absorbed account"
        )


def _publish_reports(merged_data: SalesData, release: Release) -> None:
    spark = release.folder.spark
    totals = release.table("individual_totals", lambda: individual_totals(merged_data))
    report_data = merged_data.with_summaries({individual_totals: totals})
    run_concurrently(
        spark,
        lambda name: release.table(name, lambda: SUITE[name].build(spark, report_data)),
        REPORTS,
    )


def reviewed_account_merge(
    spark: SparkSession,
    source: SalesDataSource,
    output: str | None = None,
    *,
    snapshot_id: str | None = None,
) -> DataFrame:
    """Merge accounts that reviewers confirmed as duplicates, and return each individual's post-merge state.

    The release under ``account_merge`` contains merged copies of the four affected tables, the ``id_map`` from
    absorbed to surviving ids, a ``quarantine`` table of reviews from conflicting groups (whose accounts are not
    merged), and the four customer reports built from the copies. ``get_current_release`` returns it only after the
    copies are validated and all outputs are written. The input is not modified.

    :param snapshot_id: identifies the input tables' version in place of their files; see ``compute_snapshot_fingerprint``.
    """
    data = load(spark, source)
    outcome = F.col("outcome")
    fingerprint = compute_snapshot_fingerprint(
        spark, source, [*CUSTOMER_TABLES, "match_reviews"], snapshot_id
    )
    release = Release(
        resolve_output_folder(spark, output) / "account_merge", fingerprint
    )
    outcomes = release.table(
        "outcomes",
        lambda: resolve_review_outcomes(data.match_reviews, data.individuals),
    )
    release.table(
        "quarantine",
        lambda: _get_intra_group_reviews(
            outcomes.filter(outcome == "conflict"), data.match_reviews
        ),
    )
    absorbed_accounts = outcomes.filter(outcome == "absorbed").select(
        "customer_id", F.col("group_id").alias("surviving_id")
    )
    id_map = release.table("id_map", lambda: absorbed_accounts)

    def write_and_validate(name: str) -> tuple[str, DataFrame]:
        merged_df = release.table(
            name, lambda: merged_table(name, data.table(name), id_map)
        )
        _validate_merged_table(name, data.table(name), merged_df, id_map)
        return name, merged_df

    merged_data = data.replace(
        **dict(
            run_concurrently(
                spark, write_and_validate, [*ACCOUNT_TABLES, *MOVING_TABLES]
            )
        )
    )
    _publish_reports(merged_data, release)
    release.make_current()
    individuals = data.individuals
    for table in (
        outcomes,
        id_map,
        lifetime_totals(merged_data.sales_orders),
        max_link_per_key(merged_data.customer_addresses),
    ):
        individuals = individuals.join(table, "customer_id", "left")
    return individuals.select(
        "customer_id",
        F.coalesce("outcome", F.lit("unchanged")).alias("outcome"),
        F.coalesce("surviving_id", "customer_id").alias("surviving_id"),
        F.coalesce("number_of_orders", F.lit(0)).alias("number_of_orders"),
        "total_amount",
        F.col("address_id").alias("latest_address_id"),
    )
