"""Build a win-back mailing for lapsed individuals, with a control group to measure its effect."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import days_between
from tillbook.operators.customers import INACTIVE_DAYS
from tillbook.operators.joins import skew_aware_join
from tillbook.operators.profiles import ADDRESS_COLUMNS, buyers, build_profiles
from tillbook.operators.sliced_windows import with_sliced_windows, rank
from tillbook.plans.related_accounts import duplicate_customer_groups
from tillbook.sources.dataset import SalesData, SalesDataSource, load
from tillbook.sources.identity import compute_snapshot_fingerprint
from tillbook.sources.schemas import CUSTOMER_TABLES
from tillbook.storage.releases import Release
from tillbook.storage.scratch import materialize, resolve_output_folder

CONTROL_SHARE = Decimal("0.1")
LETTER = ("addressing_title", "full_name", *ADDRESS_COLUMNS, "territory_id")

# A letter cannot be delivered if any of these is null or blank.
_NEEDED = ("last_name", "address_line1", "city")


def _get_lapsed_accounts(
    spark: SparkSession, data: SalesData, inactive_days: int
) -> DataFrame:
    """Return lapsed accounts with their duplicate group, its latest order time and, if reachable, the ``LETTER`` columns."""
    lapsed = materialize(
        buyers(data).filter(F.col("days_since_order") >= inactive_days)
    )
    groups = duplicate_customer_groups(spark, data).select(
        "customer_id", "group_id", "group_last_order_ts"
    )
    reachable = build_profiles(lapsed, data).filter(
        F.forall(F.array(*_NEEDED), lambda field: F.trim(field) != "")
    )
    return lapsed.join(groups, "customer_id").join(
        reachable.select("customer_id", *LETTER), "customer_id", "left"
    )


def assign_control_group(accounts: DataFrame, share: Decimal, seed: int) -> DataFrame:
    """Return each ``customer_id`` with an ``is_control`` flag, set for exactly ``share`` of each territory, rounded down.

    Accounts are ranked by a hash of the seed and their id, so sampling is uniform and independent of row order.
    """
    sort_keys = [F.xxhash64(F.lit(seed), "customer_id"), F.col("customer_id")]
    ranked = with_sliced_windows(
        accounts,
        {"place": rank()},
        by=["territory_id"],
        order=sort_keys,
        row_id="customer_id",
    )
    territory_counts = materialize(accounts.groupBy("territory_id").count())
    with_counts = skew_aware_join(
        ranked,
        territory_counts,
        "territory_id",
        spread_by="customer_id",
        keys_like=accounts,
    )
    return with_counts.select(
        "customer_id",
        (F.col("place") <= F.col("count") * F.lit(share)).alias("is_control"),
    )


def _build_mailing_decisions(
    accounts: DataFrame, inactive_days: int, control_share: Decimal, seed: int
) -> DataFrame:
    is_active = days_between("group_last_order_ts", "as_of_ts") < inactive_days
    is_reachable = F.col("territory_id").isNotNull()
    latest_account = F.max_by(
        F.struct("customer_id", "territory_id"),
        F.struct("last_order_ts", F.bitwise_not("customer_id")),
    )
    latest_per_group = (
        accounts.filter(~is_active & is_reachable)
        .groupBy("group_id")
        .agg(latest_account.alias("latest"))
    )
    selected = assign_control_group(
        materialize(latest_per_group.select("latest.*")), control_share, seed
    )
    is_selected = F.col("is_control").isNotNull()
    exclusion_reason = F.when(is_active, "still_active").when(
        ~is_reachable, "unreachable"
    )
    return accounts.join(selected, "customer_id", "left").select(
        "customer_id",
        "group_id",
        exclusion_reason.when(is_selected, "selected")
        .otherwise("duplicate")
        .alias("decision"),
        F.when(is_selected, F.col("territory_id")).alias("territory_id"),
        F.coalesce("is_control", F.lit(False)).alias("is_control"),
    )


def winback_campaign(
    spark: SparkSession,
    source: SalesDataSource,
    output: str | None = None,
    *,
    inactive_days: int = INACTIVE_DAYS,
    control_share: Decimal | float = CONTROL_SHARE,
    seed: int = 0,
    snapshot_id: str | None = None,
) -> DataFrame:
    """Decide which lapsed individuals receive a letter, write the mailing, and return the decisions.

    Accounts are grouped by person using ``duplicate_customer_groups``. A person with a recent order on any account is
    ``still_active``. Otherwise their reachable account with the latest order is ``selected`` (ties go to the lowest id),
    and the others are ``duplicate`` or ``unreachable``. The release under ``winback`` contains ``decisions``,
    ``control_group`` and ``mailing`` (partitioned by territory), and is published atomically; see ``get_current_release``.

    :param control_share: fraction of each territory's selected accounts to hold out as the control group.
    :param snapshot_id: identifies the snapshot instead of its files; see ``compute_snapshot_fingerprint``.
    """
    share = Decimal(str(control_share))
    if not 0 <= share <= 1:
        raise ValueError("the control share must lie between 0 and 1")
    data = load(spark, source)
    fingerprint = compute_snapshot_fingerprint(
        spark, source, CUSTOMER_TABLES, snapshot_id
    )
    release = Release(
        resolve_output_folder(spark, output) / "winback",
        f"{fingerprint}-{inactive_days}-{share}-{seed}",
    )
    accounts = release.table(
        "lapsed_accounts", lambda: _get_lapsed_accounts(spark, data, inactive_days)
    )
    decisions = release.table(
        "decisions",
        lambda: _build_mailing_decisions(accounts, inactive_days, share, seed),
    )
    selected = decisions.filter(F.col("decision") == "selected")
    release.table(
        "control_group",
        lambda: selected.filter("is_control").drop("decision", "is_control"),
    )
    letters = accounts.select("customer_id", *LETTER).join(
        selected.filter("NOT is_control"), "customer_id", "left_semi"
    )
    # Rebalancing splits a large territory over many tasks and keeps a small one in a single file.
    release.store(
        "mailing",
        letters.hint("rebalance", "territory_id")
        .write.partitionBy("territory_id")
        .parquet,
    )
    release.make_current()
    return decisions
