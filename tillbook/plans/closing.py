"""Order book close and point-in-time history of the monthly report.

Jobs write their results to scratch space if no ``output`` folder is given.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import to_calendar_date, month_start
from tillbook.functions.money import coalesce_zero, round_amount, total
from tillbook.operators.changes import (
    changed_order_ids,
    is_delete,
    latest_changes,
    latest_per_key,
    drop_deleted_orders,
)
from tillbook.operators.geography import merge_territories, with_region
from tillbook.operators.joins import semi_join_null_safe, without_keys
from tillbook.operators.periods import (
    MONTH_REGION_COLUMNS,
    SALES_METRICS,
    combine_summaries,
)
from tillbook.plans.publishing import report_suite_publish
from tillbook.sources.dataset import SalesDataSource, load
from tillbook.sources.identity import compute_snapshot_fingerprint
from tillbook.sources.order_export import get_rejected_lines, parse_valid_orders
from tillbook.sources.schemas import FEED_TABLES, ORDER_COLUMNS, SNAPSHOT_TABLES
from tillbook.sources.validation import load_validated_snapshot
from tillbook.storage.folders import Folder
from tillbook.storage.monthly_orders import ControlTotalMismatchError
from tillbook.storage.scratch import materialize, resolve_output_folder
from tillbook.storage.tables import KeyedTable

# Amount columns that reconcile a month's opening revenue with its closing revenue.
MOVEMENTS = tuple(
    f"{kind}_amount"
    for kind in ("branch", "added", "deleted", "corrected", "moved_in", "moved_out")
)
_ORDER_ID = ["order_id"]
_REPORT_ROW = ("order_month", "territory_id")


def _aggregate_by_month(orders: DataFrame, ts_col: str, **metrics: Column) -> DataFrame:
    return orders.groupBy(month_start(ts_col).alias("order_month")).agg(
        *[v.alias(name) for name, v in metrics.items()]
    )


def revenue_movements(
    opening: DataFrame,
    winning_changes: DataFrame,
    branch: DataFrame,
    closing: DataFrame,
) -> DataFrame:
    """Return each month's opening and closing order totals and the ``MOVEMENTS`` that should reconcile them.

    The movements are derived from the winning changes and branch orders, so they are an independent check on ``closing``.
    """

    def to_order_struct(orders: DataFrame, name: str) -> DataFrame:
        return orders.select(
            "order_id",
            F.struct("order_ts", coalesce_zero("total_due").alias("amount")).alias(
                name
            ),
        )

    changed = to_order_struct(
        semi_join_null_safe(opening, winning_changes, _ORDER_ID), "old"
    ).join(
        to_order_struct(drop_deleted_orders(winning_changes), "new"), _ORDER_ID, "full"
    )
    old, new = F.col("old"), F.col("new")
    is_update = old.isNotNull() & new.isNotNull()
    has_changed_month = is_update & ~month_start("old.order_ts").eqNullSafe(
        month_start("new.order_ts")
    )
    moved_amount = total(F.when(has_changed_month, old["amount"]))
    summaries = [
        _aggregate_by_month(
            opening,
            "order_ts",
            opening_orders=F.count("*"),
            opening_amount=total("total_due"),
        ),
        _aggregate_by_month(branch, "order_ts", branch_amount=total("total_due")),
        _aggregate_by_month(
            changed.filter(old.isNotNull()),
            "old.order_ts",
            deleted_amount=total(F.when(new.isNull(), old["amount"])),
            moved_out_amount=moved_amount,
        ),
        _aggregate_by_month(
            changed.filter(new.isNotNull()),
            "new.order_ts",
            added_amount=total(F.when(old.isNull(), new["amount"])),
            corrected_amount=total(new["amount"] - old["amount"]),
            moved_in_amount=moved_amount,
        ),
        _aggregate_by_month(
            closing,
            "order_ts",
            closing_orders=F.count("*"),
            closing_amount=total("total_due"),
        ),
    ]
    metric_cols = (
        "opening_orders",
        "opening_amount",
        *MOVEMENTS,
        "closing_orders",
        "closing_amount",
    )
    return (
        combine_summaries(summaries, ["order_month"])
        .select("order_month", *metric_cols)
        .fillna(0)
    )


def _validate_balance(movements: DataFrame) -> None:
    branch, added, deleted, corrected, moved_in, moved_out = map(F.col, MOVEMENTS)
    expected_closing = (
        F.col("opening_amount")
        + branch
        + added
        + corrected
        + moved_in
        - deleted
        - moved_out
    )
    unbalanced = movements.filter(expected_closing != F.col("closing_amount"))
    if months := sorted(str(row.order_month) for row in unbalanced.collect()):
        raise ControlTotalMismatchError(
            f"the stored orders do not balance in: {', '.join(months)}"
        )


def _current_close_table(folder: Folder) -> KeyedTable:
    return KeyedTable(folder / "current_close", "edition string", ["edition"])


def current_close(output: Folder) -> Folder | None:
    """Return the folder of the latest completed close, with ``orders``, ``quarantine``, ``movements`` and ``reports``."""
    row = _current_close_table(output).read().first()
    return output / "closes" / row.edition if row else None


def order_book_close(
    spark: SparkSession,
    source: SalesDataSource,
    output: str | None = None,
    *,
    snapshot_id: str | None = None,
) -> DataFrame:
    """Consolidate snapshot, change feed and branch files, publish the reports, and return the ``revenue_movements``.

    A branch order is included only if its id is in neither the snapshot nor the feed. Each input fingerprint gets its
    own close, and a rerun reuses its completed steps. It becomes the ``current_close`` only when every month balances
    and all eight reports are published, so readers never see a mix of two closes.

    :param snapshot_id: identifies the version of all input tables instead of their files; see ``compute_snapshot_fingerprint``.
    """
    data = load_validated_snapshot(spark, source)
    folder = resolve_output_folder(spark, output)
    fingerprint = compute_snapshot_fingerprint(
        spark, source, [*SNAPSHOT_TABLES, *FEED_TABLES], snapshot_id
    )
    close_folder = folder / "closes" / fingerprint

    def checkpoint(name: str, df: DataFrame) -> DataFrame:
        if not (close_folder / name).is_published():
            (close_folder / name).publish(df.write.parquet)
        return spark.read.schema(df.schema).parquet((close_folder / name).path)

    checkpoint("quarantine", get_rejected_lines(data.order_export))
    opening = data.sales_orders
    winning_changes = checkpoint("winning_changes", latest_changes(data.order_changes))
    exported = checkpoint(
        "branch_orders",
        latest_per_key(parse_valid_orders(data.order_export), "order_id", "line_id"),
    )
    existing_ids = semi_join_null_safe(
        opening.select(_ORDER_ID).union(winning_changes.select(_ORDER_ID)),
        exported,
        _ORDER_ID,
    )
    branch = exported.join(existing_ids, _ORDER_ID, "left_anti").select(*ORDER_COLUMNS)
    corrected = without_keys(opening, winning_changes, _ORDER_ID).unionByName(
        drop_deleted_orders(winning_changes)
    )
    closing = checkpoint("orders", corrected.unionByName(branch))
    movements = checkpoint(
        "movements", revenue_movements(opening, winning_changes, branch, closing)
    )
    _validate_balance(movements)
    report_suite_publish(
        spark,
        data.replace(sales_orders=closing),
        (close_folder / "reports").path,
        snapshot_id=fingerprint,
    )
    if (
        _current_close_table(folder)
        .read()
        .filter(F.col("edition") == fingerprint)
        .isEmpty()
    ):
        _current_close_table(folder).overwrite(
            spark.range(0, 1, numPartitions=1).withColumn("edition", F.lit(fingerprint))
        )
    return movements


def _build_signed_order_versions(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each order version with ``sign`` 1 on the ``day`` it was received and -1 on the day it was superseded.

    Snapshot rows have a null day, which sorts first. An order has at most one version per day, however often it changes.
    """
    version = F.struct("change_id", "change_type", *ORDER_COLUMNS[1:])
    latest_per_day = changes.groupBy(
        "order_id", to_calendar_date("received_ts").alias("day")
    ).agg(F.max_by(version, "change_id").alias("version"))
    originals = semi_join_null_safe(orders, changed_order_ids(changes), _ORDER_ID)
    order_window = Window.partitionBy("order_id").orderBy("day")
    versions = materialize(
        latest_per_day.select("order_id", "day", "version.*")
        .unionByName(originals, allowMissingColumns=True)
        .withColumn(
            "wins", F.col("change_id").eqNullSafe(F.max("change_id").over(order_window))
        )
        .filter("wins")
        .withColumn("until", F.lead("day").over(order_window))
        .filter(~is_delete())
    )

    def build_deltas(day: str, sign: int) -> DataFrame:
        return versions.dropna(subset=day).select(
            *ORDER_COLUMNS, F.col(day).alias("day"), F.lit(sign).alias("sign")
        )

    snapshot = orders.withColumn("sign", F.lit(1))
    return (
        build_deltas("day", 1)
        .unionByName(build_deltas("until", -1))
        .unionByName(snapshot, allowMissingColumns=True)
    )


def _distinct_count_deltas(signed: DataFrame, id_col: str, name: str) -> DataFrame:
    """Return the daily change in each report row's distinct ``id_col`` count: +1 on an id's first order, -1 when none remain."""
    daily_net = (
        signed.dropna(subset=id_col)
        .groupBy(*_REPORT_ROW, id_col, "day")
        .agg(F.sum("sign").alias("net"))
    )
    running_counts = daily_net.withColumn(
        "held",
        F.sum("net").over(Window.partitionBy(id_col, *_REPORT_ROW).orderBy("day")),
    )
    delta = (F.col("held") > 0).cast("int") - (F.col("held") > F.col("net")).cast("int")
    return running_counts.groupBy(*_REPORT_ROW, "day").agg(F.sum(delta).alias(name))


def sales_report_history(
    spark: SparkSession, source: SalesDataSource, output: str | None = None
) -> DataFrame:
    """Write every version of each monthly report row to ``report_history``, with its validity interval (SCD Type 2).

    A row is valid from ``known_from`` (inclusive, null for the snapshot) to ``known_until`` (exclusive, null if
    current). Metrics are running sums of daily deltas, which avoids rebuilding the report for each day.
    """
    data = load(spark, source)
    signed = merge_territories(
        _build_signed_order_versions(data.sales_orders, data.order_changes),
        data.territories,
    )
    signed = signed.withColumn("order_month", month_start("order_ts"))
    sign = F.col("sign")
    order_deltas = signed.groupBy(*_REPORT_ROW, "day").agg(
        F.sum(sign).alias("number_of_orders"),
        F.sum(F.when(F.col("total_due").isNotNull(), sign)).alias("priced_orders"),
        F.sum(sign * F.col("total_due")).alias("revenue"),
    )
    customer_deltas = _distinct_count_deltas(
        signed, "customer_id", "number_of_customers"
    )
    salesperson_deltas = _distinct_count_deltas(
        signed, "salesperson_id", "number_of_salespeople"
    )
    deltas = combine_summaries(
        [order_deltas, customer_deltas, salesperson_deltas], [*_REPORT_ROW, "day"]
    ).fillna(0)
    report_window = Window.partitionBy(*_REPORT_ROW).orderBy("day")
    metrics = F.struct(*SALES_METRICS)
    versions = (
        deltas.withColumns(
            {
                name: F.sum(name).over(report_window)
                for name in deltas.drop(*_REPORT_ROW, "day").columns
            }
        )
        .withColumn(
            "total_with_tax",
            round_amount(F.when(F.col("priced_orders") > 0, F.col("revenue"))),
        )
        .withColumn("is_new", ~metrics.eqNullSafe(F.lag(metrics).over(report_window)))
        .filter("is_new")
        .withColumns(
            {
                "known_from": F.col("day"),
                "known_until": F.lead("day").over(report_window),
            }
        )
        .filter(F.col("number_of_orders") > 0)
    )
    history = with_region(versions, data.territories).select(
        *MONTH_REGION_COLUMNS, "known_from", "known_until", *SALES_METRICS
    )
    folder = resolve_output_folder(spark, output) / "report_history"
    folder.publish(history.write.parquet)
    return spark.read.schema(history.schema).parquet(folder.path)


def get_report_as_of(history: DataFrame, day: date) -> DataFrame:
    """Return the monthly report as of the end of ``day``, using only the stored history."""
    has_started = F.col("known_from").isNull() | (F.col("known_from") <= day)
    has_not_ended = F.col("known_until").isNull() | (F.col("known_until") > day)
    return history.filter(has_started & has_not_ended).select(
        *MONTH_REGION_COLUMNS, *SALES_METRICS
    )
