"""Apply the order change feed to stored orders and metrics.

Jobs that write data take an ``output`` folder, which is tied to one snapshot. They can be rerun on the same folder
after an interruption or when new changes arrive. The merge and refresh jobs then read only new feed files and reject
a different snapshot; ``snapshot_id`` identifies a snapshot instead of its files. Without ``output``, jobs use scratch space.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import (
    to_calendar_date,
    days_between,
    is_in_months,
    month_start,
    period_start,
    seconds_between,
    timestamp_ntz_literal,
)
from tillbook.functions.money import round_amount
from tillbook.operators.changes import (
    apply_changes,
    changed_order_ids,
    is_delete,
    latest_changes,
    drop_deleted_orders,
)
from tillbook.operators.customers import (
    INACTIVE_DAYS,
    activity_status,
    filter_individuals,
)
from tillbook.operators.joins import join_null_safe, semi_join_null_safe, without_keys
from tillbook.operators.periods import (
    MONTH_REGION_COLUMNS,
    summarize_monthly_regional_sales,
    regional_revenue,
)
from tillbook.operators.sliced_windows import (
    next_row,
    with_sliced_windows,
    running_min,
    running_sum,
)
from tillbook.sources.dataset import SalesDataSource, load
from tillbook.sources.schemas import ORDER_COLUMNS
from tillbook.storage.feed import FeedFileTracker
from tillbook.storage.lifetime_figures import LifetimeMetricsTable
from tillbook.storage.monthly_orders import MonthlyOrdersTable
from tillbook.storage.order_table import OrderStateTable
from tillbook.storage.scratch import materialize, resolve_output_folder
from tillbook.storage.tables import KeyedTable


def order_changes_merge(
    spark: SparkSession,
    source: SalesDataSource,
    output: str | None = None,
    *,
    batch_period: str = "month",
    snapshot_id: str | None = None,
) -> DataFrame:
    """Write the snapshot to ``orders``, merge the change feed into it and return the resulting orders.

    :param batch_period: period by which changes are batched on arrival time: day, week, month, quarter or year.
    """
    data = load(spark, source)
    table = OrderStateTable(resolve_output_folder(spark, output) / "orders")
    feed = FeedFileTracker(table, source, ["sales_orders"], snapshot_id)
    if not table.exists():
        table.create(data.sales_orders)
    received_ts = F.col("received_ts")
    for changes in feed.new_changes():
        batch_bounds = changes.groupBy(period_start(received_ts, batch_period)).agg(
            F.min(received_ts), F.max(received_ts)
        )
        for _, min_ts, max_ts in sorted(batch_bounds.collect()):
            table.merge(
                changes.filter(
                    received_ts.between(
                        timestamp_ntz_literal(min_ts), timestamp_ntz_literal(max_ts)
                    )
                )
            )
    return table.orders()


def order_version_history(
    spark: SparkSession, source: SalesDataSource, output: str | None = None
) -> DataFrame:
    """Write every version of each order to ``order_history``, with its validity interval (SCD Type 2).

    Versions are ordered by ``change_id`` and keep the source timestamps, even incorrect ones. A delete closes the
    current version without opening a new one.
    """
    data = load(spark, source)
    changed_ids = changed_order_ids(data.order_changes)
    originals = semi_join_null_safe(data.sales_orders, changed_ids, ["order_id"])
    changes = data.order_changes.drop("received_ts").distinct()
    # A snapshot row has no change_id, and null sorts first.
    events = materialize(changes.unionByName(originals, allowMissingColumns=True))
    window_exprs = {
        "version_no": running_sum((~is_delete()).cast("long")),
        "following": next_row("changed_ts"),
    }
    versions = (
        with_sliced_windows(
            events,
            window_exprs,
            by=["order_id"],
            order=[F.col("change_id")],
            row_id="change_id",
        )
        .filter(~is_delete())
        .select(
            "order_id",
            "version_no",
            "change_id",
            *ORDER_COLUMNS[1:],
            F.col("changed_ts").alias("valid_from"),
            F.col("following.changed_ts").alias("valid_to"),
            F.col("following").isNull().alias("is_current"),
        )
    )
    unchanged = without_keys(data.sales_orders, changed_ids, ["order_id"])
    history = versions.unionByName(
        unchanged.withColumns({"version_no": F.lit(1), "is_current": F.lit(True)}),
        allowMissingColumns=True,
    )
    folder = resolve_output_folder(spark, output) / "order_history"
    folder.publish(history.write.parquet)
    return spark.read.schema(history.schema).parquet(folder.path)


def monthly_sales_refresh(
    spark: SparkSession,
    source: SalesDataSource,
    output: str | None = None,
    *,
    snapshot_id: str | None = None,
) -> DataFrame:
    """Incrementally refresh the monthly report under ``monthly_sales`` and return it with the snapshot's totals.

    The first run writes the snapshot partitioned by month. After that, only the old and new months of changed orders
    are read and recomputed.
    """
    data = load(spark, source)
    orders = data.sales_orders
    territories = data.territories
    month = month_start("order_ts").alias("order_month")
    original = summarize_monthly_regional_sales(orders, territories).withColumn(
        "previous_total_with_tax", F.col("total_with_tax")
    )
    report = KeyedTable(
        resolve_output_folder(spark, output) / "monthly_sales",
        original.schema,
        ["order_month"],
    )
    feed = FeedFileTracker(report, source, ["sales_orders", "territories"], snapshot_id)
    monthly_orders = MonthlyOrdersTable(report.folder / "_orders" / "by_month")
    if not monthly_orders.folder.is_published():
        monthly_orders.load(orders)
    if not report.exists():
        report.overwrite(original)
    for affected_orders, winning_changes in feed.new_corrections():
        stale_months = materialize(affected_orders.select(month).distinct())
        months = [row.order_month for row in stale_months.collect()]
        snapshot_orders = monthly_orders.read_months(months)
        restated = summarize_monthly_regional_sales(
            apply_changes(snapshot_orders, winning_changes).filter(
                is_in_months("order_ts", months)
            ),
            territories,
        )
        previous_totals = regional_revenue(snapshot_orders, territories, month).select(
            *MONTH_REGION_COLUMNS,
            round_amount("revenue").alias("previous_total_with_tax"),
        )
        report.upsert(
            join_null_safe(restated, previous_totals, MONTH_REGION_COLUMNS, "left"),
            replacing=stale_months,
        )
    return report.read()


def lifetime_metrics_refresh(
    spark: SparkSession,
    source: SalesDataSource,
    output: str | None = None,
    *,
    snapshot_id: str | None = None,
) -> DataFrame:
    """Incrementally refresh ``lifetime_metrics``, rewriting only the customers whose orders changed.

    Only the first run reads the snapshot. Later runs read the state stored by ``LifetimeMetricsTable``, and only the
    parts relevant to the changed orders.
    """
    table = LifetimeMetricsTable(
        resolve_output_folder(spark, output) / "lifetime_metrics"
    )
    feed = FeedFileTracker(table, source, ["sales_orders"], snapshot_id)
    if not table.exists():
        table.create(load(spark, source).sales_orders)
    for changes in feed.new_changes():
        table.apply(changes)
    return table.read()


def activity_status_changes(
    spark: SparkSession, source: SalesDataSource, *, inactive_days: int = INACTIVE_DAYS
) -> DataFrame:
    """Return individuals whose status differs between the snapshot and the corrected orders, each as of its own latest order."""
    data = load(spark, source)
    changed_ids = changed_order_ids(data.order_changes)
    states = ("before", "after")

    def with_state_flags(orders: DataFrame, *included_states: str) -> DataFrame:
        return orders.select(
            "customer_id",
            "order_ts",
            *[F.lit(state in included_states).alias(state) for state in states],
        )

    orders = (
        with_state_flags(
            without_keys(data.sales_orders, changed_ids, ["order_id"]),
            "before",
            "after",
        )
        .unionByName(
            with_state_flags(
                semi_join_null_safe(data.sales_orders, changed_ids, ["order_id"]),
                "before",
            )
        )
        .unionByName(
            with_state_flags(
                drop_deleted_orders(latest_changes(data.order_changes)), "after"
            )
        )
    )
    customer_activity = orders.groupBy("customer_id").agg(
        *[F.bool_or(state).alias(f"has_orders_{state}") for state in states],
        *[
            F.max(F.when(F.col(state), F.col("order_ts"))).alias(
                f"last_order_ts_{state}"
            )
            for state in states
        ],
    )
    individuals = materialize(filter_individuals(customer_activity, data.individuals))

    def build_status_column(state: str) -> Column:
        last_order_col = f"last_order_ts_{state}"
        recency_status = activity_status(
            days_between(
                last_order_col, individuals.agg(F.max(last_order_col)).scalar()
            ),
            inactive_days,
        )
        return (
            F.when(F.col(f"has_orders_{state}"), recency_status)
            .otherwise("NO_ORDERS")
            .alias(f"status_{state}")
        )

    statuses = individuals.select(
        "customer_id",
        *map(build_status_column, states),
        "last_order_ts_before",
        "last_order_ts_after",
    )
    return statuses.filter(F.col("status_before") != F.col("status_after"))


def change_feed_delay_audit(
    spark: SparkSession, source: SalesDataSource, *, late_hours: int = 24
) -> DataFrame:
    """Report duplicate, late and out-of-order changes per arrival date, to help decide when a month's metrics are final.

    A change is out of order (``overtaken_changes``) if a later change to the same order arrived strictly before it.
    """
    feed = load(spark, source).order_changes
    changes = materialize(
        feed.groupBy("change_id", "order_id", "changed_ts", "received_ts").count()
    )
    received_ts = F.col("received_ts")
    window_exprs = {"earliest": running_min(received_ts)}
    latest_first = [F.bitwise_not("change_id")]
    delay_seconds = seconds_between(F.col("changed_ts"), received_ts)
    return (
        with_sliced_windows(
            changes,
            window_exprs,
            by=["order_id"],
            order=latest_first,
            row_id="change_id",
        )
        .groupBy(to_calendar_date(received_ts).alias("received_date"))
        .agg(
            F.sum("count").alias("deliveries"),
            F.count("*").alias("number_of_changes"),
            F.count_if(delay_seconds > late_hours * 3600).alias("late_changes"),
            F.count_if(F.col("earliest") < received_ts).alias("overtaken_changes"),
            F.floor(F.max(delay_seconds)).cast("long").alias("max_delay_seconds"),
        )
    )
