"""Streaming jobs that maintain metrics and alerts for individual customers as orders arrive."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import to_calendar_date
from tillbook.functions.money import coalesce_zero
from tillbook.operators.customers import (
    HIGH_VALUE_ORDERS,
    HIGH_VALUE_TOTAL,
    INACTIVE_DAYS,
    Amount,
    lifetime_totals,
    filter_individuals,
    with_activity_status,
    with_recency,
)
from tillbook.operators.histories import (
    sessionize_orders,
    dated_orders,
    aggregate_daily_orders,
)
from tillbook.sources.identity import compute_snapshot_fingerprint
from tillbook.storage.clustering import (
    BUCKET_COLUMN,
    build_bucket_filter,
    write_clustered,
)
from tillbook.storage.scratch import materialize
from tillbook.storage.tables import ClusteredTable, KeyedTable
from tillbook.streaming.job import StreamJob

_CUSTOMER = ["customer_id"]


def _get_distinct_customer_ids(df: DataFrame) -> DataFrame:
    return df.select("customer_id").distinct()


class CustomerActivityJob(StreamJob):
    """Maintains the ``lifetime_metrics`` table for individuals, upserting only the customers changed by each batch.

    Activity status is derived at read time, since any new order can advance the as-of time and change any
    customer's status.
    """

    output_mode = "update"
    SCHEMA = "customer_id bigint, number_of_orders bigint, total_amount decimal(38,4), last_order_ts timestamp_ntz"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        output: str | None = None,
        inactive_days: int = INACTIVE_DAYS,
    ):
        super().__init__(spark, folder, output)
        self.inactive_days = inactive_days
        self.table = KeyedTable(
            self.output / "lifetime_metrics", self.SCHEMA, _CUSTOMER
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return lifetime_totals(stream_df)

    def store(self, batch_df: DataFrame, version: int) -> None:
        self.table.upsert(filter_individuals(batch_df, self.data.individuals), version)

    def result(self) -> DataFrame:
        metrics = self.table.read()
        as_of = metrics.agg(F.max("last_order_ts")).scalar()
        return with_activity_status(with_recency(metrics, as_of), self.inactive_days)


class _AlertJob(StreamJob):
    """Base class for alert jobs that read only the state and ``individuals`` buckets for each batch's customers."""

    def prepare(self) -> None:
        """Write a clustered copy of the individuals' IDs, rebuilding it on startup if the source table has changed."""
        lookup_dir = self.output / "individuals"
        fingerprint = compute_snapshot_fingerprint(
            self.spark, self.input_folder, ["individuals"]
        )
        if not lookup_dir.is_published(fingerprint):
            lookup_dir.publish(
                partial(
                    write_clustered,
                    self.data.individuals.select("customer_id"),
                    "customer_id",
                ),
                fingerprint,
            )

    def _individuals_near(self, customers: DataFrame) -> DataFrame:
        individuals = self.spark.read.schema(
            f"customer_id bigint, {BUCKET_COLUMN} int"
        ).parquet((self.output / "individuals").path)
        return individuals.filter(build_bucket_filter(customers, "customer_id"))


class LapseAlertJob(_AlertJob):
    """Maintains the ``lapse_alerts`` table: one alert each time an individual goes ``inactive_days`` without an order.

    The current date is the latest order date seen. The ``spells`` table stores each customer's activity sessions,
    and every expired session produces an alert. A batch recomputes alerts for its own customers, whose late-arriving
    orders may shift or retract an alert, and for inactive customers whose sessions have just expired.
    The ``pending`` table indexes customers by expiry date, so a batch reads only the dates it advances through.
    """

    thresholds = ("inactive_days",)
    SPELLS = """customer_id bigint, first_order_ts timestamp_ntz, last_order_ts timestamp_ntz,
        number_of_orders bigint, total_amount decimal(38,4)"""
    PENDING = "due_date date, customer_id bigint"
    SCHEMA = """customer_id bigint, last_order_date date, lapse_date date,
        orders_so_far bigint, amount_so_far decimal(38,4), returned_date date"""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        output: str | None = None,
        inactive_days: int = INACTIVE_DAYS,
    ):
        super().__init__(spark, folder, output)
        self.inactive_days = inactive_days
        self.calendar = KeyedTable(
            self.output / "calendar", "yesterday date, today date", ["today"]
        )
        self.spells = ClusteredTable(self.output / "spells", self.SPELLS, _CUSTOMER)
        self.pending = ClusteredTable(
            self.output / "pending", self.PENDING, ["due_date", "customer_id"]
        )
        self.table = KeyedTable(self.output / "lapse_alerts", self.SCHEMA, _CUSTOMER)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return dated_orders(stream_df).select("customer_id", "order_ts", "total_due")

    def store(self, batch_df: DataFrame, version: int) -> None:
        if self.spells.version < version:
            self._advance_spells(
                materialize(
                    aggregate_daily_orders(batch_df, self._individuals_near(batch_df))
                ),
                version,
            )
        sessions = self.spells.written_in(version)
        current_date = self._today(version)
        if self.pending.version < version:
            due_dates = sessions.groupBy("customer_id").agg(
                F.max(self._lapse_date()).alias("due_date")
            )
            self.pending.upsert(
                due_dates.filter(F.col("due_date") > current_date), version
            )
        self.table.upsert(
            self._alerts(sessions, current_date),
            version,
            replacing=_get_distinct_customer_ids(sessions),
        )

    def _advance_spells(self, days: DataFrame, version: int) -> None:
        """Recompute and upsert the sessions of every customer whose alerts may change."""
        if self.calendar.version < version:
            previous_date = self._today(version - 1)
            current_date = F.greatest(
                previous_date, to_calendar_date(F.max("last_order_ts"))
            )
            self.calendar.overwrite(
                days.agg(previous_date.alias("yesterday"), current_date.alias("today")),
                version,
            )
        affected_ids = materialize(
            _get_distinct_customer_ids(
                days.unionByName(self._fallen_due(version), allowMissingColumns=True)
            )
        )
        existing_sessions = self.spells.read(version - 1, keys=affected_ids)
        self.spells.upsert(
            sessionize_orders(days.unionByName(existing_sessions), self.inactive_days),
            version,
        )

    def _fallen_due(self, version: int) -> DataFrame:
        """Return customers whose due date was reached in this batch. Stale entries leave their alerts unchanged."""
        previous_date = F.col("yesterday")
        current_date = F.col("today")
        date_range = F.sequence(
            F.date_add(previous_date, 1),
            F.least(current_date, F.date_add(previous_date, self.inactive_days)),
        )
        elapsed_dates = (
            self.calendar.read(version)
            .filter(current_date > previous_date)
            .select(F.explode(date_range).alias("due_date"))
        )
        return self.pending.read(version - 1, keys=F.broadcast(elapsed_dates))

    def _today(self, version: int) -> Column:
        """Return the latest order date seen as of ``version``."""
        calendar_row = self.calendar.read(version).first()
        return F.lit(calendar_row and calendar_row.today).cast("date")

    def _lapse_date(self) -> Column:
        return F.date_add(to_calendar_date("last_order_ts"), self.inactive_days)

    def _alerts(self, sessions: DataFrame, current_date: Column) -> DataFrame:
        customer_window = Window.partitionBy("customer_id").orderBy("first_order_ts")
        candidate_alerts = sessions.select(
            "customer_id",
            to_calendar_date("last_order_ts").alias("last_order_date"),
            self._lapse_date().alias("lapse_date"),
            F.sum("number_of_orders").over(customer_window).alias("orders_so_far"),
            coalesce_zero(F.sum("total_amount").over(customer_window)).alias(
                "amount_so_far"
            ),
            to_calendar_date(F.lead("first_order_ts").over(customer_window)).alias(
                "returned_date"
            ),
        )
        return candidate_alerts.filter(F.col("lapse_date") <= current_date)


class ValueThresholdAlertJob(_AlertJob):
    """Maintains the ``value_alerts`` table: the order with which each individual first became high-value.

    A customer qualifies by their ``min_orders``-th order at the latest, so the ``first_orders`` table stores only
    the earliest ``min_orders`` orders per customer. Late-arriving orders are merged into that set in event-time order.
    """

    thresholds = ("min_total", "min_orders")
    FIRST_ORDERS = "customer_id bigint, order_id bigint, order_ts timestamp_ntz, total_due decimal(19,4)"
    SCHEMA = """customer_id bigint, order_id bigint, order_ts timestamp_ntz,
        order_no bigint, running_amount decimal(38,4), reason string"""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        output: str | None = None,
        min_total: Amount = HIGH_VALUE_TOTAL,
        min_orders: int = HIGH_VALUE_ORDERS,
    ):
        super().__init__(spark, folder, output)
        self.min_total = min_total
        self.min_orders = min_orders
        self.first_orders = ClusteredTable(
            self.output / "first_orders", self.FIRST_ORDERS, _CUSTOMER
        )
        self.table = KeyedTable(self.output / "value_alerts", self.SCHEMA, _CUSTOMER)
        self._timeline = Window.partitionBy("customer_id").orderBy(
            "order_ts", "order_id"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return dated_orders(stream_df).select(*self.first_orders.schema.names)

    def store(self, batch_df: DataFrame, version: int) -> None:
        if self.first_orders.version < version:
            customer_ids = materialize(_get_distinct_customer_ids(batch_df))
            existing_orders = self.first_orders.read(keys=customer_ids)
            # Spark pushes the row_number filter below the shuffle, so a hot customer key shuffles few rows.
            earliest_orders = (
                existing_orders.unionByName(batch_df)
                .withColumn("order_no", F.row_number().over(self._timeline))
                .filter(F.col("order_no") <= self.min_orders)
            )
            self.first_orders.upsert(
                filter_individuals(
                    earliest_orders, self._individuals_near(customer_ids)
                ),
                version,
            )
        upserted_orders = self.first_orders.written_in(version)
        self.table.upsert(
            self._alerts(upserted_orders),
            version,
            replacing=_get_distinct_customer_ids(upserted_orders),
        )

    def _alerts(self, orders: DataFrame) -> DataFrame:
        meets_total = F.col("running_amount") >= self.min_total
        meets_count = F.col("order_no") >= self.min_orders
        reason = (
            F.when(meets_total & meets_count, "both")
            .when(meets_total, "amount")
            .when(meets_count, "orders")
        )
        return (
            orders.withColumn("order_no", F.row_number().over(self._timeline))
            .withColumn(
                "running_amount", coalesce_zero(F.sum("total_due").over(self._timeline))
            )
            .withColumn("reason", reason)
            .filter(F.col("reason").isNotNull())
            .withColumn("is_first", F.row_number().over(self._timeline) == 1)
            .filter("is_first")
        )


def stream_customer_activity(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Process all available orders and return each individual's lifetime metrics and activity status."""
    return CustomerActivityJob(spark, folder, output).catch_up()


def stream_lapse_alerts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Process all available orders and return the current alerts for individuals who went a year without ordering."""
    return LapseAlertJob(spark, folder, output).catch_up()


def stream_value_threshold_alerts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Process all available orders and return the order that first made each individual high-value."""
    return ValueThresholdAlertJob(spark, folder, output).catch_up()
