"""Streaming jobs that maintain sales aggregates as orders and order changes arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import to_calendar_date, month_start
from tillbook.functions.money import round_amount
from tillbook.operators.changes import drop_deleted_orders
from tillbook.operators.geography import with_region
from tillbook.operators.joins import semi_join_null_safe, without_keys
from tillbook.operators.periods import MONTH_REGION_COLUMNS
from tillbook.storage.order_table import OrderStateTable
from tillbook.storage.tables import KeyedTable
from tillbook.streaming.job import StreamJob


class MonthlySalesJob(StreamJob):
    """Maintains the ``monthly_sales`` table with exact distinct counts.

    Instead of ID sets, the state holds one small row per month, region and customer or salesperson, plus one per
    month and region for order totals. Each batch increments the stored counts by the number of first-seen IDs.
    An aggregation is used because ``dropDuplicates`` would shuffle all orders for a hot customer key to one task.
    """

    output_mode = "update"
    SCHEMA = """order_month date, country_code string, region string, number_of_orders bigint,
        number_of_customers bigint, number_of_salespeople bigint, total_with_tax decimal(38,2)"""

    def __init__(self, spark: SparkSession, folder: str, output: str | None = None):
        super().__init__(spark, folder, output)
        self.table = KeyedTable(
            self.output / "monthly_sales", self.SCHEMA, MONTH_REGION_COLUMNS
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        role = F.col("role")
        person_id = F.col("person")
        batch_ts = F.col("batch")
        unpivot_cols = ["orders", "customer_id", "salesperson_id"]
        return (
            with_region(stream_df, self.data.territories)
            # This timestamp is constant within a micro-batch and reused on replay, so it identifies the batch.
            .withColumn("batch", F.current_timestamp())
            .withColumns(
                {
                    "order_month": month_start("order_ts"),
                    "orders": F.lit(None).cast("long"),
                }
            )
            .unpivot(
                [*MONTH_REGION_COLUMNS, "total_due", "batch"],
                unpivot_cols,
                "role",
                "person",
            )
            .filter(person_id.isNotNull() | (role == "orders"))
            .groupBy(*MONTH_REGION_COLUMNS, role, person_id)
            .agg(
                F.count("*").alias("number_of_orders"),
                F.sum(F.when(role == "orders", F.col("total_due"))).alias("revenue"),
                (F.min(batch_ts) == F.max(batch_ts)).alias("is_new"),
            )
        )

    def store(self, batch_df: DataFrame, version: int) -> None:
        def flag_first_seen(role: str) -> Column:
            return (F.col("is_new") & (F.col("role") == role)).cast("long")

        is_totals_row = F.col("role") == "orders"
        updates = batch_df.select(
            *MONTH_REGION_COLUMNS,
            F.when(is_totals_row, F.col("number_of_orders")).alias("number_of_orders"),
            flag_first_seen("customer_id").alias("number_of_customers"),
            flag_first_seen("salesperson_id").alias("number_of_salespeople"),
            round_amount("revenue").alias("total_with_tax"),
        )
        # Order counts and revenue from the state are cumulative, so the row with more orders is the latest.
        monthly_totals = (
            updates.unionByName(self.table.read())
            .groupBy(*MONTH_REGION_COLUMNS)
            .agg(
                F.max("number_of_orders").alias("number_of_orders"),
                F.sum("number_of_customers").alias("number_of_customers"),
                F.sum("number_of_salespeople").alias("number_of_salespeople"),
                F.max_by("total_with_tax", "number_of_orders").alias("total_with_tax"),
            )
        )
        self.table.overwrite(monthly_totals, version)


class RollingSalesJob(StreamJob):
    """Maintains the ``rolling_sales`` table: sales per country over sliding windows of ``days`` with a one-day slide.

    Counts and sums are additive, so the table itself serves as the state and also stores unrounded revenue.
    Each batch is pre-aggregated by day, so only the daily totals are exploded across windows.
    """

    thresholds = ("days",)
    SCHEMA = """window_start date, window_end date, country_code string,
        number_of_orders bigint, total_with_tax decimal(38,2), revenue decimal(38,4)"""

    def __init__(
        self, spark: SparkSession, folder: str, output: str | None = None, days: int = 7
    ):
        super().__init__(spark, folder, output)
        self.days = days
        self.table = KeyedTable(
            self.output / "rolling_sales", self.SCHEMA, ["window_start", "country_code"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        orders_with_region = with_region(
            stream_df.filter(F.col("order_ts").isNotNull()), self.data.territories
        )
        return orders_with_region.select(
            to_calendar_date("order_ts").alias("order_date"),
            "country_code",
            "total_due",
        )

    def store(self, batch_df: DataFrame, version: int) -> None:
        deltas = (
            batch_df.groupBy("order_date", "country_code")
            .agg(
                F.count("*").alias("number_of_orders"),
                F.sum("total_due").alias("revenue"),
            )
            .withColumn(
                "window_start",
                F.explode(
                    F.array(*[F.date_sub("order_date", n) for n in range(self.days)])
                ),
            )
        )
        window_totals = (
            deltas.unionByName(self.table.read(), allowMissingColumns=True)
            .groupBy(*self.table.key)
            .agg(
                F.sum("number_of_orders").alias("number_of_orders"),
                F.sum("revenue").alias("revenue"),
            )
            .withColumn("window_end", F.date_add("window_start", self.days - 1))
            .withColumn("total_with_tax", round_amount("revenue"))
        )
        self.table.overwrite(window_totals, version)

    def result(self) -> DataFrame:
        return self.table.read().drop("revenue")


class CorrectedRevenueJob(StreamJob):
    """Maintains the ``daily_revenue`` table as the CDC feed updates the order snapshot.

    For each order that a batch actually changes, the previous version is retracted and the new version is added.
    The snapshot is never copied: ``applied_changes`` stores only the orders that have changed since it was taken.
    """

    source = "order_changes"
    KEY = ("order_date", "country_code")
    SCHEMA = """order_date date, country_code string,
        number_of_orders bigint, total_amount decimal(38,4), priced_orders bigint"""

    def __init__(self, spark: SparkSession, folder: str, output: str | None = None):
        super().__init__(spark, folder, output)
        self.applied = OrderStateTable(self.output / "applied_changes")
        self.table = KeyedTable(self.output / "daily_revenue", self.SCHEMA, self.KEY)

    def prepare(self) -> None:
        if not self.table.exists():
            self.table.overwrite(
                self._added_up(self._entries(self.data.sales_orders, +1))
            )

    def store(self, batch_df: DataFrame, version: int) -> None:
        if self.applied.version < version:
            self.applied.merge(batch_df, version)
        changed_orders = self.applied.written_in(version)
        previous_state = self.applied.read(version - 1, keys=changed_orders)
        snapshot_orders = without_keys(
            semi_join_null_safe(self.data.sales_orders, changed_orders, ["order_id"]),
            previous_state,
            ["order_id"],
        )
        retractions = self._entries(
            snapshot_orders.unionByName(drop_deleted_orders(previous_state)), -1
        )
        additions = self._entries(drop_deleted_orders(changed_orders), +1)
        self.table.overwrite(
            self._added_up(
                self.table.read().unionByName(retractions).unionByName(additions)
            ),
            version,
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("priced_orders")

    def _entries(self, orders: DataFrame, sign: int) -> DataFrame:
        return with_region(orders, self.data.territories).select(
            to_calendar_date("order_ts").alias("order_date"),
            "country_code",
            F.lit(sign).alias("number_of_orders"),
            (F.col("total_due") * sign).alias("total_amount"),
            (F.col("total_due").isNotNull().cast("int") * sign).alias("priced_orders"),
        )

    def _added_up(self, deltas: DataFrame) -> DataFrame:
        """Sum signed deltas by date and country.

        A group whose amounts have all been retracted gets a null total rather than 0. Groups with no orders are dropped.
        """
        daily_totals = deltas.groupBy(*self.KEY).agg(
            F.sum("number_of_orders").alias("number_of_orders"),
            F.when(F.sum("priced_orders") > 0, F.sum("total_amount")).alias(
                "total_amount"
            ),
            F.sum("priced_orders").alias("priced_orders"),
        )
        return daily_totals.filter(F.col("number_of_orders") > 0)


def stream_monthly_sales(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Process all available orders and return monthly sales per country and region."""
    return MonthlySalesJob(spark, folder, output).catch_up()


def stream_rolling_week_sales(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Process all available orders and return sales per country over seven-day sliding windows."""
    return RollingSalesJob(spark, folder, output).catch_up()


def stream_corrected_revenue(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Process all available order changes and return daily revenue per country."""
    return CorrectedRevenueJob(spark, folder, output).catch_up()
