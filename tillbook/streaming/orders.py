"""Streaming jobs that append to order-level tables as orders and order changes arrive."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.geography import get_home_addresses, with_province, with_region
from tillbook.operators.joins import key_range_filter, skew_aware_join
from tillbook.sources.schemas import TABLES
from tillbook.storage.scratch import materialize
from tillbook.storage.tables import AppendOnlyTable
from tillbook.streaming.job import StreamJob


class OrderEnrichmentJob(StreamJob):
    """Appends every order to ``enriched_orders`` with its customer type, customer home location and sales region."""

    SCHEMA = """order_id bigint, customer_id bigint, order_ts timestamp_ntz, total_due decimal(19,4),
        customer_type string, is_individual boolean, country_code string, region string,
        home_city string, home_state string"""

    def __init__(self, spark: SparkSession, folder: str, output: str | None = None):
        super().__init__(spark, folder, output)
        self.table = AppendOnlyTable(self.output / "enriched_orders", self.SCHEMA)

    @cached_property
    def buyers(self) -> DataFrame:
        """The denormalized customer dimension, materialized once per run so each batch needs only one large join."""
        data = self.data
        locations = with_province(data.addresses, data.provinces, "left").select(
            "address_id",
            F.col("city").alias("home_city"),
            F.col("state").alias("home_state"),
        )
        return materialize(
            data.customers.select("customer_id", "customer_type")
            .join(
                data.individuals.select(
                    "customer_id", F.lit(True).alias("is_individual")
                ),
                "customer_id",
                "full",
            )
            .join(
                get_home_addresses(data, locations).drop("address_id"),
                "customer_id",
                "full",
            )
        )

    def store(self, batch_df: DataFrame, version: int) -> None:
        enriched_orders = skew_aware_join(
            batch_df, self.buyers, "customer_id", "left", spread_by="order_id"
        ).fillna({"is_individual": False})
        self.table.append(
            with_region(enriched_orders, self.data.territories, "left"), version
        )


class ChangeDeduplicationJob(StreamJob):
    """Appends each order change to ``change_log`` exactly once, no matter how late a duplicate arrives.

    Batches are deduplicated against the log itself, so no streaming state grows with the feed.
    Each batch reads only the part of the log within its own ``change_id`` range.
    """

    source = "order_changes"

    def __init__(self, spark: SparkSession, folder: str, output: str | None = None):
        super().__init__(spark, folder, output)
        self.table = AppendOnlyTable(
            self.output / "change_log", TABLES[self.source].schema
        )

    def store(self, batch_df: DataFrame, version: int) -> None:
        new_changes = batch_df.distinct()
        if self.table.exists():
            new_changes = new_changes.join(
                self.table.read().filter(key_range_filter(batch_df, "change_id")),
                "change_id",
                "left_anti",
            )
        self.table.append(new_changes, version)


def stream_order_enrichment(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Process all available orders and return the full enriched table. Unmatched lookups produce nulls."""
    return OrderEnrichmentJob(spark, folder, output).catch_up()


def stream_change_dedup(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Process all available records in the at-least-once change feed and return the deduplicated change log."""
    return ChangeDeduplicationJob(spark, folder, output).catch_up()
