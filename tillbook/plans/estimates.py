"""Fast reports built on mergeable sketches and histograms, which avoid shuffling or sorting the raw orders."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start, year_of
from tillbook.functions.money import round_amount
from tillbook.operators.geography import merge_territories, with_region
from tillbook.operators.histories import dated_orders
from tillbook.operators.percentiles import exact_percentiles
from tillbook.operators.periods import (
    MONTH_REGION_COLUMNS,
    grain_name,
    ensure_total_row,
)
from tillbook.sources.dataset import SalesDataSource, load
from tillbook.sources.schemas import MONEY_TYPE
from tillbook.storage.scratch import resolve_output_folder

# 2^14 HyperLogLog registers: at most 16 KiB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14

REACH_GRAINS = {
    "year_country": ("order_year", "country_code"),
    "year": ("order_year",),
    "country": ("country_code",),
    "total": (),
}


def _hll_sketch(column: str) -> Column:
    return F.hll_sketch_agg(column, SKETCH_BITS)


def _aggregate_by_month_and_region(
    orders: DataFrame, territories: DataFrame, **aggregations: Column
) -> DataFrame:
    territory_orders_df = merge_territories(orders, territories)
    grouped = territory_orders_df.groupBy(
        month_start("order_ts").alias("order_month"), "territory_id"
    )
    summary_df = grouped.agg(
        *[agg_expr.alias(name) for name, agg_expr in aggregations.items()]
    )
    return with_region(summary_df, territories).select(
        *MONTH_REGION_COLUMNS, *aggregations
    )


def approx_monthly_customers(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Return monthly sales with exact order counts and revenue, and approximate distinct customers and salespeople."""
    data = load(spark, source)
    return _aggregate_by_month_and_region(
        data.sales_orders,
        data.territories,
        number_of_orders=F.count("*"),
        approx_customers=F.hll_sketch_estimate(_hll_sketch("customer_id")),
        approx_salespeople=F.hll_sketch_estimate(_hll_sketch("salesperson_id")),
        total_with_tax=round_amount(F.sum("total_due")),
    )


def buyer_sketches(orders: DataFrame, territories: DataFrame) -> DataFrame:
    """Return the order count and a bounded-size HyperLogLog sketch of customer IDs per month and region."""
    return _aggregate_by_month_and_region(
        dated_orders(orders),
        territories,
        number_of_orders=F.count("*"),
        buyers=_hll_sketch("customer_id"),
    )


def estimate_reach_from_sketches(sketches_df: DataFrame) -> DataFrame:
    """Roll up ``buyer_sketches`` into order counts and approximate distinct customers at each of ``REACH_GRAINS``."""
    group_columns = REACH_GRAINS["year_country"]
    reach_df = (
        sketches_df.withColumn("order_year", year_of("order_month"))
        .groupingSets(
            [list(grouping_set) for grouping_set in REACH_GRAINS.values()],
            *group_columns
        )
        .agg(
            grain_name(REACH_GRAINS, group_columns).alias("grain"),
            F.sum("number_of_orders").alias("number_of_orders"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_customers"),
        )
    )
    return ensure_total_row(
        reach_df, group_columns, ["number_of_orders", "approx_customers"]
    )


def approx_customer_reach(
    spark: SparkSession, source: SalesDataSource, output: str | None = None
) -> DataFrame:
    """Write the monthly sketches to ``buyer_sketches`` and merge them to estimate customer reach over longer periods."""
    data = load(spark, source)
    sketches_df = buyer_sketches(data.sales_orders, data.territories)
    folder = resolve_output_folder(spark, output) / "buyer_sketches"
    folder.publish(sketches_df.write.parquet)
    return estimate_reach_from_sketches(
        spark.read.schema(sketches_df.schema).parquet(folder.path)
    )


def approx_spend_quantiles(
    spark: SparkSession,
    source: SalesDataSource,
    *,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute discrete (non-interpolated) percentiles of order value per year and country.

    A log-scale histogram locates the bucket containing each percentile, and a second scan finds the exact value. Unlike
    a quantile sketch on doubles, this preserves full decimal precision at any magnitude and has no rank error.
    """
    data = load(spark, source)
    group_columns = ["order_year", "territory_id"]
    valid_orders_df = data.sales_orders.dropna(
        subset=["order_ts", "total_due"]
    ).withColumn("order_year", year_of("order_ts"))
    orders_df = merge_territories(valid_orders_df, data.territories, ["country_code"])
    percentiles_df = exact_percentiles(
        orders_df, "total_due", group_columns, percentiles
    )
    return with_region(percentiles_df, data.territories).select(
        "order_year",
        "country_code",
        F.col("percent").cast("long").alias("percentile"),
        F.col("group_rows").alias("number_of_orders"),
        F.col("total_due").cast(MONEY_TYPE).alias("approx_amount"),
    )
