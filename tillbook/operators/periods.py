"""Sales aggregations by calendar period, with running totals and ranks over the aggregated results."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start, month_sequence, period_start
from tillbook.functions.money import coalesce_zero, round_amount, total
from tillbook.operators.geography import REGION_COLUMNS, merge_territories, with_region
from tillbook.operators.histories import aggregate_customer_history
from tillbook.operators.joins import skew_aware_join
from tillbook.operators.sliced_windows import desc_sort_keys
from tillbook.storage.scratch import materialize

MONTH_REGION_COLUMNS = ("order_month", *REGION_COLUMNS)
SALES_METRICS = (
    "number_of_orders",
    "number_of_customers",
    "number_of_salespeople",
    "total_with_tax",
)


def combine_summaries(summaries: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge summaries that each have one row per key, keeping all their columns. Key matching is null-safe."""
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), summaries
    )
    return unioned.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in unioned.columns if name not in keys]
    )


def summarize_sales(
    orders: DataFrame, keys: Sequence[str], scale: int = 2
) -> DataFrame:
    """Return the order count, exact distinct customer and salesperson counts, and rounded revenue per group.

    Two distinct counts in one aggregation make Spark expand every row threefold. Counting customers separately
    is faster: the large shuffle carries only ids, and the other metrics are partially aggregated before theirs.
    """
    grouped = orders.groupBy(*keys)
    customer_counts = grouped.agg(
        F.count_distinct("customer_id").alias("number_of_customers")
    )
    other_metrics = grouped.agg(
        F.count("*").alias("number_of_orders"),
        F.count_distinct("salesperson_id").alias("number_of_salespeople"),
        round_amount(F.sum("total_due"), scale).alias("total_with_tax"),
    )
    return combine_summaries([customer_counts, other_metrics], keys).select(
        *keys, *SALES_METRICS
    )


def summarize_sales_by_buyer(
    orders: DataFrame, buyers: DataFrame, keys: Sequence[str], keys_like: DataFrame
) -> DataFrame:
    """Compute the ``summarize_sales`` metrics when some of the grouping ``keys`` are columns of ``buyers``.

    Those keys are null for unmatched buyers. The shuffle for the buyer join is reused to count distinct customers.

    :param keys_like: the orders before any join, which are cheaper to sample for skewed customer keys.
    """
    grain = {key: F.col(key) for key in keys if key not in buyers.columns}
    order_metrics = (
        aggregate_customer_history(orders, grain, keys_like)
        .join(buyers, "customer_id", "left")
        .groupBy(*keys)
        .agg(
            F.sum("number_of_orders").alias("number_of_orders"),
            F.count("customer_id").alias("number_of_customers"),
            round_amount(F.sum("total_amount")).alias("total_with_tax"),
        )
    )
    salesperson_orders = orders.filter(F.col("salesperson_id").isNotNull())
    salesperson_counts = (
        skew_aware_join(
            salesperson_orders,
            buyers,
            "customer_id",
            "left",
            spread_by="order_id",
            keys_like=keys_like,
        )
        .groupBy(*keys)
        .agg(F.count_distinct("salesperson_id").alias("number_of_salespeople"))
    )
    return (
        combine_summaries([order_metrics, salesperson_counts], keys)
        .fillna({"number_of_salespeople": 0})
        .select(*keys, *SALES_METRICS)
    )


def summarize_sales_by_period(
    orders: DataFrame,
    dimensions: Sequence[str],
    period: str = "month",
    name: str | None = None,
    scale: int = 2,
) -> DataFrame:
    """Summarize sales by period and ``dimensions``. Periods without orders are omitted.

    :param name: output column for the period's start date; defaults to ``<period>_start``.
    """
    name = name or f"{period}_start"
    return summarize_sales(
        orders.withColumn(name, period_start("order_ts", period)),
        [name, *dimensions],
        scale,
    )


def summarize_monthly_regional_sales(
    orders: DataFrame, territories: DataFrame
) -> DataFrame:
    """Summarize sales by month, country and region. Orders without a matching territory are dropped."""
    monthly_sales = summarize_sales_by_period(
        merge_territories(orders, territories), ["territory_id"], name="order_month"
    )
    return with_region(monthly_sales, territories).select(
        *MONTH_REGION_COLUMNS, *SALES_METRICS
    )


def regional_revenue(
    orders: DataFrame, territories: DataFrame, period: Column
) -> DataFrame:
    """Return unrounded ``revenue`` by ``period`` (an aliased expression), country and region."""
    territory_revenue = orders.groupBy(period, "territory_id").agg(
        F.sum("total_due").alias("revenue")
    )
    return (
        with_region(territory_revenue, territories)
        .groupBy(territory_revenue.columns[0], *REGION_COLUMNS)
        .agg(total("revenue").alias("revenue"))
    )


def monthly_revenue_series(orders: DataFrame, territories: DataFrame) -> DataFrame:
    """Return monthly ``regional_revenue`` with missing months filled with 0.

    Each region's series runs from its first month through the latest month across all regions.
    """
    dated_orders = orders.filter(F.col("order_ts").isNotNull())
    monthly_revenue = materialize(
        regional_revenue(
            dated_orders, territories, month_start("order_ts").alias("sold_in")
        )
    )
    next_sales_month = F.lead("sold_in").over(
        Window.partitionBy(*REGION_COLUMNS).orderBy("sold_in")
    )
    fill_end = F.coalesce(
        F.add_months(next_sales_month, -1),
        monthly_revenue.agg(F.max("sold_in")).scalar(),
    )
    filled = monthly_revenue.withColumn("until", fill_end).withColumn(
        "order_month", F.explode(month_sequence("sold_in", "until"))
    )
    has_orders = F.col("order_month") == F.col("sold_in")
    return filled.select(
        *MONTH_REGION_COLUMNS,
        coalesce_zero(F.when(has_orders, F.col("revenue"))).alias("revenue"),
    )


def with_running_total(
    df: DataFrame,
    value_col: str,
    partition_by: Sequence[str],
    order_by: str,
    name: str = "cumulative_sum",
) -> DataFrame:
    """Add the cumulative sum of ``value_col``, including rows tied on ``order_by``. Nulls sort first.

    Intended for aggregated data, where the number of calendar periods bounds the partition size.
    Use ``with_sliced_windows`` for unbounded partitions.
    """
    return df.withColumn(
        name, F.sum(value_col).over(Window.partitionBy(*partition_by).orderBy(order_by))
    )


def with_rank(
    df: DataFrame, value_col: str, partition_by: Sequence[str], name: str = "sales_rank"
) -> DataFrame:
    """Add the rank by ``value_col`` descending. Ties share a rank and leave gaps; nulls tie for last.

    Intended for aggregated data, or for a top-N filter on the rank, which Spark applies before the shuffle.
    """
    return df.withColumn(
        name,
        F.rank()
        .over(Window.partitionBy(*partition_by).orderBy(*desc_sort_keys(value_col)))
        .cast("long"),
    )


def grain_name(grains: Mapping[str, Sequence[str]], columns: Sequence[str]) -> Column:
    """Return an aggregate expression naming each row's grouping set, to distinguish subtotal nulls from data nulls."""
    names = [None] * 2 ** len(columns)
    for name, grouping_set in grains.items():
        names[
            sum(
                2**bit
                for bit, column in enumerate(reversed(columns))
                if column not in grouping_set
            )
        ] = name
    return F.get(F.lit(names), F.grouping_id().cast("int"))


def ensure_total_row(
    df: DataFrame, columns: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Ensure that a row with grain ``total`` exists, since grouping sets omit it for empty input."""
    default_total = df.sparkSession.range(0, 1, numPartitions=1).select(
        F.lit("total").alias("grain"), *[F.lit(0).alias(name) for name in count_columns]
    )
    return combine_summaries([df, default_total], ["grain", *columns])
