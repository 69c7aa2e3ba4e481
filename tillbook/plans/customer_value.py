"""Customer value reports: spend rankings, RFM scores, revenue concentration and segment sizes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import year_of
from tillbook.functions.money import coalesce_zero, share, total, sum_or_zero
from tillbook.operators.customers import (
    HIGH_VALUE_ORDERS,
    HIGH_VALUE_TOTAL,
    INACTIVE_DAYS,
    Amount,
    is_high_value,
    lifetime_totals,
    with_account,
    with_activity_status,
)
from tillbook.operators.geography import (
    REGION_COLUMNS,
    merge_territories,
    with_home_address,
    with_region,
)
from tillbook.operators.joins import is_broadcastable, skew_aware_join
from tillbook.operators.percentiles import exact_percentiles
from tillbook.operators.periods import with_rank
from tillbook.operators.profiles import buyers, individual_totals
from tillbook.operators.sliced_windows import (
    desc_sort_keys,
    with_sliced_windows,
    rank,
    running_sum,
)
from tillbook.sources.dataset import SalesDataSource, load
from tillbook.storage.scratch import materialize


def customer_spend_rank(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Rank individuals with orders and a resolvable address by lifetime spend, overall and per home territory."""
    data = load(spark, source)
    spend_df = materialize(
        with_home_address(individual_totals(data), data).select(
            "customer_id", "territory_id", "total_amount"
        )
    )
    sort_keys = desc_sort_keys("total_amount")
    ranked_df = with_sliced_windows(
        spend_df, {"overall_rank": rank()}, order=sort_keys, row_id="customer_id"
    )
    return with_sliced_windows(
        ranked_df,
        {"territory_rank": rank()},
        by=["territory_id"],
        order=sort_keys,
        row_id="customer_id",
        same_rows=spend_df,
    )


def rfm_scores(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores from 1 to 5 for each individual with a dated order.

    A score is one plus the number of full quintiles of customers with a strictly worse value, so ties get the same
    score. This is equivalent to counting the exact quintile boundaries below the value, which avoids a global ranking.
    """
    buyers_df = materialize(
        buyers(load(spark, source))
        .filter(F.col("last_order_ts").isNotNull())
        .select(
            "customer_id",
            "days_since_order",
            "number_of_orders",
            coalesce_zero("total_amount").alias("total_amount"),
        )
    )
    metrics = {
        "recency_score": -F.col("days_since_order"),
        "frequency_score": F.col("number_of_orders"),
        "monetary_score": F.col("total_amount"),
    }
    unpivoted_df = buyers_df.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    quintile_boundaries = exact_percentiles(
        unpivoted_df, "merit", ["score"], [20, 40, 60, 80]
    ).collect()

    def compute_score(name: str) -> Column:
        above_boundary_flags = [
            (metrics[name] > row.merit).cast("long")
            for row in quintile_boundaries
            if row.score == name
        ]
        return sum(above_boundary_flags, F.lit(1).cast("long"))

    return buyers_df.withColumns({name: compute_score(name) for name in metrics})


def revenue_concentration(
    spark: SparkSession, source: SalesDataSource, *, core_percent: int = 80
) -> DataFrame:
    """Rank customers with positive spend from highest to lowest and compute their cumulative revenue share.

    Core customers account for the first ``core_percent`` of revenue, including the customer who crosses the threshold.
    """
    totals_df = lifetime_totals(load(spark, source).sales_orders)
    amount = F.col("total_amount")
    cumulative_amount = F.col("cumulative_amount")
    grand_total = F.col("overall")
    spend_df = materialize(totals_df.select("customer_id", amount).filter(amount > 0))
    measures = {"spend_position": rank(), "cumulative_amount": running_sum(amount)}
    return (
        with_sliced_windows(
            spend_df,
            measures,
            order=[*desc_sort_keys("total_amount"), F.col("customer_id")],
            row_id="customer_id",
        )
        .withColumn("overall", spend_df.agg(F.sum(amount)).scalar())
        .withColumn("cumulative_share", share(cumulative_amount, grand_total))
        .withColumn(
            "is_core", (cumulative_amount - amount) * 100 < grand_total * core_percent
        )
        .drop("overall")
    )


def top_customers_per_region_year(
    spark: SparkSession, source: SalesDataSource, *, ranks: int = 10
) -> DataFrame:
    """Return the highest-spending customers per region and year, including all ties at the cutoff rank."""
    data = load(spark, source)
    valid_orders_df = data.sales_orders.dropna(
        subset=["customer_id", "order_ts", "total_due"]
    )
    spend_df = (
        merge_territories(valid_orders_df, data.territories)
        .groupBy(year_of("order_ts").alias("order_year"), "territory_id", "customer_id")
        .agg(
            F.count("*").alias("number_of_orders"),
            total("total_due").alias("total_amount"),
        )
    )
    top_customers_df = with_rank(
        spend_df, "total_amount", ["order_year", "territory_id"]
    ).filter(F.col("sales_rank") <= ranks)
    accounts_df = data.customers
    if not is_broadcastable(accounts_df):
        top_customers_df = materialize(top_customers_df)
        accounts_df = skew_aware_join(
            accounts_df,
            top_customers_df.select("customer_id"),
            "customer_id",
            "left_semi",
        )
    return with_region(
        with_account(top_customers_df, accounts_df), data.territories
    ).select(
        "order_year",
        *REGION_COLUMNS,
        "customer_id",
        "account_number",
        "customer_type",
        "number_of_orders",
        "total_amount",
        "sales_rank",
    )


def activity_by_geography(
    spark: SparkSession,
    source: SalesDataSource,
    *,
    min_total: Amount = HIGH_VALUE_TOTAL,
    min_orders: int = HIGH_VALUE_ORDERS,
    inactive_days: int = INACTIVE_DAYS,
) -> DataFrame:
    """Count active, inactive and high-value individuals per home province, and sum their lifetime spend."""
    data = load(spark, source)
    is_inactive = F.col("activity_status") == "INACTIVE"
    return (
        with_activity_status(with_home_address(buyers(data), data), inactive_days)
        .groupBy("province_id", "state", F.col("territory_name").alias("country"))
        .agg(
            F.count("*").alias("number_of_customers"),
            F.count_if(~is_inactive).alias("active_customers"),
            F.count_if(is_inactive).alias("inactive_customers"),
            F.count_if(is_high_value(min_total, min_orders, inactive_days)).alias(
                "high_value_customers"
            ),
            sum_or_zero("total_amount").alias("total_amount"),
            sum_or_zero(F.when(is_inactive, F.col("total_amount"))).alias(
                "inactive_amount"
            ),
        )
    )
