"""Data quality audits for issues that silently distort reports: missing values, orphaned keys, duplicates and outliers."""

from collections import defaultdict
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start, seconds_between
from tillbook.functions.ids import count_distinct_in_block, id_block
from tillbook.functions.money import share, total
from tillbook.operators.geography import (
    get_home_addresses,
    resolve_addresses,
    with_home_address,
)
from tillbook.operators.histories import preaggregate_orders, aggregate_customer_history
from tillbook.operators.joins import skew_aware_join
from tillbook.operators.percentiles import exact_percentiles
from tillbook.operators.profiles import individual_totals
from tillbook.operators.sliced_windows import with_sliced_windows, previous_row
from tillbook.sources.dataset import SalesData, SalesDataSource, load
from tillbook.sources.schemas import ID_TYPE, SNAPSHOT_TABLES, TEXT_TYPE
from tillbook.storage.scratch import materialize

# Foreign keys as (child table, join key, parent table).
LINKS = (
    ("individuals", "customer_id", "customers"),
    ("individuals", "contact_id", "contacts"),
    ("customer_addresses", "customer_id", "customers"),
    ("customer_addresses", "address_id", "addresses"),
    ("addresses", "province_id", "provinces"),
    ("provinces", "territory_id", "territories"),
    ("sales_orders", "customer_id", "customers"),
    ("sales_orders", "territory_id", "territories"),
    ("tax_rates", "province_id", "provinces"),
)


def _count_rows_where(condition: Column) -> Column:
    """Return an aggregate expression that sums the pre-aggregated ``count`` column where ``condition`` holds."""
    return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))


def _profile_values(values: DataFrame) -> DataFrame:
    """Compute profiling metrics per ``column_no`` from unpivoted values of a single data type."""
    value = F.col("value")
    data_type = values.schema["value"].dataType
    if data_type == ID_TYPE:
        id_blocks = values.groupBy("column_no", id_block("value").alias("value"))
        value_counts = id_blocks.agg(
            F.count("*").alias("count"), count_distinct_in_block("value").alias("kinds")
        )
    else:
        value_counts = (
            values.groupBy("column_no", value)
            .count()
            .withColumn("kinds", value.isNotNull().cast("int"))
        )
    metrics = [
        F.sum("count").alias("row_count"),
        _count_rows_where(value.isNull()).alias("null_count"),
        F.sum("kinds").alias("distinct_count"),
    ]
    if data_type == TEXT_TYPE:
        metrics += [
            _count_rows_where(F.trim(value) == "").alias("blanks"),
            F.max(F.length(value)).cast("long").alias("max_length"),
        ]
    return value_counts.groupBy("column_no").agg(*metrics)


def column_profile(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Return the null count, exact distinct count, blank count and maximum length of every snapshot column.

    Columns of the same type are unioned and aggregated together, so each is read once and no casts are needed.
    """
    data = load(spark, source)
    column_metadata = []
    dfs_by_type = defaultdict(list)
    for table, spec in SNAPSHOT_TABLES.items():
        for field in spec.schema:
            column_no = len(column_metadata)
            is_text = field.dataType == TEXT_TYPE
            column_metadata.append(
                {
                    "column_no": column_no,
                    "table_name": table,
                    "column_name": field.name,
                    "is_text": is_text,
                }
            )
            values = data.table(table).select(
                F.lit(column_no).alias("column_no"), F.col(field.name).alias("value")
            )
            dfs_by_type[field.dataType].append(values)
    profiles = [
        _profile_values(reduce(DataFrame.unionByName, dfs))
        for dfs in dfs_by_type.values()
    ]
    column_stats = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), profiles
    )
    count_columns = ["row_count", "null_count", "distinct_count"]
    return (
        spark.createDataFrame(pa.Table.from_pylist(column_metadata))
        .join(column_stats, "column_no", "left")
        .fillna(0, [*count_columns, "blanks"])
        .withColumn("blank_count", F.when(F.col("is_text"), F.col("blanks")))
        .select(
            "table_name", "column_name", *count_columns, "blank_count", "max_length"
        )
    )


def _audit_foreign_key(
    data: SalesData, child_table: str, key: str, parent_table: str
) -> DataFrame:
    parent_keys = data.table(parent_table).select(key, F.lit(True).alias("matched"))
    is_orphan = F.col(key).isNotNull() & F.col("matched").isNull()
    return (
        data.table(child_table)
        .groupBy(key)
        .count()
        .join(parent_keys, key, "left")
        .agg(
            F.lit(child_table).alias("child_table"),
            F.lit(key).alias("child_column"),
            _count_rows_where(F.lit(True)).alias("row_count"),
            _count_rows_where(F.col(key).isNull()).alias("null_rows"),
            _count_rows_where(is_orphan).alias("orphan_rows"),
            _count_rows_where(F.col("matched")).alias("matched_rows"),
            F.count_if(is_orphan).alias("orphan_ids"),
        )
    )


def reference_audit(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Check referential integrity by counting null, orphaned and matched ids for each foreign key in the snapshot."""
    data = load(spark, source)
    return reduce(
        DataFrame.unionByName,
        [_audit_foreign_key(data, *foreign_key) for foreign_key in LINKS],
    )


def _with_key_exists(
    df: DataFrame, lookup_df: DataFrame, key: str, name: str
) -> DataFrame:
    """Add a boolean column ``name`` indicating whether the row's ``key`` exists in ``lookup_df``."""
    return skew_aware_join(
        df, lookup_df.select(key, F.lit(True).alias(name)), key, "left"
    ).fillna({name: False})


def excluded_individuals(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Return individuals excluded from the customer reports, with the first applicable reason and their revenue."""
    data = load(spark, source)
    flagged_provinces = _with_key_exists(
        data.provinces, data.territories, "territory_id", "has_territory"
    )
    address_flags = skew_aware_join(
        data.addresses,
        flagged_provinces.select("province_id", "has_territory"),
        "province_id",
        "left",
    ).select("address_id", F.lit(True).alias("has_address"), "has_territory")
    reason = (
        F.when(F.col("address_id").isNull(), "no_link")
        .when(F.col("has_address").isNull(), "no_address")
        .when(F.col("has_territory").isNull(), "no_province")
        .when(~F.col("has_territory"), "no_territory")
        .when(F.col("number_of_orders").isNull(), "no_orders")
    )
    return (
        with_home_address(individual_totals(data, "left"), data, "left", address_flags)
        .select(
            "customer_id",
            reason.alias("reason"),
            F.col("address_id").alias("latest_address_id"),
            F.coalesce("number_of_orders", F.lit(0)).alias("number_of_orders"),
            "total_amount",
        )
        .filter(F.col("reason").isNotNull())
    )


def revenue_reconciliation(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Aggregate orders by month and by inclusion in the customer and sales reports, counting each order once."""
    data = load(spark, source)
    flagged_orders = _with_key_exists(
        data.sales_orders, data.territories, "territory_id", "in_monthly_sales"
    )
    grain = {
        "order_month": month_start("order_ts"),
        "in_monthly_sales": F.col("in_monthly_sales"),
    }
    resolved_addresses = resolve_addresses(data).select(
        "address_id", F.lit(True).alias("is_reported")
    )
    individuals = with_home_address(
        data.individuals, data, "left", resolved_addresses
    ).fillna({"is_reported": False})
    buyer_class = (
        F.when(F.col("customer_id").isNull(), "no_customer")
        .when(F.col("is_reported").isNull(), "not_individual")
        .when(F.col("is_reported"), "reported_individual")
        .otherwise("unresolved_individual")
    )
    return (
        preaggregate_orders(flagged_orders, grain, keys_like=data.sales_orders)
        .join(individuals.select("customer_id", "is_reported"), "customer_id", "left")
        .groupBy("order_month", buyer_class.alias("buyer_class"), "in_monthly_sales")
        .agg(
            F.sum("number_of_orders").alias("number_of_orders"),
            total("total_amount").alias("total_amount"),
        )
    )


def territory_route_matrix(spark: SparkSession, source: SalesDataSource) -> DataFrame:
    """Aggregate orders by booking territory and the buyer's home territory. Unknown territories are null."""
    data = load(spark, source)
    flagged_orders = _with_key_exists(
        data.sales_orders, data.territories, "territory_id", "is_known"
    )
    grain = {"booked_territory_id": F.when(F.col("is_known"), F.col("territory_id"))}
    address_territories = resolve_addresses(data).select(
        "address_id", F.col("territory_id").alias("home_territory_id")
    )
    order_count = F.col("number_of_orders")
    return (
        aggregate_customer_history(flagged_orders, grain, keys_like=data.sales_orders)
        .join(get_home_addresses(data, address_territories), "customer_id", "left")
        .groupBy("booked_territory_id", "home_territory_id")
        .agg(
            F.sum(order_count).alias("number_of_orders"),
            F.count("customer_id").alias("number_of_customers"),
            total("total_amount").alias("total_amount"),
        )
        .withColumn(
            "share_of_booked",
            share(
                order_count,
                F.sum(order_count).over(Window.partitionBy("booked_territory_id")),
            ),
        )
    )


def double_entered_orders(
    spark: SparkSession, source: SalesDataSource, *, within_seconds: int = 600
) -> DataFrame:
    """Find likely duplicates: orders placed at most ``within_seconds`` after one with the same customer and total."""
    orders = (
        load(spark, source)
        .sales_orders.select("order_id", "customer_id", "order_ts", "total_due")
        .dropna()
    )
    orders_with_previous = with_sliced_windows(
        orders,
        {"previous": previous_row("order_id", "order_ts")},
        by=["customer_id", "total_due"],
        order=[F.col("order_ts"), F.col("order_id")],
        row_id="order_id",
    )
    gap_seconds = seconds_between(F.col("previous.order_ts"), F.col("order_ts"))
    return orders_with_previous.filter(gap_seconds <= within_seconds).select(
        "order_id",
        F.col("previous.order_id").alias("previous_order_id"),
        "customer_id",
        "order_ts",
        "total_due",
        gap_seconds.cast("long").alias("gap_seconds"),
    )


def unusual_orders(
    spark: SparkSession, source: SalesDataSource, *, factor: int = 10
) -> DataFrame:
    """Find likely data entry errors: absolute totals above ``factor`` times their territory's exact 95th percentile."""
    orders = load(spark, source).sales_orders.dropna(
        subset=["territory_id", "total_due"]
    )
    abs_amount = F.abs("total_due")
    territory_p95 = materialize(
        exact_percentiles(
            orders.withColumn("p95_amount", abs_amount),
            "p95_amount",
            ["territory_id"],
            [95],
        )
    )
    return (
        skew_aware_join(orders, territory_p95, "territory_id", spread_by="order_id")
        .filter(abs_amount > F.col("p95_amount") * factor)
        .select(
            "order_id",
            "customer_id",
            "territory_id",
            "order_ts",
            "total_due",
            "p95_amount",
            "group_rows",
        )
        .withColumnRenamed("group_rows", "group_orders")
    )
