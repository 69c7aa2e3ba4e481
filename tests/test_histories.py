"""Tests that customer history partitions stay bounded in size and counts stay exact as order volume grows."""

import pytest
from pyspark.sql import functions as F

from tests.support import collect_rows, write_tables
from tillbook import SalesData
from tillbook.functions.dates import month_start
from tillbook.operators import joins
from tillbook.operators.histories import aggregate_customer_history

ROWS_PER_TASK = 200


@pytest.fixture
def small_tasks(as_if_large, monkeypatch) -> None:
    monkeypatch.setattr(joins, "ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.mark.parametrize("growth", [2, 6])
def test_partition_size_stays_bounded_as_order_volume_grows(
    spark, tmp_path, small_tasks, growth
):
    num_customers = growth * joins.get_shuffle_parallelism(spark) * ROWS_PER_TASK
    customer_ids = [*range(num_customers), *[0] * (num_customers // 2)]
    orders = [
        (n, customer_id, None, 1, "2023-01-01", "1")
        for n, customer_id in enumerate(customer_ids)
    ]
    data = SalesData.from_parquet(spark, write_tables(tmp_path, sales_orders=orders))
    history_df = aggregate_customer_history(
        data.sales_orders, {"order_month": month_start("order_ts")}
    )
    by_partition = history_df.withColumn("task", F.spark_partition_id()).groupBy("task")
    _, partition_sizes, order_counts = zip(
        *collect_rows(by_partition.agg(F.count("*"), F.sum("number_of_orders")))
    )
    assert (sum(partition_sizes), sum(order_counts)) == (num_customers, len(orders))
    assert max(partition_sizes) <= 1.5 * ROWS_PER_TASK
