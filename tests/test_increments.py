"""Tests that small incremental batches scan only a fraction of the stored data and still give correct results."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    append_rows,
    assert_matches_sql,
    count_rows_read,
    settings,
    write_tables,
)
from tillbook.plans.corrections import lifetime_metrics_refresh, monthly_sales_refresh
from tillbook.plans.corrections_sql import (
    LIFETIME_METRICS_REFRESH,
    MONTHLY_SALES_REFRESH,
)
from tillbook.streaming.customers import LapseAlertJob, ValueThresholdAlertJob
from tillbook.streaming.customers_sql import (
    STREAM_LAPSE_ALERTS,
    STREAM_VALUE_THRESHOLD_ALERTS,
)
from tillbook.streaming.sales import stream_corrected_revenue
from tillbook.streaming.sales_sql import STREAM_CORRECTED_REVENUE

NUM_CUSTOMERS = 300_000
# Each customer has one order in 2021, except customer 0, a hot key with a third of all orders.
ORDERS_SQL = f"""
SELECT id AS order_id, if(id % 3 = 0, 0, id - id div 3) AS customer_id, 1L AS salesperson_id, 1L AS territory_id,
    CAST(date_add('2021-01-01', int(id % 365)) AS TIMESTAMP_NTZ) AS order_ts, CAST(10 AS DECIMAL(19, 4)) AS total_due
FROM range({NUM_CUSTOMERS * 3 // 2})
"""


@pytest.fixture
def folder(spark, tmp_path) -> str:
    input_dir = write_tables(tmp_path / "in")
    spark.sql(ORDERS_SQL).write.mode("append").parquet(
        f"{input_dir}/sales_orders.parquet"
    )
    individuals_df = spark.range(NUM_CUSTOMERS).selectExpr(
        "id AS customer_id", "id AS contact_id"
    )
    individuals_df.write.mode("append").parquet(f"{input_dir}/individuals.parquet")
    return input_dir


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (LapseAlertJob, STREAM_LAPSE_ALERTS),
        (ValueThresholdAlertJob, STREAM_VALUE_THRESHOLD_ALERTS),
    ],
    ids=["lapse", "value"],
)
def test_small_batch_avoids_full_scan_of_alert_state(
    spark, folder, tmp_path, job, statement
):
    alert_job = job(spark, folder, str(tmp_path / "out"))
    assert count_rows_read(spark, alert_job.catch_up) > NUM_CUSTOMERS
    late_orders = [
        (-1, 5, "2019-06-01"),
        (-2, 0, "2021-12-31"),
        (-3, NUM_CUSTOMERS - 1, "2020-02-01"),
    ]
    append_rows(
        folder,
        "sales_orders",
        [
            (order_id, customer_id, None, 1, day, "2500")
            for order_id, customer_id, day in late_orders
        ],
    )
    assert count_rows_read(spark, alert_job.catch_up) < NUM_CUSTOMERS / 10
    assert_matches_sql(alert_job.result(), folder, statement)


def test_advancing_event_time_reads_only_newly_lapsed_customers(
    spark, folder, tmp_path
):
    append_rows(folder, "individuals", [(-7, None)])
    append_rows(folder, "sales_orders", [(-1, -7, None, 1, "2020-12-02", "1")])
    job = LapseAlertJob(spark, folder, str(tmp_path / "out"), inactive_days=400)
    assert job.catch_up().isEmpty()
    append_rows(folder, "sales_orders", [(-2, 1, None, 1, "2022-01-20", "1")])
    assert count_rows_read(spark, job.catch_up) < NUM_CUSTOMERS / 10
    assert [alert.customer_id for alert in job.result().collect()] == [-7]


def test_small_cdc_batch_avoids_full_scan_of_orders_even_for_hot_key(
    spark, folder, tmp_path
):
    def refresh():
        return lifetime_metrics_refresh(spark, folder, str(tmp_path / "out"))

    refresh()
    now = "2022-01-01"
    changes = [
        (2, "D", now, now, 1094, *[None] * 5),
        (1, "U", now, now, 444_444, 77, None, 1, "2020-01-01", "5"),
    ]
    append_rows(folder, "order_changes", changes)
    assert count_rows_read(spark, refresh) < NUM_CUSTOMERS / 4
    assert_matches_sql(refresh(), folder, LIFETIME_METRICS_REFRESH)


def test_large_change_feed_is_not_rescanned_per_lookup(spark, tmp_path, as_if_large):
    now = "2022-01-01"
    changes = [(n, "I", now, now, n, n, None, 1, now, "5") for n in range(5000)]
    input_dir = write_tables(tmp_path, order_changes=changes)
    assert count_rows_read(
        spark, lambda: lifetime_metrics_refresh(spark, input_dir)
    ) < 20 * len(changes)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (monthly_sales_refresh, MONTHLY_SALES_REFRESH),
        (stream_corrected_revenue, STREAM_CORRECTED_REVENUE),
    ],
    ids=["monthly", "daily"],
)
def test_changes_to_old_and_recent_orders_skip_intervening_row_groups(
    spark, tmp_path, job, statement
):
    input_dir = write_tables(tmp_path / "in", territories=[(1, "A", "US")])
    output_dir = str(tmp_path / "out")
    ascending_ts = F.expr(
        "CAST(date_add('2000-01-01', int(order_id div 60)) AS TIMESTAMP_NTZ)"
    )
    writer = (
        spark.sql(ORDERS_SQL)
        .withColumn("order_ts", ascending_ts)
        .write.option("parquet.block.row.count.limit", 4096)
    )
    writer.mode("append").parquet(f"{input_dir}/sales_orders.parquet")
    now = "2022-01-01"
    changes = [
        (2, "D", now, now, 1094, *[None] * 5),
        (1, "U", now, now, 444_444, 77, None, 1, "2000-02-02", "5"),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        job(spark, input_dir, output_dir)
        append_rows(input_dir, "order_changes", changes)
        assert (
            count_rows_read(spark, lambda: job(spark, input_dir, output_dir))
            < NUM_CUSTOMERS / 4
        )
    assert_matches_sql(job(spark, input_dir, output_dir), input_dir, statement)
