"""Test that streaming jobs converge to their batch reference SQL despite out-of-order data and restarts."""

import os
import random
from datetime import date

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import (
    append_rows,
    assert_matches_sql,
    collect_rows,
    stopping_at,
    write_tables,
)
from tests.worked_example import build_example_tables
from tillbook.streaming import customers_sql, orders_sql, sales_sql
from tillbook.streaming.customers import (
    CustomerActivityJob,
    LapseAlertJob,
    ValueThresholdAlertJob,
)
from tillbook.streaming.job import STATE_STORE_DEFAULTS, ThresholdMismatchError
from tillbook.streaming.orders import ChangeDeduplicationJob, OrderEnrichmentJob
from tillbook.streaming.sales import (
    CorrectedRevenueJob,
    MonthlySalesJob,
    RollingSalesJob,
)

REFERENCE_SQL = {
    MonthlySalesJob: sales_sql.STREAM_MONTHLY_SALES,
    RollingSalesJob: sales_sql.STREAM_ROLLING_WEEK_SALES,
    CorrectedRevenueJob: sales_sql.STREAM_CORRECTED_REVENUE,
    CustomerActivityJob: customers_sql.STREAM_CUSTOMER_ACTIVITY,
    LapseAlertJob: customers_sql.STREAM_LAPSE_ALERTS,
    ValueThresholdAlertJob: customers_sql.STREAM_VALUE_THRESHOLD_ALERTS,
    OrderEnrichmentJob: orders_sql.STREAM_ORDER_ENRICHMENT,
    ChangeDeduplicationJob: orders_sql.STREAM_CHANGE_DEDUP,
}


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_out_of_order_batches_with_failures_before_and_after_commit(
    spark, tmp_path, job
):
    tables = generate_edge_case_tables(seed=1)
    rows = tables[job.source]
    random.Random(6).shuffle(rows)
    input_dir = write_tables(tmp_path / "in", **{**tables, job.source: rows[0::3]})
    output_dir = str(tmp_path / "out")
    assert_matches_sql(
        job(spark, input_dir, output_dir).catch_up(), input_dir, REFERENCE_SQL[job]
    )

    append_rows(input_dir, job.source, rows[1::3])
    append_rows(input_dir, job.source, rows[2::3])
    table = job(spark, input_dir, output_dir).table
    with stopping_at(rf"{table.folder.path}/v\d+-00000002"):
        job(spark, input_dir, output_dir).catch_up(files_per_batch=1)
    assert table.version == 1
    with stopping_at(rf"{table.folder.path}/v\d+-00000002", after=True):
        job(spark, input_dir, output_dir).catch_up(files_per_batch=1)
    assert_matches_sql(
        job(spark, input_dir, output_dir).catch_up(files_per_batch=1),
        input_dir,
        REFERENCE_SQL[job],
    )
    assert table.version == 3


def test_result_is_correct_after_batch_folders_are_merged(spark, tmp_path):
    tables = generate_edge_case_tables(seed=2)
    orders = tables.pop("sales_orders")
    random.Random(7).shuffle(orders)
    input_dir = write_tables(tmp_path / "in", **tables)
    for batch_index in range(9):
        append_rows(input_dir, "sales_orders", orders[batch_index::9])
    job = LapseAlertJob(spark, input_dir, str(tmp_path / "out"))
    assert_matches_sql(
        job.catch_up(files_per_batch=1), input_dir, REFERENCE_SQL[LapseAlertJob]
    )
    assert all(
        "v00000002-00000009" in table.folder.names()
        for table in (job.table, job.spells)
    )


def make_stream_feeder(spark, tmp_path, job_cls):
    """Return a function that appends (id, customer, timestamp, amount) orders, runs the job and returns its result."""
    input_dir = write_tables(
        tmp_path / "in", **{**build_example_tables(), "sales_orders": []}
    )

    def ingest(*orders):
        append_rows(
            input_dir,
            "sales_orders",
            [
                (n, customer, None, 1, order_ts, amount)
                for n, customer, order_ts, amount in orders
            ],
        )
        return job_cls(spark, input_dir, str(tmp_path / "out")).catch_up()

    return ingest


def test_lapse_alert_fires_on_inactivity_and_is_retracted_by_late_order(
    spark, tmp_path
):
    ingest = make_stream_feeder(spark, tmp_path, LapseAlertJob)
    assert (
        collect_rows(
            ingest(
                (1, 1, "2021-01-01", "10"),
                (2, 2, "2021-12-31", "1"),
                (3, 8, "2030-01-01", "1"),
            )
        )
        == []
    )
    assert collect_rows(ingest((4, 2, "2022-01-01", "1"))) == [
        (1, date(2021, 1, 1), date(2022, 1, 1), 1, 10, None)
    ]
    assert collect_rows(ingest((5, 1, "2021-01-02", "5"))) == []


def test_late_refund_retracts_value_alert(spark, tmp_path):
    ingest = make_stream_feeder(spark, tmp_path, ValueThresholdAlertJob)
    alerts_df = ingest((1, 1, "2021-05-01", "2500"), (2, 1, "2021-06-01", "-9"))
    assert collect_rows(alerts_df, "order_id", "reason") == [(1, "amount")]
    assert collect_rows(ingest((3, 1, "2021-04-01", "-1"))) == []


def test_running_job_ingests_file_with_old_modification_time(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", **build_example_tables())
    job = MonthlySalesJob(spark, input_dir, str(tmp_path / "out"))
    query = job.start(interval="100 milliseconds")
    try:
        query.processAllAvailable()
        append_rows(
            tmp_path / "late", "sales_orders", [(99, 3, 7, 1, "2023-06-09", "1")]
        )
        (late_file,) = (tmp_path / "late").glob("*/part-*")
        os.utime(late_file, (1e9, 1e9))
        os.link(
            late_file, tmp_path / "in" / "sales_orders.parquet" / "part-late.parquet"
        )
        query.processAllAvailable()
        assert_matches_sql(job.result(), input_dir, REFERENCE_SQL[MonthlySalesJob])
    finally:
        query.stop()
    assert all(spark.conf.get(name, None) is None for name in STATE_STORE_DEFAULTS)


@pytest.mark.parametrize(
    ("job", "same", "other"),
    [
        (LapseAlertJob, {"inactive_days": 365}, {"inactive_days": 30}),
        (ValueThresholdAlertJob, {"min_total": 2500.0}, {"min_orders": 7}),
        (RollingSalesJob, {"days": 7}, {"days": 28}),
    ],
)
def test_resume_rejects_changed_thresholds(spark, worked, tmp_path, job, same, other):
    job(spark, worked, str(tmp_path)).catch_up()
    with pytest.raises(ThresholdMismatchError):
        job(spark, worked, str(tmp_path), **other).catch_up()
    assert_matches_sql(
        job(spark, worked, str(tmp_path), **same).catch_up(), worked, REFERENCE_SQL[job]
    )
