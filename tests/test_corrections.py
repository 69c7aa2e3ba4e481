import pytest
from pyspark.sql import functions as F

from tests.support import (
    append_rows,
    assert_matches_sql,
    modify_order_total_in_place,
    list_files,
    in_order,
    collect_rows,
    stopping_at,
    write_tables,
)
from tests.worked_example import build_example_tables
from tillbook import SalesData
from tillbook.plans import corrections_sql
from tillbook.plans.corrections import (
    lifetime_metrics_refresh,
    monthly_sales_refresh,
    order_changes_merge,
)
from tillbook.storage.feed import SnapshotChanged
from tillbook.storage.folders import Folder
from tillbook.storage.order_table import OrderStateTable


def make_change_row(
    change_id,
    operation,
    order_id,
    customer_id=None,
    order_ts=None,
    amount=None,
    received="2023-08-01",
):
    territory_id = None if operation == "D" else 1
    return (
        change_id,
        operation,
        received,
        received,
        order_id,
        customer_id,
        None,
        territory_id,
        order_ts,
        amount,
    )


def test_merge_handles_out_of_order_and_replayed_batches(spark, awkward, tmp_path):
    data = SalesData.from_parquet(spark, awkward)
    table = OrderStateTable(Folder(spark, tmp_path))
    table.create(data.sales_orders)
    for start_id in (200, 100, 0, 100):
        table.merge(
            data.order_changes.filter(
                F.col("change_id").between(start_id, start_id + 99)
            )
        )
    assert table.written_in(table.version).isEmpty()
    assert_matches_sql(table.orders(), awkward, corrections_sql.ORDER_CHANGES_MERGE)


def test_late_update_does_not_restore_deleted_order_after_compaction(spark, tmp_path):
    changes = [
        make_change_row(2, "D", 1),
        make_change_row(1, "U", 1, 1, "2022-07-01", "9"),
    ]
    data = SalesData.from_parquet(
        spark,
        write_tables(tmp_path / "in", **build_example_tables(), order_changes=changes),
    )
    table = OrderStateTable(Folder(spark, tmp_path / "out"))
    table.create(data.sales_orders)
    table.merge(data.order_changes.filter(F.col("change_id") == 2))
    table.compact()
    table.merge(data.order_changes.filter(F.col("change_id") == 1))
    assert sorted(collect_rows(table.orders(), "order_id")) == [
        (n,) for n in range(2, 20)
    ]


def test_interrupted_merge_leaves_table_readable_and_completes_on_restart(
    spark, tmp_path
):
    changes = [
        make_change_row(1, "D", 1),
        make_change_row(2, "D", 2, received="2023-09-01"),
        make_change_row(3, "D", 3, received="2023-09-02"),
    ]
    input_dir = write_tables(
        tmp_path / "in", **build_example_tables(), order_changes=changes
    )
    output_dir = str(tmp_path / "out")
    with stopping_at("orders/v00000002"):
        order_changes_merge(spark, input_dir, output_dir)
    assert (
        OrderStateTable(Folder(spark, output_dir) / "orders")
        .orders()
        .agg(F.min("order_id"))
        .first()[0]
        == 2
    )
    assert_matches_sql(
        order_changes_merge(spark, input_dir, output_dir),
        input_dir,
        corrections_sql.ORDER_CHANGES_MERGE,
    )


@pytest.mark.parametrize(
    ("job", "table", "key", "rewritten"),
    [
        (
            monthly_sales_refresh,
            "monthly_sales",
            "order_month",
            ["2022-07-01", "2023-01-01"],
        ),
        (lifetime_metrics_refresh, "lifetime_metrics", "customer_id", ["1", "7"]),
    ],
)
def test_refresh_rewrites_only_changed_keys_and_is_rerunnable(
    spark, tmp_path, job, table, key, rewritten
):
    changes = [make_change_row(1, "U", 1, 7, "2023-01-10", "11")]
    input_dir = write_tables(
        tmp_path / "in", **build_example_tables(), order_changes=changes
    )
    output_dir = str(tmp_path / "out")
    reference_sql = getattr(corrections_sql, job.__name__.upper())
    with stopping_at(f"{table}/v00000001"):
        job(spark, input_dir, output_dir)
    assert_matches_sql(job(spark, input_dir, output_dir), input_dir, reference_sql)
    delta_df = spark.read.parquet(f"{output_dir}/{table}/v00000001-00000001")
    assert in_order(
        collect_rows(delta_df.select(F.col(key).cast("string")).distinct())
    ) == [(value,) for value in rewritten]

    # The order is reassigned again, so the rows for its intermediate month and customer must be removed.
    append_rows(
        input_dir,
        "order_changes",
        [
            make_change_row(2, "U", 1, 3, None, "12"),
            make_change_row(3, "D", 17),
            *changes,
        ],
    )
    assert_matches_sql(job(spark, input_dir, output_dir), input_dir, reference_sql)


@pytest.mark.parametrize(
    ("job", "table", "key", "rewritten"),
    [
        (order_changes_merge, "orders", "order_id", "3"),
        (monthly_sales_refresh, "monthly_sales", "order_month", "2023-03-01"),
        (lifetime_metrics_refresh, "lifetime_metrics", "customer_id", "8"),
    ],
)
def test_rerun_processes_only_new_files_and_rejects_modified_snapshot(
    spark, tmp_path, job, table, key, rewritten
):
    tables = {
        "territories": [(1, "A", "US")],
        "sales_orders": [(1, 1, 1, 1, None, "100")],
    }
    input_dir = write_tables(
        tmp_path / "in put",
        **tables,
        order_changes=[make_change_row(9, "I", 2, 7, "2023-02-01", "5")],
    )
    output_dir = tmp_path / "out"
    job(spark, input_dir, str(output_dir))
    output_files = list_files(output_dir)
    job(spark, input_dir, str(output_dir))
    assert list_files(output_dir) == output_files

    # This change must be applied even though it has an earlier received time and a lower ID than the previous one.
    append_rows(
        input_dir,
        "order_changes",
        [make_change_row(4, "I", 3, 8, "2023-03-01", "6", received="2023-07-01")],
    )
    assert_matches_sql(
        job(spark, input_dir, str(output_dir)),
        input_dir,
        getattr(corrections_sql, job.__name__.upper()),
    )
    delta_df = spark.read.parquet(f"{output_dir}/{table}/v00000002-00000002")
    assert set(collect_rows(delta_df.select(F.col(key).cast("string")))) == {
        (rewritten,)
    }

    modify_order_total_in_place(input_dir)
    with pytest.raises(SnapshotChanged):
        job(spark, input_dir, str(output_dir))


@pytest.mark.parametrize("stop", ["lifetime_metrics/v00000001", "_orders/v00000001"])
def test_lifetime_refresh_drops_intermediate_customer_of_reassigned_order_after_crash(
    spark, tmp_path, stop
):
    orders = [
        (1, 1, None, 1, "2023-03-01", "10"),
        (9000, 1, None, 1, "2023-01-01", None),
        (2, 2, None, 1, None, "5"),
    ]
    input_dir = write_tables(
        tmp_path / "in",
        sales_orders=orders,
        order_changes=[make_change_row(1, "U", 1, 7, None, "11")],
    )
    with stopping_at(stop):
        lifetime_metrics_refresh(spark, input_dir, str(tmp_path / "out"))
    append_rows(
        input_dir, "order_changes", [make_change_row(2, "U", 1, 2, "2023-02-01", "12")]
    )
    result_df = lifetime_metrics_refresh(spark, input_dir, str(tmp_path / "out"))
    assert_matches_sql(result_df, input_dir, corrections_sql.LIFETIME_METRICS_REFRESH)


def test_lifetime_refresh_handles_null_and_duplicate_ids(spark, tmp_path, as_if_large):
    orders = [
        (None, 1, "1"),
        (1, 1, "20"),
        (1, 1, "20"),
        (2, 1, "300"),
        (3, None, "4"),
        (4, 2, "5"),
        (9000, 2, None),
    ]
    changes = [
        make_change_row(1, "U", 1, 1, None, "50"),
        make_change_row(2, "I", None, 1, None, "999"),
        make_change_row(3, "U", 4, None, None, "5"),
    ]
    rows = [
        (order_id, customer_id, None, 1, None, amount)
        for order_id, customer_id, amount in orders
    ]
    input_dir = write_tables(
        tmp_path,
        sales_orders=rows,
        order_changes=[*changes, *changes, make_change_row(4, "D", 8, 3)],
    )
    assert sorted(collect_rows(lifetime_metrics_refresh(spark, input_dir))) == [
        (1, 3, 351, None),
        (2, 1, None, None),
    ]
