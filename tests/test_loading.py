from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    SimulatedCrash,
    append_rows,
    list_files,
    in_order,
    collect_rows,
    stopping_at,
    write_tables,
)
from tests.worked_example import build_example_tables
from tillbook import SalesData
from tillbook.plans.loading import (
    catalog_dataset_load,
    order_export_load,
    order_export_rejects,
)
from tillbook.plans.sales_reports import monthly_sales
from tillbook.sources.validation import InvalidInput
from tillbook.storage.folders import Folder
from tillbook.storage.monthly_orders import (
    ControlTotalMismatchError,
    MonthlyOrdersTable,
    IncompleteReloadError,
    compute_control_totals,
)


def test_export_load_handles_crashes_duplicates_and_out_of_order_files(spark, tmp_path):
    # Synthetic order lines; two are deliberately malformed.
    later_lines = [
        (5, "b.csv", "1,2,,4,2025-07-01 10:00:00,20"),
        (6, "b.csv", "1,2,,4,2025-02-30 10:00:00,30"),
    ]
    earlier_lines = [
        (1, "a.csv", "01,2,,4,2025-07-01 10:00:00,10"),
        (2, "a.csv", " 2 ,,,,,-0.5"),
        (3, "a.csv", "3,2,,4"),
    ]
    input_dir = write_tables(tmp_path / "in", order_export=later_lines)
    output_dir = str(tmp_path / "out")
    with stopping_at("branch_orders"):
        order_export_load(spark, input_dir, output_dir)
    order_export_load(spark, input_dir, output_dir)
    append_rows(input_dir, "order_export", earlier_lines)
    assert sorted(collect_rows(order_export_load(spark, input_dir, output_dir))) == [
        (1, 2, None, 4, datetime(2025, 7, 1, 10), 20),
        (2, None, None, None, None, Decimal("-0.5")),
    ]
    rejects_df = order_export_rejects(spark, input_dir, output_dir)
    assert sorted(collect_rows(rejects_df)) == [
        (*earlier_lines[2], "field_count"),
        (*later_lines[1], "order_ts"),
    ]


@pytest.mark.parametrize(
    ("month", "name"),
    [(date(2023, 6, 15), "2023-06-01"), (None, "__HIVE_DEFAULT_PARTITION__")],
)
def test_reload_month_overwrites_only_target_partition(
    spark, worked, tmp_path, month, name
):
    orders_df = SalesData.from_parquet(spark, worked).sales_orders
    table = MonthlyOrdersTable(Folder(spark, tmp_path) / "orders")
    table.load(orders_df)
    files_before = list_files(tmp_path / "orders")
    totals_before = collect_rows(
        compute_control_totals(table.read()), "order_month", "total_amount"
    )

    table.reload_month(orders_df.withColumn("total_due", -F.col("total_due")), month)
    assert {
        path.split("/")[0] for path in files_before - list_files(tmp_path / "orders")
    } == {f"order_month={name}"}
    reloaded_month = month and month.replace(day=1)
    expected = [
        (order_month, -total if order_month == reloaded_month else total)
        for order_month, total in totals_before
    ]
    assert in_order(
        collect_rows(
            compute_control_totals(table.read()), "order_month", "total_amount"
        )
    ) == in_order(expected)


def test_crash_between_renames_blocks_reads_until_reload_is_retried(
    spark, worked, tmp_path, monkeypatch
):
    orders_df = SalesData.from_parquet(spark, worked).sales_orders
    original_rename = Folder._rename
    table = MonthlyOrdersTable(Folder(spark, tmp_path) / "orders")
    table.load(orders_df)

    def rename_and_crash(source: Folder, target: Folder) -> None:
        original_rename(source, target)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "_rename", rename_and_crash)
        table.reload_month(orders_df, date(2023, 6, 1))
    with pytest.raises(IncompleteReloadError, match="2023-06-01"):
        table.read()
    for month in table.unfinished_months():
        table.reload_month(orders_df, month)
    assert table.read().count() == 19


def test_load_with_control_total_mismatch_is_not_published(
    spark, worked, tmp_path, monkeypatch
):
    table = MonthlyOrdersTable(Folder(spark, tmp_path) / "orders")
    original_read = table._read
    monkeypatch.setattr(
        table, "_read", lambda path: original_read(path).filter(F.col("order_id") != 1)
    )
    with pytest.raises(ControlTotalMismatchError, match="2022-07-01"):
        table.load(SalesData.from_parquet(spark, worked).sales_orders)
    assert not table.folder.exists()


def rewrite_table(input_dir, table_name: str, transform) -> None:
    path = input_dir / f"{table_name}.parquet" / "part-0000.parquet"
    pq.write_table(transform(pq.read_table(path)), path)


def test_catalog_tables_resolve_by_two_and_three_part_names(spark, empty, tmp_path):
    input_dir = write_tables(tmp_path, **build_example_tables())
    rewrite_table(
        tmp_path,
        "territories",
        lambda table: table.rename_columns(
            [name.upper() for name in table.column_names]
        ),
    )
    catalog_dataset_load(spark, empty, dataset="shop")
    first_result = sorted(
        collect_rows(catalog_dataset_load(spark, input_dir, dataset="shop"))
    )
    assert ("tax_rates", 6, 6, 4, 0) in first_result
    assert (
        sorted(collect_rows(catalog_dataset_load(spark, input_dir, dataset="shop")))
        == first_result
    )
    assert (
        spark.table("shop.sales_orders").count()
        == spark.table("spark_catalog.shop.sales_orders").count()
        == 19
    )
    assert monthly_sales(spark, SalesData.from_catalog(spark, "shop")).count() == 9


def test_catalog_load_rejects_schema_mismatch(spark, tmp_path):
    input_dir = write_tables(tmp_path, **build_example_tables())
    rewrite_table(tmp_path, "contacts", lambda table: table.drop_columns("title"))
    rewrite_table(
        tmp_path,
        "tax_rates",
        lambda table: table.set_column(
            1, "tax_rate", table["tax_rate"].cast(pa.float64())
        ),
    )
    with pytest.raises(InvalidInput) as exc_info:
        catalog_dataset_load(spark, input_dir, dataset="broken")
    assert exc_info.value.problems == [
        "contacts.title is missing",
        "tax_rates.tax_rate is double, not decimal(10,4)",
    ]
    assert not spark.catalog.databaseExists("broken")


def test_catalog_load_does_not_overwrite_managed_tables(spark, worked):
    spark.sql("CREATE DATABASE occupied")
    spark.range(3).write.saveAsTable("occupied.contacts")
    with pytest.raises(ValueError, match="not an external table"):
        catalog_dataset_load(spark, worked, dataset="occupied")
    assert spark.table("occupied.contacts").count() == 3
