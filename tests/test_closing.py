"""Test the order book close and sales report history against hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    append_rows,
    list_files,
    in_order,
    collect_rows,
    stopping_at,
    write_tables,
)
from tests.test_corrections import make_change_row
from tillbook.plans import closing
from tillbook.plans.closing import (
    current_close,
    order_book_close,
    get_report_as_of,
    sales_report_history,
)
from tillbook.plans.publishing import SUITE
from tillbook.storage.folders import Folder
from tillbook.storage.monthly_orders import ControlTotalMismatchError

JANUARY = date(2023, 1, 1)
FEBRUARY = date(2023, 2, 1)


@pytest.fixture
def books(tmp_path) -> str:
    # Synthetic export lines: one new order, two with already known order IDs, and one deliberately malformed.
    lines = ["5,1,,1,2023-02-03 00:00:00,7", "1,1,,1,,999", "6,1,,1,,999", "7;1"]
    return write_tables(
        tmp_path / "in",
        territories=[(1, "Northwest", "US")],
        sales_orders=[
            (n, n, None, 1, "2023-01-05", amount)
            for n, amount in [(1, "100"), (2, "20"), (3, "3")]
        ],
        order_changes=[
            make_change_row(1, "U", 2, 2, "2023-02-01", "25"),
            make_change_row(2, "D", 3),
            make_change_row(3, "I", 4, 1, None, "40"),
            make_change_row(4, "D", 6),
        ],
        order_export=[(n, "a.csv", line) for n, line in enumerate(lines)],
    )


def test_close_reconciles_each_month_and_replaces_previous_close_atomically(
    spark, books, tmp_path
):
    output_dir = str(tmp_path / "out")
    assert in_order(collect_rows(order_book_close(spark, books, output_dir))) == [
        (None, 0, 0, 0, 40, 0, 0, 0, 0, 1, 40),
        (JANUARY, 3, 123, 0, 0, 3, 0, 0, 20, 1, 100),
        (FEBRUARY, 0, 0, 7, 0, 0, 5, 20, 0, 2, 32),
    ]
    first_close = current_close(Folder(spark, output_dir))
    output_files = list_files(tmp_path / "out")
    assert collect_rows(
        spark.read.parquet((first_close / "quarantine").path), "raw_line"
    ) == [("7;1",)]
    order_book_close(spark, books, output_dir)
    assert list_files(tmp_path / "out") == output_files

    append_rows(books, "order_changes", [make_change_row(5, "D", 1)])
    with stopping_at("reports/lapsed_customers"):
        order_book_close(spark, books, output_dir)
    assert current_close(Folder(spark, output_dir)).path == first_close.path
    order_book_close(spark, books, output_dir)
    reports_dir = current_close(Folder(spark, output_dir)) / "reports"
    assert set(SUITE) <= set(reports_dir.names())
    assert sorted(
        collect_rows(
            spark.read.parquet((reports_dir / "monthly_sales").path), "total_with_tax"
        )
    ) == [(32,), (40,)]


def test_close_publishes_no_reports_on_control_total_mismatch(
    spark, books, tmp_path, monkeypatch
):
    monkeypatch.setattr(closing, "without_keys", lambda orders_df, *_: orders_df)
    with pytest.raises(ControlTotalMismatchError, match="2023-01-01"):
        order_book_close(spark, books, str(tmp_path / "out"))
    assert current_close(Folder(spark, tmp_path / "out")) is None and not list(
        tmp_path.rglob("reports")
    )


def test_report_history_tracks_row_update_delete_and_reinsert(spark, tmp_path):
    changes = [
        make_change_row(5, "U", 2, 1, "2023-01-09", None, received="2023-08-01"),
        make_change_row(3, "U", 2, 9, "2023-01-09", "999", received="2023-08-02"),
        make_change_row(6, "D", 1, received="2023-08-03"),
        make_change_row(7, "D", 2, received="2023-08-04"),
        make_change_row(8, "U", 2, 1, "2023-01-09", None, received="2023-08-06"),
    ]
    orders = [(1, 1, 4, 1, "2023-01-05", "10.005"), (2, 2, None, 1, "2023-01-05", "20")]
    input_dir = write_tables(
        tmp_path,
        territories=[(1, "Northwest", "US")],
        sales_orders=orders,
        order_changes=changes * 2,
    )
    history_df = sales_report_history(spark, input_dir)
    assert [row[3:] for row in in_order(collect_rows(history_df))] == [
        (None, date(2023, 8, 1), 2, 2, 1, Decimal("30.01")),
        (date(2023, 8, 1), date(2023, 8, 3), 2, 1, 1, Decimal("10.01")),
        (date(2023, 8, 3), date(2023, 8, 4), 1, 1, 0, None),
        (date(2023, 8, 6), None, 1, 1, 0, None),
    ]
    as_of_counts = [
        collect_rows(
            get_report_as_of(history_df, date(2023, 8, day)), "number_of_orders"
        )
        for day in (2, 3, 5, 31)
    ]
    assert as_of_counts == [[(2,)], [(1,)], [], [(1,)]]
