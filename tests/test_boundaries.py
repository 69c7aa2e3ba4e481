"""Test the reports' boundary conditions against hand-computed results."""

from datetime import date

from tests.support import in_order, collect_rows, write_tables
from tillbook.jobs import JOBS


def run(
    spark, base_dir, job_name: str, orders: list[tuple], *columns: str
) -> list[tuple]:
    """Run a job on (customer_id, order_ts, amount) tuples and return the sorted result rows.

    Order IDs are assigned from 1. Customers 1 to 9 are individuals.
    """
    order_rows = [
        (n, customer_id, None, 1, order_ts, amount)
        for n, (customer_id, order_ts, amount) in enumerate(orders, 1)
    ]
    input_dir = write_tables(
        base_dir / job_name,
        sales_orders=order_rows,
        individuals=[(n, None) for n in range(1, 10)],
    )
    return in_order(collect_rows(JOBS[job_name](spark, input_dir), *columns))


def test_buyer_reports_exclude_orders_with_null_customer_id(spark, tmp_path):
    orders = [
        (1, None, "10"),
        (1, "2023-01-01", "30"),
        (2, None, "50"),
        (None, None, "1000"),
    ]
    assert run(spark, tmp_path, "territory_peak_orders", orders) == [(1, 40)]
    assert run(spark, tmp_path, "buyer_order_counts", orders) == [
        (1, 2, 1, 2),
        (2, 1, 0, 1),
    ]
    assert run(
        spark, tmp_path, "buyer_extremes", orders, "customer_id", "largest_total"
    ) == [(1, 30), (2, 50)]


def test_orders_just_over_ten_minutes_apart_are_not_duplicates(spark, tmp_path):
    times = ["10:00:00", "10:10:00", "10:20:00.000001", "10:30:00", "10:30:00"]
    orders = [(1, f"2023-01-01 {time}", "5") for time in times]
    actual = run(
        spark,
        tmp_path,
        "double_entered_orders",
        orders,
        "order_id",
        "previous_order_id",
        "gap_seconds",
    )
    assert actual == [(2, 1, 600), (4, 3, 599), (5, 4, 0)]


def test_lapse_on_month_end_counts_in_same_month(spark, tmp_path):
    orders = [
        (1, "2021-01-31 23:59", "1"),
        (2, "2021-02-01", "1"),
        (1, "2022-02-28", "1"),
    ]
    assert run(spark, tmp_path, "monthly_active_base", orders)[-3:] == [
        (date(2021, 12, 31), 2, 0, 0, 0, 0),
        (date(2022, 1, 31), 1, 1, 0, 1, 0),
        (date(2022, 2, 28), 1, 1, 0, 1, 1),
    ]


def test_tied_customers_share_lower_rfm_score(spark, tmp_path):
    days_and_amounts = [
        ("01", None),
        ("01", "7"),
        ("02", "7"),
        ("09", "7"),
        ("09", "8"),
    ]
    orders = [
        (n, f"2023-01-{day}", amount)
        for n, (day, amount) in enumerate(days_and_amounts, 1)
    ]
    actual = run(spark, tmp_path, "rfm_scores", orders)
    assert [row[-3:] for row in actual] == [
        (1, 1, 1),
        (1, 1, 2),
        (3, 1, 2),
        (4, 1, 2),
        (4, 1, 5),
    ]


def test_customer_is_core_only_if_preceding_revenue_share_is_below_80_percent(
    spark, tmp_path
):
    def get_core_flags(*amounts: str) -> list[bool]:
        orders = [(n, None, amount) for n, amount in enumerate(amounts, 1)]
        return [
            row[-1]
            for row in run(
                spark, tmp_path / amounts[1], "revenue_concentration", orders
            )
        ]

    assert get_core_flags("60", "20", "10", "10", "0", "-5") == [
        True,
        True,
        False,
        False,
    ]
    assert get_core_flags("60", "19.9999", "10.0001", "10") == [True, True, True, False]


def test_trailing_year_window_includes_day_364_and_excludes_day_365(spark, tmp_path):
    orders = [(1, "2021-01-01", "5"), (1, "2021-12-31 23:59", "1")]
    orders += [(2, "2021-01-01 23:59", "5"), (2, "2022-01-01", "1")]
    actual = [
        row[3:] for row in run(spark, tmp_path, "order_trailing_year_totals", orders)
    ]
    assert actual == [
        (0, 0, None, "NEW"),
        (1, 5, 364, "ACTIVE"),
        (0, 0, None, "NEW"),
        (0, 0, 365, "INACTIVE"),
    ]
