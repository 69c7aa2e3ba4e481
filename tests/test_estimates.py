"""Tests that compare approximate aggregates with exact results."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from tests.support import (
    in_order,
    collect_rows,
    run_sql,
    get_sample_data_dir,
    write_tables,
)
from tillbook.plans.estimates import (
    approx_customer_reach,
    approx_monthly_customers,
    approx_spend_quantiles,
    estimate_reach_from_sketches,
)
from tillbook.plans.sales_reports_sql import ORDERS_WITH_TERRITORY, MONTHLY_SALES


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request) -> str:
    return (
        get_sample_data_dir("sf0.1")
        if request.param == "sample"
        else request.getfixturevalue(request.param)
    )


def assert_close(
    actual_rows: list[tuple], input_dir: str, query: str, estimated: tuple[int, ...]
) -> None:
    expected_rows = [
        tuple(row.values()) for row in run_sql(input_dir, query).to_pylist()
    ]
    for actual_row, expected_row in zip(
        in_order(actual_rows), in_order(expected_rows), strict=True
    ):
        for index, (actual, expected) in enumerate(
            zip(actual_row, expected_row, strict=True)
        ):
            assert (
                abs(actual - expected) <= max(0.03 * expected, 2)
                if index in estimated and expected
                else actual == expected
            )


def test_monthly_estimates_are_within_tolerance(spark, folder):
    assert_close(
        collect_rows(approx_monthly_customers(spark, folder)),
        folder,
        MONTHLY_SALES,
        estimated=(4, 5),
    )


def test_reach_can_be_estimated_from_persisted_sketches(spark, folder, tmp_path):
    exact_query = f"""
        SELECT ['year_country', 'year', 'country', 'total'][grouping(order_year, country_code) + 1],
               order_year, country_code, count(*), count(DISTINCT customer_id)
        FROM ({ORDERS_WITH_TERRITORY}) WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL
        GROUP BY CUBE (order_year, country_code)
    """
    assert_close(
        collect_rows(approx_customer_reach(spark, folder, str(tmp_path))),
        folder,
        exact_query,
        estimated=(4,),
    )
    sketches_df = spark.read.parquet(str(tmp_path / "buyer_sketches"))
    assert all(
        len(sketch) < 17_000 for (sketch,) in collect_rows(sketches_df, "buyers")
    )
    assert_close(
        collect_rows(estimate_reach_from_sketches(sketches_df)),
        folder,
        exact_query,
        estimated=(4,),
    )


def test_quantiles_are_observed_order_totals_within_rank_tolerance(spark, folder):
    groups = run_sql(
        folder,
        f"""SELECT order_year, country_code, list(total_due ORDER BY total_due) AS totals
            FROM ({ORDERS_WITH_TERRITORY}) WHERE order_ts IS NOT NULL AND total_due IS NOT NULL GROUP BY ALL""",
    )
    totals_by_group = {
        (row["order_year"], row["country_code"]): row["totals"]
        for row in groups.to_pylist()
    }
    quantile_rows = collect_rows(approx_spend_quantiles(spark, folder))
    assert (
        len({row[:3] for row in quantile_rows})
        == len(quantile_rows)
        == 6 * len(totals_by_group)
    )
    for year, country, percentile, size, amount in quantile_rows:
        values = totals_by_group[year, country]
        quantile = percentile / 100
        lower_rank = bisect_left(values, amount)
        upper_rank = bisect_right(values, amount)
        assert size == len(values) and upper_rank > lower_rank
        assert (
            lower_rank <= (quantile + 0.001) * size + 1
            and upper_rank >= (quantile - 0.001) * size - 1
        )


def test_quantiles_preserve_decimals_beyond_double_precision(spark, tmp_path):
    amounts = [Decimal("999999999999999.9998"), Decimal("999999999999999.9999")]
    orders = [(n, 1, None, 1, "2023-01-01", amount) for n, amount in enumerate(amounts)]
    input_dir = write_tables(
        tmp_path, territories=[(1, "Northwest", "US")], sales_orders=orders
    )
    quantiles_df = approx_spend_quantiles(spark, input_dir, percentiles=(50, 99))
    assert sorted(collect_rows(quantiles_df, "percentile", "approx_amount")) == [
        (50, amounts[0]),
        (99, amounts[1]),
    ]
