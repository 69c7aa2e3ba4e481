from datetime import date
from decimal import Decimal

import pytest

from tests.support import collect_rows, write_tables
from tests.worked_example import build_example_tables
from tillbook import SalesData
from tillbook.operators.geography import REGION_COLUMNS
from tillbook.plans.sales_reports import (
    country_sales_report,
    country_tax_profile,
    monthly_sales_cumulative,
    monthly_sales_ranked,
    monthly_sales_with_tax,
    weekly_sales_by_customer_type,
)


def get_central_running_totals(report_df) -> list[tuple]:
    rows = collect_rows(report_df, "region", "country_code", "cumulative_sum")
    return sorted(
        (country, total) for region, country, total in rows if region == "Central"
    )


def test_ranked_report_returns_expected_rows(spark, worked):
    assert collect_rows(monthly_sales_ranked(spark, worked)) == [
        (date(2023, 6, 1), "AU", "Northern", 6, 1, 0, 60, 1, 60),
        (date(2023, 6, 1), "CA", "Central", 1, 1, 1, 40, 1, 270),
        (date(2023, 4, 1), "FR", "Central", 1, 1, 1, 200, 1, 200),
        (date(2022, 7, 1), "US", "Northwest", 1, 1, 0, 2500, 1, 2500),
        (date(2023, 5, 1), "US", "Southwest", 1, 1, 0, 2500, 1, 2600),
        (date(2023, 7, 1), "CA", "Central", 1, 1, 1, 5, 2, 275),
        (date(2022, 6, 1), "US", "Southwest", 1, 1, 0, 100, 3, 100),
        (date(2023, 6, 1), "US", "Northwest", 5, 1, 0, 50, 4, 2550),
        (date(2023, 6, 1), "US", "Central", 1, 1, 0, 30, 5, 270),
    ]


def test_ranks_and_running_totals_per_country_and_region(spark, worked):
    report_df = monthly_sales_ranked(
        spark, worked, rank_by=REGION_COLUMNS, cumulative_by=REGION_COLUMNS
    )
    assert get_central_running_totals(report_df) == [
        ("CA", 40),
        ("CA", 45),
        ("FR", 200),
        ("US", 30),
    ]
    assert [
        total
        for total, rank in collect_rows(report_df, "total_with_tax", "sales_rank")
        if rank == 2
    ] == [5, 50, 100]


def test_country_without_provinces_is_excluded_from_running_total(spark, worked):
    report_df = monthly_sales_with_tax(spark, worked)
    assert get_central_running_totals(report_df) == [("CA", 70), ("CA", 75), ("US", 70)]
    assert set(
        collect_rows(report_df, "country_code", "mean_tax_rate", "tax_coverage")
    ) == {
        ("US", Decimal("8.1"), Decimal("0.67")),
        ("CA", Decimal("14.3"), 1),
        ("AU", None, 0),
    }


def test_country_filter_is_applied_before_running_total(spark, worked):
    assert get_central_running_totals(
        monthly_sales_ranked(spark, worked, country_code="US")
    ) == [("US", 30)]
    assert get_central_running_totals(
        country_sales_report(spark, worked, country_code="CA")
    ) == [("CA", 40), ("CA", 45)]
    assert collect_rows(country_sales_report(spark, worked, country_code="FR")) == []


def test_running_total_sums_rounded_monthly_totals(spark, tmp_path):
    orders = [
        (1, 1, None, 1, "2023-01-05", "1.0040"),
        (2, 1, None, 1, "2023-02-05", "1.0040"),
    ]
    input_dir = write_tables(
        tmp_path, **{**build_example_tables(), "sales_orders": orders}
    )
    assert sorted(
        collect_rows(monthly_sales_cumulative(spark, input_dir), "cumulative_sum")
    ) == [(1,), (2,)]


def test_tax_coverage_counts_distinct_provinces_and_rounds_half_up(spark, tmp_path):
    provinces = [(n, "P", "US", 1) for n in range(53)] + [
        (n, "P", "CA", 1) for n in range(100, 140)
    ]
    rates = [
        (n, rate)
        for n in [*range(10), *range(100, 123)]
        for rate in ("7.25", "7.25", "3")
    ]
    profile_df = country_tax_profile(
        spark, write_tables(tmp_path, provinces=provinces, tax_rates=rates)
    )
    assert sorted(collect_rows(profile_df)) == [
        ("CA", 40, 23, Decimal("7.3"), Decimal("0.58")),
        ("US", 53, 10, Decimal("7.3"), Decimal("0.19")),
    ]


def test_report_requires_only_the_dataframes_it_reads(spark, worked):
    full_data = SalesData.from_parquet(spark, worked)
    partial_data = SalesData.from_frames(
        sales_orders=full_data.sales_orders.repartition(5),
        territories=full_data.territories,
    )
    assert collect_rows(monthly_sales_ranked(spark, partial_data)) == collect_rows(
        monthly_sales_ranked(spark, worked)
    )


def test_period_and_dimensions_are_configurable(spark, worked):
    yearly_df = weekly_sales_by_customer_type(
        spark, worked, period="year", dimensions=["customer_type"]
    )
    assert yearly_df.columns[:2] == ["year_start", "customer_type"]
    assert sorted(collect_rows(yearly_df)) == [
        (date(2022, 1, 1), "I", 2, 2, 0, 2600),
        (date(2023, 1, 1), "I", 13, 4, 0, 2640),
        (date(2023, 1, 1), "S", 3, 1, 1, 245),
    ]
    with pytest.raises(ValueError, match="period"):
        weekly_sales_by_customer_type(spark, worked, period="fortnight")
