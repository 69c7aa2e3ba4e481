from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import collect_rows, write_tables
from tests.worked_example import build_example_tables
from tillbook.operators.profiles import ProfileRules
from tillbook.plans.audits import excluded_individuals
from tillbook.plans.customer_reports import (
    active_regional_customers,
    customer_activity,
    customer_overview,
    customer_profile,
    lapsed_customers,
    north_america_active_customers,
)


def ids(df) -> list[int]:
    return [customer_id for (customer_id,) in collect_rows(df, "customer_id")]


def test_activity_report_returns_expected_rows(spark, worked):
    columns = (
        "full_name",
        "addressing_title",
        "country",
        "total_amount",
        "days_since_order",
        "activity_status",
    )
    assert collect_rows(customer_activity(spark, worked), "customer_id", *columns) == [
        (9, "Jo Vale", "Dear Vale", "Northwest", Decimal("3000.000"), None, "ACTIVE"),
        (5, None, None, "Northwest", Decimal("2499.996"), 51, "ACTIVE"),
        (4, None, "Dear Moss", "Northern", Decimal("60.000"), 28, "ACTIVE"),
        (3, "Cy Lake", "Ms.. Lake", "Northwest", Decimal("50.000"), 29, "ACTIVE"),
        (2, "Bo Reed", "Dear Reed", "Southwest", Decimal("100.001"), 365, "INACTIVE"),
        (1, "Ari Stone", "Mr. Stone", "Northwest", Decimal("2500.000"), 364, "ACTIVE"),
    ]


def test_overview_is_ordered_by_spend(spark, worked):
    assert ids(customer_overview(spark, worked)) == [9, 1, 5, 2, 4, 3]
    assert ids(customer_overview(spark, worked, limit=2)) == [9, 1]


def test_as_of_timestamp_includes_customers_without_address(spark, worked):
    assert collect_rows(lapsed_customers(spark, worked), "customer_id", "as_of_ts") == [
        (2, datetime(2023, 6, 30))
    ]


def test_lapse_threshold_and_as_of_scope(spark, worked):
    assert ids(lapsed_customers(spark, worked, inactive_days=51)) == [1, 5, 2]
    assert ids(
        lapsed_customers(spark, worked, rules=ProfileRules(as_of_scope="all"))
    ) == [1, 2]


def test_regional_report_filters_on_unrounded_totals_and_non_null_recency(
    spark, worked
):
    report_df = active_regional_customers(spark, worked)
    assert collect_rows(report_df, "customer_id", "street_number", "street_name") == [
        (4, None, "Homestead"),
        (1, "12", "Pine Hill Road"),
    ]


@pytest.mark.parametrize(
    ("parameters", "expected"),
    [
        ({"min_orders": 5}, [4, 1, 3]),
        ({"country_codes": ["US", "CA"]}, [1]),
        ({"min_total": Decimal("2499.996")}, [4, 1, 5]),
        (
            {"territory_like": "%west", "min_total": 100, "inactive_days": 366},
            [1, 5, 2],
        ),
    ],
)
def test_regional_report_parameters(spark, worked, parameters, expected):
    assert ids(active_regional_customers(spark, worked, **parameters)) == expected


def test_north_america_report_uses_five_order_threshold_and_global_as_of_date(
    spark, worked
):
    assert ids(north_america_active_customers(spark, worked)) == [3]
    assert ids(north_america_active_customers(spark, worked, country_codes=["AU"])) == [
        4
    ]


def test_alternative_profile_rules(spark, worked):
    rules = ProfileRules(
        keep_incomplete=True, normalize_title=True, country_from="code"
    )
    report_df = customer_activity(spark, worked, rules=rules)
    assert collect_rows(
        report_df,
        "customer_id",
        "addressing_title",
        "country",
        "number_of_orders",
        "activity_status",
    ) == [
        (9, "Dear Vale", "US", 1, "ACTIVE"),
        (7, "Dear Hale", "CA", 0, "INACTIVE"),
        (6, "Dear Ford", None, 1, "ACTIVE"),
        (5, None, "US", 1, "ACTIVE"),
        (4, "Dear Moss", "AU", 6, "ACTIVE"),
        (3, "Ms. Lake", "US", 5, "ACTIVE"),
        (2, "Dear Reed", "US", 1, "INACTIVE"),
        (1, "Mr. Stone", "US", 1, "ACTIVE"),
    ]


@pytest.mark.parametrize(
    "fields", [{"country_from": "flag"}, {"as_of_scope": "stores"}]
)
def test_invalid_profile_rules_are_rejected(fields):
    with pytest.raises(ValueError, match=next(iter(fields))):
        ProfileRules(**fields)


def test_unmatched_latest_address_does_not_fall_back_to_older_address(spark, tmp_path):
    tables = build_example_tables()
    tables["customer_addresses"].append((1, 999))
    input_dir = write_tables(tmp_path, **tables)
    assert sorted(ids(customer_profile(spark, input_dir))) == [2, 3, 4, 5, 9]
    assert sorted(
        collect_rows(excluded_individuals(spark, input_dir), "customer_id", "reason")
    ) == [
        (1, "no_address"),
        (6, "no_link"),
        (7, "no_orders"),
    ]


def test_overview_sorts_by_rounded_total_and_lapsed_report_by_unrounded_total(
    spark, tmp_path
):
    orders = [
        (1, 1, None, 1, "2020-01-01", "5.0001"),
        (2, 2, None, 1, "2020-01-01", "5.0004"),
        (3, 3, None, 1, "2023-01-01", None),
    ]
    input_dir = write_tables(
        tmp_path, **{**build_example_tables(), "sales_orders": orders}
    )
    assert ids(customer_overview(spark, input_dir)) == [1, 2, 3]
    assert ids(lapsed_customers(spark, input_dir)) == [2, 1]


@pytest.mark.parametrize(
    ("housed", "expected"), [((1, 2, 95, 99), [99, 95]), ((1, 2, 3, 99), [99, 3])]
)
def test_overview_reaches_limit_when_top_spenders_have_no_address(
    spark, tmp_path, as_if_large, housed, expected
):
    tables = {
        **build_example_tables(),
        "individuals": [(n, None) for n in range(100)],
        "customer_addresses": [(n, 101) for n in housed],
        "sales_orders": [(n, n, None, 1, "2023-01-01", n) for n in range(100)],
    }
    assert (
        ids(customer_overview(spark, write_tables(tmp_path, **tables), limit=2))
        == expected
    )


def test_lapsed_customers_match_inactive_status(spark, awkward):
    statuses = collect_rows(
        customer_activity(spark, awkward, limit=None), "customer_id", "activity_status"
    )
    inactive_ids = {
        customer_id for customer_id, status in statuses if status == "INACTIVE"
    }
    assert (
        inactive_ids
        and set(ids(lapsed_customers(spark, awkward, limit=None))) == inactive_ids
    )
