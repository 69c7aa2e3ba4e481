"""Test that every job with reference SQL returns the same columns, types and rows as that query in DuckDB."""

import importlib

import pytest

from tests.support import assert_matches_sql, get_sample_data_dir
from tillbook.jobs import JOBS

ORDERED_JOBS = {
    "customer_overview",
    "lapsed_customers",
    "customer_activity",
    "active_regional_customers",
    "monthly_sales_ranked",
    "customers_by_place",
    "top_spenders",
}
EXCLUDED_MODULES = (
    "estimates",
    "related_accounts",
    "segments",
    "predictions",
    "forecast",
    "matching",
    "campaigns",
)


def get_reference_sql(name: str) -> str:
    return getattr(
        importlib.import_module(f"{JOBS[name].__module__}_sql"), name.upper()
    )


JOBS_WITH_SQL = [
    name for name, job in JOBS.items() if not job.__module__.endswith(EXCLUDED_MODULES)
]
MAIN_JOBS = [
    name for name in JOBS_WITH_SQL if "drilldowns" not in JOBS[name].__module__
]


def check(spark, input_dir: str, name: str) -> None:
    result_df = JOBS[name](spark, input_dir)
    assert_matches_sql(
        result_df, input_dir, get_reference_sql(name), ordered=name in ORDERED_JOBS
    )


@pytest.mark.parametrize("name", MAIN_JOBS)
def test_matches_sql_on_sample_tables(spark, name):
    check(spark, get_sample_data_dir("sf0.01"), name)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_with_large_table_conf(
    spark, awkward, as_if_large, name
):
    check(spark, awkward, name)


@pytest.mark.parametrize("name", MAIN_JOBS)
def test_matches_sql_on_empty_tables(spark, empty, name):
    check(spark, empty, name)
