"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from tests.support import (
    LARGE_TABLE_CONF,
    get_executed_plan,
    get_sample_data_dir,
    settings,
)
from tillbook.jobs import JOBS
from tillbook.plans.publishing import SUITE


def get_final_plan(spark, name: str, **job_kwargs) -> str:
    """Return the job's executed plan without the "Initial Plan" sections that AQE adds."""
    plan_lines, skip_depth = [], None
    for line in get_executed_plan(
        JOBS[name](spark, get_sample_data_dir("sf0.001"), **job_kwargs)
    ).splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if skip_depth is None or depth < skip_depth:
            skip_depth = depth if "== Initial Plan ==" in line else None
            plan_lines.append(line)
    return "\n".join(plan_lines)


def find_order_scans(plan: str) -> list[list[str]]:
    scans = [
        re.findall(r"(\w+)#\d+", column_list)
        for column_list in re.findall(r"FileScan parquet [\w.]*\[(.*?)\]", plan)
    ]
    return sorted(scan for scan in scans if "order_ts" in scan)


@pytest.mark.parametrize(
    "name",
    [*SUITE, "customer_spend_rank", "revenue_concentration", "monthly_active_base"],
)
def test_no_python_udfs_cross_joins_or_unpartitioned_windows(spark, name):
    plan = get_final_plan(spark, name)
    assert not re.search("EvalPython|CartesianProduct|NestedLoopJoin", plan)
    windows = re.findall(r"windowspecdefinition\(([^,]+),", plan)
    assert not any(
        re.search("ASC|DESC|specifiedwindowframe", first_term) for first_term in windows
    )


@pytest.mark.parametrize(
    "name",
    ["active_regional_customers", "customer_activity_view", "activity_by_geography"],
)
def test_as_of_time_does_not_rescan_orders(spark, as_if_large, name):
    assert find_order_scans(get_final_plan(spark, name)) == [
        ["customer_id", "order_ts", "total_due"]
    ]


def test_monthly_sales_prunes_columns_and_does_not_expand_rows(spark):
    plan = get_final_plan(spark, "monthly_sales")
    assert "Expand" not in plan and "SortMergeJoin" not in plan
    assert find_order_scans(plan) == [
        ["customer_id", "territory_id", "order_ts"],
        ["salesperson_id", "territory_id", "order_ts", "total_due"],
    ]


def test_territory_filter_is_pushed_down(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "StringStartsWith(territory_name,North)" in get_final_plan(
            spark, "active_regional_customers"
        )


def test_top_n_limit_is_applied_before_shuffle(spark):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_final_plan(spark, "top_customers_per_region_year"),
    )


def test_customer_windows_and_joins_share_one_orders_shuffle(spark, as_if_large):
    plan = get_final_plan(spark, "cohort_retention")
    # Expect one shuffle for orders and one for individuals.
    customer_id_shuffles = re.findall(
        r"Exchange hashpartitioning\(customer_id#\d+L, \d+\)", plan
    )
    assert len(customer_id_shuffles) == 2


def test_aqe_can_split_skewed_joins_in_activity_view(spark):
    aggressive_skew_conf = {
        **LARGE_TABLE_CONF,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, aggressive_skew_conf):
        plan = get_final_plan(spark, "customer_activity_view")
    assert (
        "SortMergeJoin(skew=true) [address_id" in plan
        and "SortMergeJoin(skew=true) [contact_id" in plan
    )
