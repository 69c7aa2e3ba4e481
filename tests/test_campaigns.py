"""Test win-back decisions against a Python reference, control group sampling, and the published mailing list."""

from collections import Counter
from decimal import Decimal

import pytest

from tests.support import (
    list_files,
    create_df,
    collect_rows,
    run_sql,
    get_sample_data_dir,
    stopping_at,
)
from tillbook.plans.campaigns import assign_control_group, winback_campaign
from tillbook.plans.customer_reports_sql import CUSTOMER_PROFILE
from tillbook.plans.related_accounts import duplicate_customer_groups
from tillbook.storage.folders import Folder
from tillbook.storage.releases import get_current_release

ACCOUNTS_SQL = """
SELECT customer_id, last_ts, max(last_ts) OVER ()::DATE - last_ts::DATE AS days, territory_id
FROM individuals
JOIN (SELECT customer_id, max(order_ts) AS last_ts FROM sales_orders GROUP BY 1) USING (customer_id)
LEFT JOIN (SELECT customer_id, max(address_id) AS address_id FROM customer_addresses GROUP BY 1) USING (customer_id)
LEFT JOIN addresses USING (address_id)
LEFT JOIN provinces USING (province_id)
WHERE last_ts IS NOT NULL
ORDER BY last_ts DESC, customer_id
"""


def reference_decisions(spark, input_dir: str, inactive_days: int) -> list[tuple]:
    accounts = run_sql(input_dir, ACCOUNTS_SQL).to_pylist()
    group_by_customer = dict(
        collect_rows(
            duplicate_customer_groups(spark, input_dir), "customer_id", "group_id"
        )
    )
    active_groups = {
        group_by_customer[account["customer_id"]]
        for account in accounts
        if account["days"] < inactive_days
    }
    reachable_ids = {
        profile["customer_id"]
        for profile in run_sql(input_dir, CUSTOMER_PROFILE).to_pylist()
        if all(
            (profile[column] or "").strip(" ")
            for column in ("last_name", "address_line1", "city")
        )
    }
    decisions, selected_by_group = [], {}
    for account in (
        account for account in accounts if account["days"] >= inactive_days
    ):
        customer_id = account["customer_id"]
        if (
            group_by_customer[customer_id] in active_groups
            or customer_id not in reachable_ids
        ):
            decision = (
                "still_active"
                if group_by_customer[customer_id] in active_groups
                else "unreachable"
            )
        else:
            decision = (
                "selected"
                if selected_by_group.setdefault(
                    group_by_customer[customer_id], customer_id
                )
                == customer_id
                else "duplicate"
            )
        territory_id = account["territory_id"] if decision == "selected" else None
        decisions.append(
            (customer_id, group_by_customer[customer_id], decision, territory_id)
        )
    return sorted(decisions)


def test_decisions_on_edge_case_and_empty_tables(spark, awkward, empty, as_if_large):
    actual = sorted(
        collect_rows(
            winback_campaign(spark, awkward, inactive_days=200, control_share=1)
        )
    )
    assert [row[:4] for row in actual] == reference_decisions(spark, awkward, 200)
    assert all(
        is_control == (decision == "selected")
        for _, _, decision, _, is_control in actual
    )
    assert collect_rows(winback_campaign(spark, empty)) == []


def test_mailing_matches_decisions_after_crash_and_rerun_is_idempotent(spark, tmp_path):
    input_dir = get_sample_data_dir("sf0.01")
    output_dir = Folder(spark, tmp_path)
    with stopping_at("mailing", after=True):
        winback_campaign(spark, input_dir, output_dir.path)
    assert get_current_release(output_dir / "winback") is None
    actual = sorted(collect_rows(winback_campaign(spark, input_dir, output_dir.path)))
    assert [row[:4] for row in actual] == reference_decisions(
        spark, input_dir, 365
    ) and len({row[2] for row in actual}) == 4
    selected = [
        (customer_id, territory_id, is_control)
        for customer_id, _, _, territory_id, is_control in actual
        if territory_id is not None
    ]
    selected_counts = Counter(row[1] for row in selected)
    control_counts = Counter(row[3] for row in actual if row[4])
    assert control_counts == Counter(
        {territory_id: count // 10 for territory_id, count in selected_counts.items()}
    )

    release_path = get_current_release(output_dir / "winback").path
    mailing_df, control_df = (
        spark.read.parquet(f"{release_path}/{name}.parquet")
        for name in ("mailing", "control_group")
    )
    for df, expect_control in ((mailing_df, False), (control_df, True)):
        expected = [
            (customer_id, territory_id)
            for customer_id, territory_id, is_control in selected
            if is_control == expect_control
        ]
        assert sorted(collect_rows(df, "customer_id", "territory_id")) == expected
    mailing_columns = [
        "customer_id",
        "addressing_title",
        "full_name",
        "address_line1",
        "address_line2",
        "city",
        "state",
    ]
    profiles = {
        tuple(row.values())
        for row in run_sql(input_dir, CUSTOMER_PROFILE)
        .select(mailing_columns)
        .to_pylist()
    }
    assert set(collect_rows(mailing_df, *mailing_columns)) < profiles
    output_files = list_files(tmp_path)
    winback_campaign(spark, input_dir, output_dir.path)
    assert list_files(tmp_path) == output_files


def test_control_sample_has_exact_size_and_depends_on_seed_not_row_order(spark):
    def sample_control_ids(rows: list[tuple], seed: int) -> set[int]:
        accounts_df = create_df(spark, "customer_id long, territory_id long", rows)
        return {
            customer_id
            for customer_id, is_control in collect_rows(
                assign_control_group(accounts_df, Decimal("0.29"), seed)
            )
            if is_control
        }

    rows = [(customer_id, int(customer_id < 100)) for customer_id in range(3100)]
    control_ids = sample_control_ids(rows, 1)
    assert (
        control_ids == sample_control_ids(rows[::-1], 1) != sample_control_ids(rows, 2)
    )
    assert Counter(customer_id < 100 for customer_id in control_ids) == {
        True: 29,
        False: 870,
    }
    assert sum(customer_id >= 1600 for customer_id in control_ids) == pytest.approx(
        435, abs=50
    )
