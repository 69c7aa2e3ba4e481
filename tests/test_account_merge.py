"""Test the account merge's output, validation and atomic publishing. The review decisions are synthetic."""

from decimal import Decimal

import pytest

from tests.support import (
    assert_matches_sql,
    list_files,
    collect_rows,
    stopping_at,
    write_tables,
)
from tests.worked_example import build_example_tables
from tillbook.plans import account_merge
from tillbook.plans.account_merge import REPORTS, reviewed_account_merge
from tillbook.plans.account_merge_sql import REVIEWED_ACCOUNT_MERGE
from tillbook.storage.folders import Folder
from tillbook.storage.releases import ReleaseValidationError, get_current_release

# Customers 1, 2 and 7 match transitively. So would 3, 4 and 5, but a rejected match conflicts with that.
# Customer 8 is a store, so it does not link any accounts.
REVIEW_DECISIONS = [
    (2, 1, True),
    (2, 7, True),
    (2, 7, True),
    (1, 7, None),
    (1, 3, False),
    (6, 8, True),
    (8, 9, True),
]
REVIEW_DECISIONS += [
    (3, 4, True),
    (4, 5, True),
    (5, 3, False),
    (1, 1, False),
    (None, 6, True),
]


@pytest.fixture
def reviewed(tmp_path) -> str:
    reviews = [
        (review_id, *decision) for review_id, decision in enumerate(REVIEW_DECISIONS)
    ]
    return write_tables(
        tmp_path / "in", **build_example_tables(), match_reviews=reviews
    )


def test_interrupted_merge_publishes_nothing_and_rerun_publishes_full_release(
    spark, reviewed, tmp_path
):
    output_dir = tmp_path / "out"
    input_files = list_files(tmp_path / "in")
    with stopping_at("customer_activity"):
        reviewed_account_merge(spark, reviewed, str(output_dir))
    assert get_current_release(Folder(spark, output_dir) / "account_merge") is None
    result_df = reviewed_account_merge(spark, reviewed, str(output_dir))
    assert_matches_sql(result_df, reviewed, REVIEWED_ACCOUNT_MERGE)
    assert {
        (1, "survivor", 1, 2, Decimal("2600.0005"), 107),
        (2, "absorbed", 1, 0, None, None),
    } < set(collect_rows(result_df))

    release = get_current_release(Folder(spark, output_dir) / "account_merge")

    def read_published(table_name: str, *columns: str) -> list[tuple]:
        return sorted(
            collect_rows(
                spark.read.parquet(f"{release.path}/{table_name}.parquet"), *columns
            )
        )

    assert read_published("id_map") == [(2, 1), (7, 1)] and read_published(
        "quarantine", "review_id"
    ) == [(7,), (8,), (9,)]
    assert read_published("customers", "customer_id") == [
        (n,) for n in (1, 3, 4, 5, 6, 8, 9)
    ]
    assert read_published(
        "customer_overview", "customer_id", "address_line1", "number_of_orders"
    )[0] == (1, "8 Dock Row", 2)
    assert (
        all((2,) not in read_published(report, "customer_id") for report in REPORTS)
        and len(REPORTS) == 4
    )
    output_files = list_files(output_dir)
    reviewed_account_merge(spark, reviewed, str(output_dir))
    assert (
        list_files(output_dir) == output_files
        and list_files(tmp_path / "in") == input_files
    )


@pytest.mark.parametrize(
    ("table", "damage"),
    [
        (
            "sales_orders",
            lambda merged_df, _: merged_df.withColumn(
                "total_due", -merged_df["total_due"]
            ),
        ),
        (
            "customer_addresses",
            lambda merged_df, _: merged_df.filter("address_id <> 102"),
        ),
        ("sales_orders", lambda _, source_df: source_df),
    ],
)
def test_validation_rejects_data_loss_and_remaining_absorbed_ids(
    spark, reviewed, monkeypatch, table, damage
):
    def merge_with_corruption(
        name, df, id_map, original_merge=account_merge.merged_table
    ):
        return (
            damage(original_merge(name, df, id_map), df)
            if name == table
            else original_merge(name, df, id_map)
        )

    monkeypatch.setattr(account_merge, "merged_table", merge_with_corruption)
    with pytest.raises(ReleaseValidationError, match=table):
        reviewed_account_merge(spark, reviewed)
