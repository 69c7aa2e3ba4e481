"""Test the personal data purge. All names and addresses are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.support import list_files, collect_rows, stopping_at, write_tables
from tillbook import SalesData
from tillbook.plans.privacy import (
    PurgeMismatch,
    validate_purged_table,
    personal_data_purge,
)
from tillbook.storage.folders import Folder


@pytest.fixture
def people(tmp_path) -> str:
    """Write input tables with customers on both sides of the retention cutoff and return their directory.

    Customers 1 and 2 last ordered 1095 days before the as-of date, 3 a day later and 4 on the as-of date.
    Customer 5 has a null order timestamp, and 6 is a store.
    """
    order_times = [
        "2021-01-01 23:59",
        "2021-01-01",
        "2021-01-02",
        "2024-01-01",
        None,
        "2030-01-01",
    ]
    address_links = [
        (1, 1),
        (1, 1),
        (2, 1),
        (None, 1),
        (1, 2),
        (6, 2),
        (3, 3),
        (None, 4),
    ]
    return write_tables(
        tmp_path / "in",
        sales_orders=[
            (n, n, None, 1, order_ts, "1") for n, order_ts in enumerate(order_times, 1)
        ],
        individuals=[(1, 1), (2, 2), (3, 3), (4, 2), (5, 4)],
        contacts=[(n, None, "Ari", "", "ari@example.test", None) for n in range(1, 6)],
        customer_addresses=address_links,
        addresses=[(n, "1 Fen Walk", None, "Fenby", 7) for n in range(1, 6)],
    )


def test_purge_erases_records_used_only_by_expired_customers(spark, people, tmp_path):
    input_files = list_files(tmp_path / "in")
    output_dir = tmp_path / "out"
    with stopping_at("purged"):
        personal_data_purge(spark, people, str(output_dir))
    assert not (output_dir / "purged").exists()
    retained = [
        (table, n, False, num_fields)
        for table, num_fields in (("addresses", 2), ("contacts", 3))
        for n in range(2, 6)
    ]
    expected = sorted([("addresses", 1, True, 0), ("contacts", 1, True, 0), *retained])
    assert (
        sorted(collect_rows(personal_data_purge(spark, people, str(output_dir))))
        == expected
    )
    assert min(
        collect_rows(
            SalesData.from_parquet(spark, str(output_dir / "purged")).addresses
        )
    ) == (1, None, None, None, 7)
    assert list_files(tmp_path / "in") == input_files

    shorter_retention_df = personal_data_purge(
        spark, people, str(output_dir), retention_days=1094
    )
    assert sorted(collect_rows(shorter_retention_df.filter("erased"), "record_id")) == [
        (1,),
        (1,),
        (3,),
        (3,),
    ]
    (replaced_path,) = Folder(spark, output_dir / "purged").replaced_paths()
    assert (
        SalesData.from_parquet(spark, replaced_path)
        .addresses.filter("address_id = 3")
        .first()
        .city
        == "Fenby"
    )


def test_validation_detects_missing_rows_changed_values_and_missed_erasures(
    spark, people
):
    retained_df = SalesData.from_parquet(spark, people).addresses.withColumn(
        "erased", F.lit(False)
    )
    to_erase_df = retained_df.withColumn("erased", F.lit(True))
    for before_df, after_df in [
        (retained_df, retained_df.limit(4)),
        (retained_df, retained_df.fillna("")),
        (to_erase_df, to_erase_df),
    ]:
        with pytest.raises(PurgeMismatch):
            validate_purged_table("addresses", before_df, after_df)
