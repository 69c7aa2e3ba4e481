from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import (
    append_rows,
    assert_matches_sql,
    modify_order_total_in_place,
    list_files,
    create_df,
    in_order,
    collect_rows,
    stopping_at,
    write_tables,
)
from tests.worked_example import build_example_tables
from tillbook import SalesData
from tillbook.plans.customer_reports import customer_activity
from tillbook.plans.customer_reports_sql import LAPSED_CUSTOMERS
from tillbook.plans.publishing import (
    SUITE,
    customer_activity_view,
    customer_extract_files,
    report_suite_publish,
)
from tillbook.plans.publishing_sql import REPORT_SUITE_PUBLISH
from tillbook.sources.csv_files import read_csv, write_csv
from tillbook.sources.validation import InvalidInput


def test_suite_resume_runs_only_missing_report(spark, worked, tmp_path):
    with stopping_at("lapsed_customers"):
        report_suite_publish(spark, worked, str(tmp_path))
    published_files = {
        name: list_files(tmp_path / name)
        for name in SUITE
        if (tmp_path / name).exists()
    }
    assert set(SUITE) - set(published_files) == {"lapsed_customers"}

    assert_matches_sql(
        report_suite_publish(spark, worked, str(tmp_path)), worked, REPORT_SUITE_PUBLISH
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "lapsed_customers")), worked, LAPSED_CUSTOMERS
    )
    assert {
        name: list_files(tmp_path / name) for name in published_files
    } == published_files


def test_suite_runs_only_selected_reports(spark, worked, tmp_path):
    totals_df = report_suite_publish(
        spark, worked, str(tmp_path), reports=["monthly_sales"]
    )
    assert collect_rows(totals_df) == [("monthly_sales", 9, 5485)]
    assert [name for name in SUITE if (tmp_path / name).exists()] == ["monthly_sales"]
    with pytest.raises(ValueError, match="reports must be"):
        report_suite_publish(spark, worked, str(tmp_path), reports=["weather"])


def test_suite_recomputes_reports_when_snapshot_changes(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", **build_example_tables())
    output_dir = str(tmp_path / "two words")
    report_suite_publish(spark, input_dir, output_dir, reports=["monthly_sales"])
    append_rows(input_dir, "sales_orders", [(99, 2, None, 1, "2024-01-01", "15")])
    assert collect_rows(
        report_suite_publish(spark, input_dir, output_dir, reports=["monthly_sales"]),
        "amount_sum",
    ) == [(5500,)]


def test_suite_detects_same_size_file_changes_and_different_dataframes(
    spark, worked, tmp_path
):
    def publish_and_get_total(source, **options) -> Decimal:
        return report_suite_publish(
            spark, source, str(tmp_path), reports=["monthly_sales"], **options
        ).first()[2]

    input_dir = write_tables(
        tmp_path / "in",
        territories=[(1, "A", "US")],
        sales_orders=[(1, 1, 1, 1, None, "100")],
    )
    assert publish_and_get_total(input_dir) == 100
    modify_order_total_in_place(input_dir)
    assert publish_and_get_total(input_dir) == 900
    small_data, large_data = (
        SalesData.from_parquet(spark, source) for source in (input_dir, worked)
    )
    assert [publish_and_get_total(large_data), publish_and_get_total(small_data)] == [
        5485,
        900,
    ]
    assert [
        publish_and_get_total(large_data, snapshot_id="june"),
        publish_and_get_total(small_data, snapshot_id="june"),
    ] == [5485, 5485]


def test_suite_rejects_null_and_duplicate_keys(spark, tmp_path):
    tables = build_example_tables()
    tables["individuals"] += [(1, 2), (1, 3)]
    tables["territories"].append((None, "Nowhere", "US"))
    with pytest.raises(InvalidInput) as exc_info:
        report_suite_publish(
            spark, write_tables(tmp_path / "in", **tables), str(tmp_path / "out")
        )
    assert exc_info.value.problems == [
        "individuals.customer_id is repeated in 2 row(s)",
        "territories.territory_id is null in 1 row(s)",
    ]
    assert not (tmp_path / "out").exists()


def test_suite_rejects_missing_column(spark, worked, tmp_path):
    data = SalesData.from_parquet(spark, worked)
    with pytest.raises(InvalidInput, match="contacts.phone is missing"):
        report_suite_publish(
            spark, data.replace(contacts=data.contacts.drop("phone")), str(tmp_path)
        )


def test_view_matches_report_without_limit(spark, awkward):
    view_df = customer_activity_view(spark, awkward, inactive_days=30)
    report_df = customer_activity(spark, awkward, inactive_days=30, limit=None)
    assert view_df.dtypes == report_df.dtypes and in_order(
        collect_rows(view_df)
    ) == in_order(collect_rows(report_df))


def test_view_reflects_table_updates_in_other_sessions(spark, tmp_path):
    input_dir = write_tables(tmp_path, **build_example_tables())
    customer_activity_view(spark, input_dir, dataset="analysts")
    analyst_session = spark.newSession()
    query = (
        "SELECT activity_status FROM analysts.customer_activity WHERE customer_id = 2"
    )
    assert (
        analyst_session.catalog.getTable("analysts.customer_activity").tableType
        == "VIEW"
    )
    assert collect_rows(analyst_session.sql(query)) == [("INACTIVE",)]
    append_rows(input_dir, "sales_orders", [(99, 2, None, 1, "2023-06-01", "1")])
    analyst_session.sql("REFRESH TABLE analysts.sales_orders")
    assert collect_rows(analyst_session.sql(query)) == [("ACTIVE",)]


def test_rerun_overwrites_extract(spark, worked, tmp_path):
    assert (
        customer_extract_files(spark, worked, str(tmp_path), min_orders=5).count() == 3
    )
    assert sorted(
        collect_rows(
            customer_extract_files(spark, worked, str(tmp_path)), "customer_id"
        )
    ) == [(1,), (4,)]
    part_files = list((tmp_path / "customer_extract").glob("*.csv"))
    assert part_files and all(
        path.read_text("utf-8").startswith("customer_id,first_name,")
        for path in part_files
    )


# Synthetic edge cases for CSV quoting, escaping, encoding and null handling.
SPECIAL_STRINGS = ["", "NULL", "null", "\\N", *' ,"\\\t\n\r\x00#\ufeffé𝒜']
texts = st.one_of(
    st.none(),
    st.text(),
    st.lists(st.sampled_from(SPECIAL_STRINGS), max_size=4).map("".join),
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(texts, texts), min_size=40))
def test_csv_round_trip_is_lossless(spark, tmp_path_factory, pairs):
    triples = ["".join(parts) for parts in product(SPECIAL_STRINGS, repeat=3)]
    pairs = [
        *pairs,
        *zip(triples, reversed(triples)),
        ("long " * 5000, None),
        (None, ""),
    ]
    timestamps = [datetime(2023, 3, 12, 2, 30, 0, 1), datetime(1, 1, 1), None]
    amounts = [Decimal("0.00"), Decimal("-123456789012345678901234.56"), None]
    rows = [
        (a, n, timestamps[n % 3], amounts[n % 3], b) for n, (a, b) in enumerate(pairs)
    ]
    schema = (
        "first string, id long, time timestamp_ntz, amount decimal(38,2), last string"
    )
    path = str(tmp_path_factory.mktemp("csv") / "files")
    write_csv(create_df(spark, schema, rows), path)
    assert collect_rows(read_csv(spark, path, schema).orderBy(F.col("id"))) == rows
