"""Tests for the sales mart's star schema, key stability across loads and atomic publishing."""

from decimal import Decimal

import pytest

from tests.support import (
    append_rows,
    assert_matches_sql,
    list_files,
    collect_rows,
    stopping_at,
    write_tables,
)
from tests.worked_example import build_example_tables
from tillbook.plans import mart
from tillbook.plans.mart import DIMENSIONS, MISSING_KEY, Dimension, sales_mart_build
from tillbook.plans.mart_sql import SALES_MART_BUILD
from tillbook.storage.folders import Folder
from tillbook.storage.releases import ReleaseValidationError, get_current_release


def current(spark, output_dir):
    return get_current_release(Folder(spark, output_dir) / "sales_mart")


def test_star_schema_preserves_all_orders_and_populates_dimension_attributes(
    spark, worked, tmp_path
):
    sales_mart_build(spark, worked, str(tmp_path))
    release_path = current(spark, tmp_path).path
    facts_df = spark.read.parquet(f"{release_path}/order_facts.parquet")
    dimension_dfs = {
        name: spark.read.parquet(f"{release_path}/{name}_dimension.parquet")
        for name in DIMENSIONS
    }
    for name, dimension_df in dimension_dfs.items():
        assert (
            facts_df.join(
                dimension_df, facts_df[f"{name}_key"] == dimension_df["member_key"]
            ).count()
            == 19
        )
    customers = collect_rows(
        dimension_dfs["customer"],
        "customer_id",
        "full_name",
        "address_line1",
        "state",
        "territory_name",
    )
    assert {
        (1, "Ari Stone", "12 Pine Hill Road", "Alder", "Northwest"),
        (6, "Di Ford", *[None] * 3),
    } < set(customers)
    territories = set(
        collect_rows(
            dimension_dfs["territory"],
            "territory_id",
            "country_code",
            "mean_tax_rate",
            "tax_coverage",
        )
    )
    assert {
        (1, "US", Decimal("8.1"), Decimal("0.67")),
        (5, "AU", None, 0),
        (6, "FR", None, None),
    } < territories


def test_rebuild_preserves_keys_and_publishes_atomically(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", **build_example_tables())
    output_dir = tmp_path / "out"
    append_rows(input_dir, "sales_orders", [(50, -1, None, 1, None, "1")])
    columns = ("dimension", "source_id", "member_key")
    first_df = sales_mart_build(spark, input_dir, str(output_dir))
    first_release_path = current(spark, output_dir).path
    append_rows(input_dir, "customers", [(-1, "now listed", "S"), (0, "new", "S")])
    with stopping_at("member_totals"):
        sales_mart_build(spark, input_dir, str(output_dir))
    assert current(spark, output_dir).path == first_release_path

    second_df = sales_mart_build(spark, input_dir, str(output_dir))
    assert_matches_sql(second_df, input_dir, SALES_MART_BUILD)
    assert (
        set(collect_rows(first_df, *columns)) < set(collect_rows(second_df, *columns))
        and current(spark, output_dir).path != first_release_path
    )
    assert [
        df.filter("source_id = -1").first().origin for df in (first_df, second_df)
    ] == ["inferred", "listed"]
    files_before = list_files(output_dir)
    sales_mart_build(spark, input_dir, str(output_dir))
    assert list_files(output_dir) == files_before


def test_load_with_unresolved_keys_or_missing_orders_fails_validation(
    spark, tmp_path, monkeypatch
):
    input_dir = write_tables(
        tmp_path / "in",
        sales_orders=[(1, 1, MISSING_KEY, 1, None, "5"), (2, 1, 1, 2, None, "5")],
    )
    incomplete_dimension = Dimension(
        lambda data: mart.territory_dimension(data).filter("member_key <> 2")
    )
    monkeypatch.setitem(DIMENSIONS, "territory", incomplete_dimension)
    with pytest.raises(ReleaseValidationError, match="by: territory, salesperson$"):
        sales_mart_build(spark, input_dir, str(tmp_path / "out"))
    assert current(spark, tmp_path / "out") is None
    monkeypatch.setattr(
        mart,
        "order_facts",
        lambda orders_df, build_facts=mart.order_facts: build_facts(orders_df.limit(1)),
    )
    with pytest.raises(ReleaseValidationError, match="by: customer"):
        sales_mart_build(spark, input_dir)
