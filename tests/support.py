"""Helpers for building small tables and comparing results."""

import math
import os
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from itertools import takewhile
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillbook.operators.joins import TINY_TABLE_SETTING
from tillbook.sources.schemas import TABLES
from tillbook.storage.folders import Folder

# Force small test tables to use the same code paths and query plans as tables that are too large to broadcast.
LARGE_TABLE_CONF = {
    TINY_TABLE_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _coerce_value(value, data_type: pa.DataType):
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    if isinstance(value, str | int) and pa.types.is_decimal(data_type):
        return Decimal(value)
    return value


def append_rows(data_dir: Path | str, table_name: str, rows: Iterable[tuple]) -> None:
    """Append rows to a table as a new Parquet file. Timestamps and decimals may be passed as strings."""
    schema = to_arrow_schema(TABLES[table_name].schema)
    records = [
        {
            f.name: _coerce_value(value, f.type)
            for f, value in zip(schema, row, strict=True)
        }
        for row in rows
    ]
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        table_dir / f"part-{part_number:04d}.parquet",
    )


def modify_order_total_in_place(data_dir: Path | str) -> None:
    """Change the test order's total from 100 to 900 without changing the file's name or size."""
    path = Path(data_dir) / "sales_orders.parquet" / "part-0000.parquet"
    original_size = path.stat().st_size
    orders = pq.read_table(path)
    pq.write_table(
        orders.set_column(
            5, orders.field(5), pa.array([Decimal(900)], orders.field(5).type)
        ),
        path,
    )
    assert path.stat().st_size == original_size


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write a dataset directory and return its path. Omitted tables are written empty."""
    for name in TABLES:
        append_rows(data_dir, name, tables.get(name, []))
    return str(data_dir)


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    spark_schema = spark.createDataFrame([], schema).schema
    arrow_schema = to_arrow_schema(spark_schema)
    records = [
        {
            f.name: _coerce_value(value, f.type)
            for f, value in zip(arrow_schema, row, strict=True)
        }
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), spark_schema
    )


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving the order in which Spark returns them."""
    table = df.toArrow()
    return _to_tuples(table.select(columns) if columns else table)


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(v is not None, v) for v in row])


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return conn.sql(query).to_arrow_table()


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12)
    return a == b


def assert_matches_sql(
    df: DataFrame, data_dir: str, query: str, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match the DuckDB result, within floating-point tolerance."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    normalize = list if ordered else in_order
    for actual_row, expected_row in zip(
        normalize(_to_tuples(actual)), normalize(_to_tuples(expected))
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows its tasks read from files."""
    jvm_context = spark._jsc.sc()

    def iter_stages_newest_first() -> Iterator:
        jvm_context.listenerBus().waitUntilEmpty()
        empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            jvm_context.statusStore()
            .stageList(None, False, False, empty_quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    last_stage_id = next((stage.stageId() for stage in iter_stages_newest_first()), -1)
    action()
    return sum(
        stage.inputRecords()
        for stage in takewhile(
            lambda stage: stage.stageId() > last_stage_id, iter_stages_newest_first()
        )
    )


def brute_force_components(
    linked_groups: Iterable[Iterable[int]],
) -> dict[int, frozenset[int]]:
    """Map each node to its connected component, given groups of directly linked nodes."""
    component_by_node: dict[int, frozenset[int]] = {}
    for nodes in linked_groups:
        merged = frozenset().union(
            *[component_by_node.get(node, {node}) for node in nodes]
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(pattern: str, after: bool = False) -> Iterator[None]:
    """Simulate a crash when the job publishes a path matching ``pattern``.

    The crash occurs once the files are staged or, if ``after`` is set, just after they are published.
    """
    original_publish = Folder.publish

    def publish_with_crash(folder: Folder, write, edition: str = "") -> None:
        def write_and_crash(path: str) -> None:
            write(path)
            raise SimulatedCrash("stopped by the test")

        should_crash = re.search(pattern, folder.path)
        original_publish(
            folder, write_and_crash if should_crash and not after else write, edition
        )
        if should_crash:
            raise SimulatedCrash("stopped by the test")

    with mock.patch.object(Folder, "publish", publish_with_crash):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped by the test"
        ):
            yield


def list_files(root_dir: Path) -> set[str]:
    return {
        str(path.relative_to(root_dir))
        for path in root_dir.rglob("*")
        if path.is_file()
    }
