"""Schema and primary key validation that fails a job before it publishes results from an invalid snapshot."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.ids import count_distinct_in_block, id_block
from tillbook.session import run_concurrently
from tillbook.sources.dataset import SalesData, SalesDataSource, load, table_path
from tillbook.sources.schemas import SNAPSHOT_TABLES, TABLES


class InvalidInput(ValueError):
    """Raised when input tables violate their declared schemas or keys. ``problems`` lists each violation."""

    def __init__(self, violations: list[str]):
        super().__init__("; ".join(violations))
        self.problems = violations


def find_schema_violations(table_name: str, actual_schema: StructType) -> list[str]:
    """Report declared columns that are missing or have the wrong type.

    Column names are matched case-insensitively, and extra columns are allowed.
    """
    actual_types = {field.name.lower(): field.dataType for field in actual_schema}
    violations = []
    for field in TABLES[table_name].schema:
        if field.name not in actual_types:
            violations.append(f"{table_name}.{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            violations.append(f"{table_name}.{field.name} is {actual}, not {expected}")
    return violations


def _count_key_violations(data: SalesData, table_name: str, key: str) -> DataFrame:
    by_block = data.table(table_name).groupBy(id_block(key))
    block_counts = by_block.agg(
        F.count_if(F.col(key).isNull()).alias("null"),
        (F.count(key) - count_distinct_in_block(key)).alias("repeated"),
    )
    return block_counts.select(
        F.lit(f"{table_name}.{key}").alias("column"), "null", "repeated"
    )


def find_key_violations(data: SalesData) -> list[str]:
    """Report null and duplicate primary keys in the snapshot tables, in one job that reads only the key columns."""
    violation_dfs = [
        _count_key_violations(data, name, spec.key)
        for name, spec in SNAPSHOT_TABLES.items()
        if spec.key
    ]
    counts_by_column = (
        reduce(DataFrame.unionByName, violation_dfs)
        .groupBy("column")
        .sum("null", "repeated")
    )
    return [
        f"{column} is {violation_type} in {row_count} row(s)"
        for column, *counts in sorted(counts_by_column.collect())
        for violation_type, row_count in zip(("null", "repeated"), counts)
        if row_count
    ]


def load_validated_snapshot(spark: SparkSession, source: SalesDataSource) -> SalesData:
    """Load the nine snapshot tables, raising ``InvalidInput`` on any schema or primary key violation."""
    data = load(spark, source)

    def get_actual_schema(name: str) -> StructType:
        # Reading with a declared schema fills missing columns with nulls, so inspect the files' own schema instead.
        return (
            data.table(name)
            if data is source
            else spark.read.parquet(table_path(source, name))
        ).schema

    schemas = run_concurrently(spark, get_actual_schema, SNAPSHOT_TABLES)
    violations = [
        violation
        for name, schema in zip(SNAPSHOT_TABLES, schemas)
        for violation in find_schema_violations(name, schema)
    ]
    violations = violations or find_key_violations(data)
    if violations:
        raise InvalidInput(violations)
    return data
