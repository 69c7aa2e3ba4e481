"""Register the snapshot tables in the Spark catalog so they can be queried with SQL."""

import hashlib

from pyspark.sql import SparkSession

from tillbook.sources.dataset import table_path
from tillbook.sources.schemas import SNAPSHOT_TABLES
from tillbook.storage.folders import Folder
from tillbook.storage.scratch import get_checkpoint_dir


def _quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _quote_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_dataset(
    spark: SparkSession, folder: str, database: str | None = None
) -> str:
    """Register the nine tables in ``folder`` as external tables in ``database`` and return its quoted name.

    No data is copied. Registering again points the tables at ``folder`` and picks up new files.
    If ``database`` is omitted, its name is derived from the folder path and it is created outside the warehouse directory.
    """
    folder = Folder(spark, folder).path
    location_clause = ""
    if database is None:
        database = f"sales_{hashlib.sha256(folder.encode()).hexdigest()[:12]}"
        location_clause = "LOCATION " + _quote_string_literal(
            (Folder(spark, get_checkpoint_dir(spark)) / f"{database}.db").path
        )
    database = _quote_identifier(database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} {location_clause}")
    for name, spec in SNAPSHOT_TABLES.items():
        table = f"{database}.{name}"
        path = table_path(folder, name)
        if not spark.catalog.tableExists(table):
            spark.catalog.createTable(
                table, path=path, source="parquet", schema=spec.schema
            )
        elif spark.catalog.getTable(table).tableType == "EXTERNAL":
            spark.sql(f"ALTER TABLE {table} SET LOCATION {_quote_string_literal(path)}")
            spark.catalog.refreshTable(table)
        else:
            raise ValueError(f"{table} exists and is not an external table")
    return database
