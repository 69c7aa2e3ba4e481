"""Snapshot fingerprinting, used to check whether stored results were built from the current input."""

import hashlib
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.sources.dataset import SalesData, SalesDataSource, table_path


def list_table_files(
    spark: SparkSession, folder: str, table_names: Iterable[str]
) -> DataFrame:
    """Return the ``path``, ``length`` and ``modified`` time of each file in the given tables, without opening any."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load([table_path(folder, name) for name in table_names])
    return files.select(
        "path", "length", F.unix_millis("modificationTime").alias("modified")
    )


def compute_snapshot_fingerprint(
    spark: SparkSession,
    source: SalesDataSource,
    table_names: Iterable[str],
    snapshot_id: str | None = None,
) -> str:
    """Return a short fingerprint that changes whenever the tables do.

    It is derived from ``snapshot_id`` if given, otherwise from the tables' file metadata. A ``SalesData`` source has no
    stable identity, so without an id it gets a random fingerprint on every call and never matches stored results.
    """
    if snapshot_id is None and isinstance(source, SalesData):
        snapshot_id = uuid.uuid4().hex
    elif snapshot_id is None:
        checksum = F.sum(F.xxhash64("path", "length", "modified").cast("decimal(38,0)"))
        snapshot_id = str(
            tuple(
                list_table_files(spark, source, table_names)
                .agg(F.count("*"), checksum)
                .first()
            )
        )
    return hashlib.sha256(snapshot_id.encode()).hexdigest()[:16]
