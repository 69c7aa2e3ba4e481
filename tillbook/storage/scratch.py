"""Intermediate results stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.storage.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_dirs: dict[str, str] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if sc.master.split("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return sc.getCheckpointDir()


def generate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory. Data written there is kept until the application exits."""
    checkpoint_dir = get_checkpoint_dir(spark)
    if checkpoint_dir not in _scratch_dirs:
        _scratch_dirs[checkpoint_dir] = (
            Folder(spark, checkpoint_dir).temporary_child("tillbook").path
        )
    return f"{_scratch_dirs[checkpoint_dir]}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output: str | None) -> Folder:
    """Return a job's output folder: ``output`` if given, otherwise a new scratch folder for a one-off run."""
    return Folder(spark, output or generate_scratch_path(spark, "output"))


def materialize(
    df: DataFrame,
    partition_cols: Sequence[str] = (),
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    This truncates the lineage, enables column pruning downstream, and gives the join planner accurate size statistics.

    :param partition_cols: columns to partition by, enabling partition pruning. Must be the last columns of ``df``.
    :param options: Parquet writer options.
    """
    path = generate_scratch_path(df.sparkSession, "table")
    df.write.options(**(options or {})).parquet(
        path, partitionBy=list(partition_cols) or None
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)
