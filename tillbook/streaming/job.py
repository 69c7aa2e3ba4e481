"""Shared infrastructure for streaming jobs: a file source, checkpointing, and exactly-once table updates."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.joins import get_shuffle_parallelism
from tillbook.sources.dataset import SalesData, table_path
from tillbook.sources.schemas import TABLES
from tillbook.storage.scratch import resolve_output_folder
from tillbook.storage.tables import KeyedTable, AppendOnlyTable

# Split a backlog into micro-batches that the cluster can shuffle comfortably, so a failure loses only one batch of work.
BATCH_BYTES_PER_PARTITION = 128 * 1024 * 1024

# State grows with the number of customers, so keep it off-heap in RocksDB and use changelog checkpointing.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class ThresholdMismatchError(RuntimeError):
    """Raised when a job resumes with thresholds that differ from those used to build its stored state."""


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the defaults that the session does not override. A query copies its config when it starts."""
    unset_keys = [
        key for key in STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def read_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table's existing and newly arriving Parquet files as a stream with the declared schema."""
    # By default, Spark would skip a file that is delivered with a modification time over a week old.
    reader = spark.readStream.schema(TABLES[table_name].schema).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            BATCH_BYTES_PER_PARTITION * get_shuffle_parallelism(spark),
        )
    # The file source only accepts a single file through a glob; this pattern matches either a file or a folder.
    return reader.parquet(table_path(folder, "{" + table_name + "}"))


class StreamJob(ABC):
    """Base class for jobs that update ``table`` incrementally as files arrive in one source table of a dataset.

    There is no watermark, so late data is never dropped. Batch ``n`` is committed as version ``n + 1``
    of ``table``, which makes writes idempotent when Spark replays a batch after a restart.

    :param output: folder for the checkpoint and the output tables. Reuse it to resume the job.
    :cvar thresholds: names of the numeric attributes that the stored state depends on. They cannot change on resume.
    """

    source = "sales_orders"
    output_mode = "append"
    thresholds: tuple[str, ...] = ()
    table: KeyedTable | AppendOnlyTable

    def __init__(self, spark: SparkSession, folder: str, output: str | None = None):
        self.spark = spark
        self.input_folder = folder
        self.data = SalesData.from_parquet(spark, folder)
        self.output = resolve_output_folder(spark, output)

    def prepare(self) -> None:
        """Write any initial state required before the first batch, as version 0."""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful operators."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, version: int) -> None:
        """Process one micro-batch. Committing ``version`` of ``table`` must be the last step."""

    def result(self) -> DataFrame:
        """Return the result as of the last committed batch. Safe to call while the job is running."""
        return self.table.read()

    def start(
        self, interval: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. ``"1 minute"``), or with ``availableNow`` if omitted."""
        self._hold_thresholds()
        self.prepare()
        stream_df = self.transform(
            read_stream(self.spark, self.input_folder, self.source, files_per_batch)
        )
        writer = (
            stream_df.writeStream.outputMode(self.output_mode)
            .foreachBatch(self._store_once)
            .option("checkpointLocation", (self.output / "checkpoint").path)
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        with _apply_state_store_defaults(self.spark):
            return writer.start()

    def catch_up(self, files_per_batch: int | None = None) -> DataFrame:
        """Process all new files and return the result."""
        self.start(files_per_batch=files_per_batch).awaitTermination()
        return self.result()

    def _hold_thresholds(self) -> None:
        """Persist the thresholds on the first run, and raise an error if they differ on a later run."""
        configured = ",".join(
            f"{name}={Decimal(str(getattr(self, name))).normalize():f}"
            for name in self.thresholds
        )
        marker_dir = self.output / "_thresholds"
        persisted = marker_dir.names()
        if configured and not persisted:
            marker_dir.mark(configured)
        elif persisted and persisted != [configured]:
            raise ThresholdMismatchError(
                f"{self.output.path} was built with {persisted[0]}, not {configured}; use a new output"
            )

    def _store_once(self, batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        committed_version = self.table.version
        if committed_version > version:
            raise RuntimeError(
                f"{self.table.folder.path} is ahead of the checkpoint beside it"
            )
        if committed_version < version:
            self.store(batch_df, version)
        else:
            # Spark only commits a batch's state once the batch is fully consumed, so write the replay to a no-op sink.
            batch_df.write.format("noop").mode("append").save()
