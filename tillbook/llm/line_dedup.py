"""Remove boilerplate lines shared by many documents, such as menus and licence notices, using an LSM-style hash index.

The index is a set of immutable runs. A run stores line hashes with their document counts, bucketed and sorted
by hash. Each batch of documents adds a run to level 0, and a full level is compacted into a single run on the
next level. All runs use the same bucketing, so merges and joins never shuffle the index.
Only built-in Spark functions are used.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.columns import ascii_lower, sanitize_text
from tillbook.llm.documents import join_to_documents
from tillbook.operators.joins import skew_aware_join, get_shuffle_parallelism
from tillbook.storage.scratch import materialize, resolve_output_folder

MIN_DOCUMENTS = 10
MIN_LENGTH = 1
RUNS_PER_LEVEL = 4

_ASCII_SPACE = " \t\n\x0b\x0c\r"
_RUN_SCHEMA = "line_hash binary, documents bigint"
_RUN_NAME_PATTERN = re.compile(r"level-(\d+)-batches-(\d+)-(\d+)-buckets-(\d+)")
_THRESHOLD_MARKER_PATTERN = re.compile(r"_COUNTED-TO-(\d+)")


def _split_lines(text_col: str) -> Column:
    return F.split(sanitize_text(text_col), "\n")


def _row_key() -> Column:
    """Return the join key between a row and its lines. It is never null and distinguishes texts with the same ID."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def hash_lines(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return each document's distinct normalized lines as ``row_key``, a 128-bit ``line_hash`` and ``line_numbers``.

    Normalization trims ASCII whitespace and lowercases A to Z. Normalized lines shorter than ``min_length``
    characters are skipped. Rows with the same ``doc_id`` and ``text`` count as one document.
    """
    keyed_df = docs.select(_row_key().alias("row_key"), "text")
    lines_df = keyed_df.select(
        "row_key", F.posexplode(_split_lines("text")).alias("line_number", "line")
    )
    trimmed_df = lines_df.withColumn(
        "line", F.btrim("line", F.lit(_ASCII_SPACE))
    ).filter(F.length("line") >= min_length)
    line_hash = F.unhex(F.md5(ascii_lower(F.col("line")))).alias("line_hash")
    hashed_df = trimmed_df.select("row_key", line_hash, "line_number")
    return hashed_df.groupBy("row_key", "line_hash").agg(
        F.collect_set("line_number").alias("line_numbers")
    )


@dataclass(frozen=True)
class IndexRun:
    """Metadata for the run that holds the counts of batches ``first`` through ``last``."""

    level: int
    first: int
    last: int
    buckets: int

    @property
    def name(self) -> str:
        return f"level-{self.level}-batches-{self.first}-{self.last}-buckets-{self.buckets}"

    def replaces(self, other: IndexRun) -> bool:
        return (
            self.level > other.level
            and self.first <= other.first
            and other.last <= self.last
        )


class LineIndex:
    """Incremental index that tracks common lines across all batches of documents added so far.

    A run becomes visible only once it is complete, and runs superseded by compaction are ignored,
    so a job can be interrupted at any point and rerun. Concurrent writers are not supported.

    :param path: where the index is persisted between sessions. Defaults to scratch space.
    :param min_documents: minimum number of documents a line must occur in to be common. Counting stops at this
        threshold, so an index rejects a value higher than the lowest one it has been written with.
    :param buckets: number of bucket files per run in a new index. Defaults to the session's shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        *,
        min_documents: int = MIN_DOCUMENTS,
        runs_per_level: int = RUNS_PER_LEVEL,
        buckets: int | None = None,
    ):
        if runs_per_level < 2:
            raise ValueError("a level must have room for at least two runs")
        self._spark = spark
        self._folder = resolve_output_folder(spark, path)
        self._min_documents = min_documents
        self._runs_per_level = runs_per_level
        self._buckets = next(
            (run.buckets for run in self.runs()),
            buckets or get_shuffle_parallelism(spark),
        )
        thresholds = [
            int(match[1])
            for match in map(_THRESHOLD_MARKER_PATTERN.fullmatch, self._folder.names())
            if match
        ]
        if min_documents > min(thresholds, default=min_documents):
            raise ValueError(
                f"{self._folder.path} has counted lines only up to {min(thresholds)} documents"
            )

    def _published(self) -> list[IndexRun]:
        all_runs = [
            IndexRun(*map(int, match.groups()))
            for match in map(_RUN_NAME_PATTERN.fullmatch, self._folder.names())
            if match
        ]
        return sorted(
            (run for run in all_runs if (self._folder / run.name).is_published()),
            key=lambda run: run.first,
        )

    def runs(self) -> list[IndexRun]:
        """Return the active runs, oldest first."""
        published = self._published()
        return [
            run
            for run in published
            if not any(other.replaces(run) for other in published)
        ]

    def obsolete_paths(self) -> list[str]:
        """Return the paths of runs superseded by compaction, for a retention job to delete."""
        active_runs = self.runs()
        return [
            (self._folder / run.name).path
            for run in self._published()
            if run not in active_runs
        ]

    def _read(self, run: IndexRun) -> DataFrame:
        # Spark reads bucketing metadata only from the catalog. The table is external, so dropping it keeps the files.
        table = f"line_run_{uuid.uuid4().hex}"
        location = (
            (self._folder / run.name).path.replace("\\", "\\\\").replace("'", "\\'")
        )
        self._spark.sql(
            f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet "
            f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {run.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            return self._spark.table(table)
        finally:
            self._spark.sql(f"DROP TABLE {table}")

    def _write(self, run: IndexRun, counts_df: DataFrame) -> None:
        table = f"line_run_{uuid.uuid4().hex}"
        writer = (
            counts_df.write.format("parquet")
            .bucketBy(run.buckets, "line_hash")
            .sortBy("line_hash")
        )

        def write(path: str) -> None:
            writer.option("path", path).saveAsTable(table)
            self._spark.sql(f"DROP TABLE {table}")

        (self._folder / run.name).publish(write)

    def _merged(self, runs: list[IndexRun]) -> DataFrame:
        if not runs:
            return self._spark.sql(
                "SELECT X'' AS line_hash, 0L AS documents WHERE false"
            )
        # Spark 4.1 unions matching buckets only in row-based execution. Without this filter it would concatenate the
        # scans' columnar batches and still skip the shuffle, leaving counts from different runs unmerged.
        run_dfs = [self._read(run).filter(F.col("documents") > 0) for run in runs]
        counts_df = reduce(lambda acc, df: acc.unionByName(df), run_dfs)
        return counts_df.groupBy("line_hash").agg(F.sum("documents").alias("documents"))

    def common_lines(self) -> DataFrame:
        """Return the ``line_hash`` of every common line."""
        return (
            self._merged(self.runs())
            .filter(F.col("documents") >= self._min_documents)
            .select("line_hash")
        )

    def add(self, lines_df: DataFrame, batch_id: int) -> None:
        """Add the counts for a batch of ``hash_lines`` output, skipping lines already known to be common.

        Batch IDs must increase. An ID at or below the latest indexed one is skipped, so replays are idempotent.
        """
        if all(run.last < batch_id for run in self.runs()):
            self._folder.mark(f"_COUNTED-TO-{self._min_documents}")
            counts_df = lines_df.groupBy("line_hash").agg(
                F.count("*").alias("documents")
            )
            bucketed_df = counts_df.repartition(self._buckets, "line_hash")
            candidates_df = bucketed_df.join(
                self.common_lines().hint("merge"), "line_hash", "left_anti"
            )
            self._write(IndexRun(0, batch_id, batch_id, self._buckets), candidates_df)
        self._compact()

    def _compact(self) -> None:
        level = 0
        while any(run.level >= level for run in self.runs()):
            level_runs = [run for run in self.runs() if run.level == level]
            if len(level_runs) >= self._runs_per_level:
                self._write(
                    IndexRun(
                        level + 1,
                        level_runs[0].first,
                        level_runs[-1].last,
                        self._buckets,
                    ),
                    self._merged(level_runs),
                )
            level += 1

    def clean(
        self, docs: DataFrame, lines_df: DataFrame, count_lines: bool = True
    ) -> DataFrame:
        """Remove the common lines from ``docs``, given their ``hash_lines`` output; see ``drop_common_lines``."""
        common_df = skew_aware_join(
            lines_df,
            materialize(self.common_lines()),
            "line_hash",
            "left_semi",
            spread_by="row_key",
        )
        line_numbers = F.sort_array(F.flatten(F.collect_list("line_numbers"))).alias(
            "numbers"
        )
        lines_to_drop_df = common_df.groupBy(F.col("row_key").alias("key")).agg(
            line_numbers
        )
        count_cols = ["n_lines", "n_dropped"] if count_lines else []
        joined_df = join_to_documents(
            docs.drop(*count_cols), lines_to_drop_df, "left", _row_key()
        ).select(
            "record",
            _split_lines("record.text").alias("lines"),
            F.coalesce("numbers", F.array()).alias("numbers"),
        )
        # Keep the slices between consecutive dropped lines.
        lower_bounds = F.array_prepend("numbers", -1)
        upper_bounds = F.array_append("numbers", F.size("lines"))
        kept_slices = F.zip_with(
            lower_bounds,
            upper_bounds,
            lambda lower, upper: F.slice("lines", lower + 2, upper - lower - 1),
        )
        cleaned_df = joined_df.select(
            F.col("record")
            .withField("text", F.array_join(F.flatten(kept_slices), "\n"))
            .alias("record"),
            F.size("lines").cast("long").alias("n_lines"),
            F.size("numbers").cast("long").alias("n_dropped"),
        )
        return cleaned_df.select("record.*", *count_cols)


def drop_common_lines(
    docs: DataFrame,
    *,
    min_documents: int = MIN_DOCUMENTS,
    min_length: int = MIN_LENGTH,
    batches: int = RUNS_PER_LEVEL,
    count_lines: bool = True,
) -> DataFrame:
    """Remove from each ``text`` all lines whose normalized form occurs in at least ``min_documents`` documents.

    All rows and columns are preserved. A null or empty text counts as one empty line and becomes an empty string, as
    does a text with all its lines removed. Duplicate rows count as one document and are cleaned identically.
    ``doc_id`` may be null, texts and lines may be of any length, and empty input produces empty output.

    :param batches: number of batches used to load the corpus into a new index. Does not affect the result.
    :param count_lines: add ``n_lines`` (before removal) and ``n_dropped``, replacing any columns with those names.
    """
    lines_df = materialize(hash_lines(docs, min_length))
    index = LineIndex(docs.sparkSession, min_documents=min_documents)
    for batch_id in range(batches):
        index.add(
            lines_df.filter(F.pmod(F.xxhash64("row_key"), F.lit(batches)) == batch_id),
            batch_id,
        )
    return index.clean(docs, lines_df, count_lines)
