"""Versioned Parquet tables that are updated incrementally and stay readable if a job fails mid-write.

Each batch is committed as one immutable subfolder, named after the version range it covers. Write cost depends
on the batch size rather than the table size, and earlier versions stay readable.
"""

import re
from collections import Counter
from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from tillbook.operators.joins import semi_join_null_safe, without_keys
from tillbook.storage.clustering import (
    BUCKET_COLUMN,
    build_bucket_filter,
    write_clustered,
)
from tillbook.storage.folders import Folder


class _BatchRange(NamedTuple):
    first: int
    last: int

    @property
    def size(self) -> int:
        return self.last - self.first + 1

    @property
    def name(self) -> str:
        return f"v{self.first:08d}-{self.last:08d}"


class _VersionedTable:
    def __init__(self, folder: Folder, schema: StructType | str):
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if nothing has been committed yet."""
        batches = self._batches()
        return batches[-1].last if batches else -1

    def exists(self) -> bool:
        return self.version >= 0

    def _listed(self) -> list[_BatchRange]:
        matches = (re.fullmatch(r"v(\d+)-(\d+)", name) for name in self.folder.names())
        return [_BatchRange(int(match[1]), int(match[2])) for match in matches if match]

    def _batches(self, version: int | None = None) -> list[_BatchRange]:
        """Return the minimal list of committed batches that make up ``version``, oldest first."""
        candidates, selected = self._listed(), []
        end_version_counts = Counter(batch.last for batch in candidates)
        for batch in sorted(candidates, key=lambda b: (-b.last, b.first)):
            if version is not None and batch.last > version:
                continue
            # The only possible predecessor of a committed batch must itself be committed, so skip the check.
            if (selected and end_version_counts[batch.last] == 1) or (
                self.folder / batch.name
            ).is_published():
                selected.append(batch)
                version = batch.first - 1
        if selected and sum(batch.size for batch in selected) != selected[0].last + 1:
            raise FileNotFoundError(
                f"{self.folder.path} lacks a folder that version {selected[0].last} needs"
            )
        return selected[::-1]

    def _next_batch(self, version: int | None) -> _BatchRange:
        next_version = self.version + 1
        if version is not None and version < next_version:
            raise ValueError(f"{self.folder.path} already holds version {version}")
        return _BatchRange(next_version, next_version if version is None else version)

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(
            *[F.col(field.name).cast(field.dataType) for field in self.schema]
        )

    def _scan(self, batches: Sequence[_BatchRange], schema: StructType) -> DataFrame:
        if not batches:
            return self.folder.spark.createDataFrame([], schema).limit(0)
        return self.folder.spark.read.schema(schema).parquet(
            *[f"{self.folder.path}/{b.name}" for b in batches]
        )

    def _publish(self, df: DataFrame, batch: _BatchRange) -> None:
        (self.folder / batch.name).publish(df.write.parquet)


class AppendOnlyTable(_VersionedTable):
    """An append-only table. External tools can read it with the glob ``<folder>/v*``."""

    def append(self, df: DataFrame, version: int | None = None) -> None:
        self._publish(self._conform(df), self._next_batch(version))

    def read(self, version: int | None = None) -> DataFrame:
        """Return all rows as of ``version``, which defaults to the latest."""
        return self._scan(self._batches(version), self.schema)


class KeyedTable(_VersionedTable):
    """A merge-on-read table in which a batch replaces all rows for the keys it contains. Keys may be null.

    A key may have multiple rows, such as one month of a report, but the number of rows per key must be bounded.
    """

    BATCHES_PER_MERGE = 8

    def __init__(self, folder: Folder, schema: StructType | str, key: Sequence[str]):
        super().__init__(folder, schema)
        self.key = list(key)
        self._stored_schema = StructType(
            [*self.schema, StructField("_removed", BooleanType())]
        )

    def read(
        self, version: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows as of ``version``, which defaults to the latest.

        :param keys: if given, read only the rows matching these keys. Only the first key column is required.
        """
        return (
            self._resolve(self._batches(version), keys)
            .filter(F.col("_removed").isNull())
            .drop("_removed")
        )

    def written_in(self, version: int) -> DataFrame:
        """Return the rows written by the commit for ``version``, excluding tombstones."""
        version_batch = max(batch for batch in self._listed() if batch.last == version)
        return (
            self._scan([version_batch], self._stored_schema)
            .filter(F.col("_removed").isNull())
            .drop("_removed")
        )

    def overwrite(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents with ``df``."""
        self._publish(self._conform(df), _BatchRange(0, self._next_batch(version).last))

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        replacing: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` by key. Keys in ``replacing`` that have no rows in ``df`` are deleted."""
        batch = self._next_batch(version)
        df = self._conform(df)
        if replacing is not None and batch.first > 0:
            tombstones = replacing.select(*self.key, F.lit(True).alias("_removed"))
            df = df.unionByName(tombstones, allowMissingColumns=True)
        self._publish(df, batch)
        self._merge_newest()

    def compact(self) -> None:
        """Compact the table into a single folder so that reads do not need a join."""
        if len(self._batches()) > 1:
            self._publish(self.read(), _BatchRange(0, self.version))

    def obsolete_paths(self) -> list[str]:
        """Return the folders that a retention job can safely delete. The table never deletes them itself.

        The latest two versions are retained because a stream needs them to replay its last batch.
        """
        latest_version = self.version
        retained = {*self._batches(latest_version), *self._batches(latest_version - 1)}
        return [
            f"{self.folder.path}/{b.name}"
            for b in self._listed()
            if b not in retained and b.last < latest_version
        ]

    def _merge_newest(self) -> None:
        """Run size-tiered compaction on the newest batches, keeping read and write amplification logarithmic."""
        recent_batches = self._batches()[1:][-self.BATCHES_PER_MERGE :]
        if (
            len(recent_batches) == self.BATCHES_PER_MERGE
            and recent_batches[0].size <= recent_batches[-1].size
        ):
            self._publish(
                self._resolve(recent_batches),
                _BatchRange(recent_batches[0].first, recent_batches[-1].last),
            )
            self._merge_newest()

    def _scanner(
        self, keys: DataFrame | None
    ) -> Callable[[Sequence[_BatchRange]], DataFrame]:
        """Return a function that scans the given batches for a superset of the rows matching ``keys``."""
        return lambda batches: self._scan(batches, self._stored_schema)

    def _resolve(
        self, batches: Sequence[_BatchRange], keys: DataFrame | None = None
    ) -> DataFrame:
        """Return each key's rows and tombstones from the latest batch that contains the key."""

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return (
                df
                if keys is None
                else semi_join_null_safe(
                    df, keys, [name for name in self.key if name in keys.columns]
                )
            )

        scan = self._scanner(keys if batches else None)
        base_df = filter_by_keys(scan(batches[:1]))
        if len(batches) <= 1:
            return base_df
        versioned_dfs = [
            scan([batch]).withColumn("_version", F.lit(batch.last))
            for batch in batches[1:]
        ]
        updates_df = latest_df = filter_by_keys(
            reduce(DataFrame.unionByName, versioned_dfs)
        )
        if len(versioned_dfs) > 1:
            is_newest = F.col("_version") == F.max("_version").over(
                Window.partitionBy(*self.key)
            )
            latest_df = updates_df.withColumn("_is_newest", is_newest).filter(
                "_is_newest"
            )
        return without_keys(base_df, updates_df, self.key).unionByName(
            latest_df.select(*base_df.columns)
        )


class ClusteredTable(KeyedTable):
    """A keyed table clustered by its first key column, so that selective ``keys`` lookups skip most of the data."""

    def read_buckets(self, keys: DataFrame) -> DataFrame:
        """Return all rows in the buckets that may contain ``keys``, for callers that reduce rows before filtering."""
        return _BucketFilter(self, keys).read()

    def _publish(self, df: DataFrame, batch: _BatchRange) -> None:
        (self.folder / batch.name).publish(partial(write_clustered, df, self.key[0]))

    def _scanner(
        self, keys: DataFrame | None
    ) -> Callable[[Sequence[_BatchRange]], DataFrame]:
        if keys is None:
            return super()._scanner(keys)
        key_col = self.key[0]
        schema = StructType(
            [*self._stored_schema, StructField(BUCKET_COLUMN, IntegerType())]
        )
        bucket_filter = build_bucket_filter(
            keys.select(F.col(key_col).cast(self.schema[key_col].dataType)), key_col
        )
        return (
            lambda batches: self._scan(batches, schema)
            .filter(bucket_filter)
            .drop(BUCKET_COLUMN)
        )


class _BucketFilter(KeyedTable):
    """A clustered table pruned to the buckets that may contain ``keys``. All versions of a key share a bucket."""

    def __init__(self, table: ClusteredTable, keys: DataFrame):
        super().__init__(table.folder, table.schema, table.key)
        self._scan_buckets = table._scanner(keys)

    def _scanner(
        self, keys: DataFrame | None
    ) -> Callable[[Sequence[_BatchRange]], DataFrame]:
        return self._scan_buckets
