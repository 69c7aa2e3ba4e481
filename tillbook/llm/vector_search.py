"""Exact top-k search by inner product, with a ball tree per shard.

Vectors are hash-partitioned into shards of bounded size. Each shard's tree is built once, stored as one row, and never
shuffled: queries are broadcast in size-limited batches instead. A task carries each query's k-th best score from one
tree to the next. Trees are searched in stages of increasing size. After each stage, the k-th best scores across all
tasks are passed to the next stage as lower bounds, so its trees can prune from the root.
"""

import math
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.ball_tree import (
    NO_SCORE,
    OUT_OF_RANGE,
    BallTree,
    QueryBatch,
    downcast_vectors,
)
from tillbook.llm.batches import configure_python_workers
from tillbook.operators.joins import get_shuffle_parallelism
from tillbook.operators.sliced_windows import with_sliced_windows, rank
from tillbook.storage.scratch import materialize

SHARD_COMPONENTS = 2**19
BATCH_COMPONENTS = 2**22
QUANTIZATION_SCALE = 256

_HITS_SCHEMA = "query_id long, vec_id long, score long"
_EMPTY_HITS_SQL = (
    "SELECT 0L AS query_id, 0 AS rank, 0L AS vec_id, 0L AS score WHERE false"
)
# Cumulative fraction of shards searched by the end of each stage.
_STAGE_FRACTIONS = (1 / 64, 1 / 8, 1)
_QUERY_CHUNK_SIZE = 2048
# Serialized trees are large, so have Parquet check the row group size after every row.
_TREE_PARQUET_OPTIONS = {
    "parquet.block.size": 2**24,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


def quantize(vector: Column | str, scale: int = QUANTIZATION_SCALE) -> Column:
    """Map each component x to floor(scale * x). Results remain doubles, to allow integers of any magnitude.

    Returns null if the vector is null or has a null or non-finite component.
    """

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        clamped = F.signum(scaled) * F.least(F.abs(scaled), F.lit(sys.float_info.max))
        return F.when(F.abs(scaled) < 2.0**52, F.floor(scaled)).otherwise(clamped)

    return F.when(_is_finite(vector), F.transform(vector, quantize_component))


def _is_finite(vector: Column | str) -> Column:
    return F.forall(
        vector, lambda component: F.abs(component.cast("double")) < math.inf
    )


def _to_matrix(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    components = pc.list_flatten(vectors).to_numpy()
    if (components % 1).any():
        raise ValueError("vectors must consist of whole numbers; see quantized")
    matrix = np.zeros((len(vectors), dimensions), components.dtype)
    matrix[
        np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    ] = components
    return downcast_vectors(matrix)


def _deduplicate_valid_vectors(vectors: DataFrame, id_column: str) -> DataFrame:
    """Materialize one row per non-null id with a finite vector, keeping the greatest vector among duplicates."""
    valid = vectors.filter(F.col(id_column).isNotNull() & _is_finite("vector"))
    by_id = valid.groupBy(F.col(id_column).cast("long").alias(id_column))
    return materialize(by_id.agg(F.max("vector").alias("vector")))


def _write_trees_by_stage(
    candidates: DataFrame, num_shards: int, dimensions: int
) -> list[DataFrame]:
    """Write each shard's ``tree``, partitioned by stage (``wave``), and return one DataFrame per stage, in order."""
    stage_ends = sorted(
        {math.ceil(num_shards * fraction) for fraction in _STAGE_FRACTIONS}
    )

    def build_tree(shard: pa.Table) -> pa.Table:
        tree = BallTree.build(
            shard["vec_id"].to_numpy(), _to_matrix(shard["vector"], dimensions)
        )
        stage = sum(shard["shard"][0].as_py() >= end for end in stage_ends)
        return pa.table({"tree": [tree.to_bytes()], "wave": [stage]})

    sharded = candidates.withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), F.lit(num_shards))
    )
    by_shard = sharded.repartition(
        get_shuffle_parallelism(candidates.sparkSession), "shard"
    ).groupBy("shard")
    trees = materialize(
        by_shard.applyInArrow(build_tree, "tree binary, wave long"),
        ["wave"],
        _TREE_PARQUET_OPTIONS,
    )
    return [trees.filter(F.col("wave") == stage) for stage in range(len(stage_ends))]


def _iter_query_batches(
    queries: DataFrame, num_queries: int, batch_size: int
) -> Iterator[pa.Table]:
    """Yield query batches sorted by id. Batches are assigned by rank, so none exceeds ``batch_size`` rows."""
    if num_queries:
        ranked = with_sliced_windows(
            queries, {"rank": rank()}, order=[F.col("query_id")], row_id="query_id"
        )
        batched = materialize(
            ranked.withColumn("batch", F.expr(f"(rank - 1) div {batch_size}")),
            ["batch"],
        )
        for batch_id in range(math.ceil(num_queries / batch_size)):
            yield batched.filter(F.col("batch") == batch_id).toArrow().sort_by(
                "query_id"
            )


def _search_trees(
    asked: Broadcast, floors: np.ndarray, k: int, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    ids, vectors = asked.value
    chunks = [
        slice(start, start + _QUERY_CHUNK_SIZE)
        for start in range(0, len(ids), _QUERY_CHUNK_SIZE)
    ]
    query_batches = [
        QueryBatch(ids[chunk], vectors[chunk], floors[chunk], k) for chunk in chunks
    ]
    for serialized in (value for batch in rows for value in batch["tree"]):
        tree = BallTree.from_bytes(serialized.as_py())
        for queries in query_batches:
            tree.search(queries)
    for queries in query_batches:
        is_hit = queries.scores != NO_SCORE
        columns = [
            np.repeat(queries.ids, is_hit.sum(axis=1)),
            queries.hits[is_hit],
            queries.scores[is_hit],
        ]
        yield pa.record_batch(columns, names=["query_id", "vec_id", "score"])


def _top_k_for_batch(
    batch: pa.Table, stages: list[DataFrame], k: int, dimensions: int
) -> DataFrame:
    spark = stages[0].sparkSession
    ids = batch["query_id"].to_numpy()
    broadcast_queries = spark.sparkContext.broadcast(
        (ids, _to_matrix(batch["vector"], dimensions))
    )
    rank_col = (
        F.row_number()
        .over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        .alias("rank")
    )
    top_k = spark.sql(_EMPTY_HITS_SQL)
    for trees in stages:
        min_scores = np.full(len(ids), NO_SCORE)
        kth_hits = top_k.filter(F.col("rank") == k).toArrow()
        min_scores[np.searchsorted(ids, kth_hits["query_id"].to_numpy())] = kth_hits[
            "score"
        ].to_numpy()
        hits = trees.mapInArrow(
            partial(_search_trees, broadcast_queries, min_scores, k), _HITS_SCHEMA
        ).unionByName(top_k.drop("rank"))
        top_k = materialize(
            hits.select("query_id", rank_col, "vec_id", "score").filter(
                F.col("rank") <= k
            )
        )
    broadcast_queries.destroy()
    return top_k


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    shard_components: int = SHARD_COMPONENTS,
    batch_components: int = BATCH_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ties go to the smaller ``vec_id``. A query never matches the candidate with its own id, and gets all the others if
    there are fewer than ``k``. Rows with a null id or vector, or a null or non-finite component, are dropped. Ids are
    deduplicated, shorter or empty vectors are zero-padded, empty input on either side gives empty output, and other
    columns are ignored. Finite components may have any magnitude; only the returned scores must fit in 64 bits, or
    ``OverflowError`` is raised.

    :param queries: ``query_id`` and an integer-valued ``vector``; see ``quantize``.
    :param candidates: ``vec_id`` and an integer-valued ``vector``.
    :param shard_components: the average number of vector components per shard.
    :param batch_components: the maximum number of query components and hits per batch. Trees are read once per batch.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, candidates = _deduplicate_valid_vectors(
        queries, "query_id"
    ), _deduplicate_valid_vectors(candidates, "vec_id")
    query_stats, candidate_stats = (
        df.agg(F.count("*"), F.max(F.size("vector"))).first()
        for df in (queries, candidates)
    )
    dimensions = max(query_stats[1] or 1, candidate_stats[1] or 1)
    configure_python_workers()
    stages = _write_trees_by_stage(
        candidates,
        max(math.ceil(candidate_stats[0] * dimensions / shard_components), 1),
        dimensions,
    )
    top_k = queries.sparkSession.sql(_EMPTY_HITS_SQL)
    for batch in _iter_query_batches(
        queries, query_stats[0], max(batch_components // (dimensions + k), 1)
    ):
        top_k = top_k.unionByName(_top_k_for_batch(batch, stages, k, dimensions))
    if hit := top_k.filter(F.abs("score") == OUT_OF_RANGE).first():
        raise OverflowError(
            f"the score of query {hit.query_id} with vector {hit.vec_id} does not fit in 64 bits"
        )
    return top_k
