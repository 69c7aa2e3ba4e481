"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within Hamming distance r exactly when their balls of half that radius intersect. Each distinct
fingerprint therefore emits all variants in its ball, the variants are shuffled, and colliding fingerprints are linked.

A ball of radius 2 has 2081 variants. They are partitioned by a linear hash that maps each ball to a small number of
cells, and all of a fingerprint's variants in one cell are packed into a single row, which is unpacked after the shuffle.
Equal variants are still co-located, using only 4% of the rows for 12-bit cells and 15% for 24-bit cells.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache, partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import lengths_to_offsets, map_texts, configure_python_workers
from tillbook.llm.documents import exclude_documents
from tillbook.operators.components import connected_components
from tillbook.operators.joins import skew_aware_join, get_shuffle_parallelism
from tillbook.storage.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_VARIANTS_PER_CELL, _LEAST_CELL_BITS = 2**19, 12
_VARIANTS_AT_ONCE = 2**18
# Matches a chunk of up to 64 KiB, extended to the end of its last word.
_PIECE = re.compile(rb"(?s).{1,65536}\S*")


def _hash_shingles(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the shingle hashes chunk by chunk to keep memory overhead low for long texts."""
    carryover: list[bytes] = []
    for chunk in _PIECE.finditer(text):
        words = carryover + chunk[0].lower().split()
        # Skip a full shingle carried over from the previous chunk, since it was already hashed.
        start = int(len(carryover) == shingle_words)
        shingles = map(
            b" ".join,
            zip(*[words[start + offset :] for offset in range(shingle_words)]),
        )
        yield np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        carryover = words[-shingle_words:]
    if 0 < len(carryover) < shingle_words:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(carryover), HASH_SEED)], "<u8")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(64, np.uint32)
    num_shingles = 0
    for hashes in _hash_shingles(text, shingle_words):
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(bit_counts > num_shingles // 2).tobytes(), "little", signed=True
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array(
        [
            _compute_fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ],
        pa.int64(),
    )


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle. A null text or one with no words hashes to zero.
    """
    return map_texts(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def _xor_fold(value: int, bits: int) -> int:
    """Map a 64-bit value to its cell by XORing its chunks of ``bits`` bits."""
    return reduce(int.__xor__, [value >> shift for shift in range(0, 64, bits)]) & (
        2**bits - 1
    )


def _xor_fold_column(value: Column, bits: int) -> Column:
    chunks = [F.shiftrightunsigned(value, shift) for shift in range(0, 64, bits)]
    return reduce(lambda a, b: a.bitwiseXOR(b), chunks).bitwiseAND(2**bits - 1)


@cache
def _build_hamming_ball(
    radius: int, cell_bits: int
) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Group the bit-flip masks within ``radius`` by cell XOR delta. Return the deltas, masks and group offsets."""
    masks_by_delta = defaultdict(list)
    for count in range(radius + 1):
        for bits in combinations(range(64), count):
            mask = sum(1 << bit for bit in bits)
            masks_by_delta[_xor_fold(mask, cell_bits)].append(mask)
    masks = np.array(
        [mask for group in masks_by_delta.values() for mask in group], np.uint64
    )
    return (
        list(masks_by_delta),
        masks,
        lengths_to_offsets([len(group) for group in masks_by_delta.values()]),
    )


def _link_matching_variants(
    sources: np.ndarray, variants: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return edges between the source fingerprints that emitted the same variant.

    A variant's fingerprints are linked only to the one nearest to it (the hub), not pairwise. A pair collides at
    several variants and is emitted at just one, its canonical midpoint. If another fingerprint is the hub there, it
    connects the two through shorter or earlier edges, so the connected components match those of an all-pairs comparison.
    """
    sorted_variants = np.sort(variants)
    is_collision = np.isin(
        variants,
        np.unique(sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]]),
    )
    sources = sources[is_collision]
    variants = variants[is_collision]
    order = np.lexsort((sources, np.bitwise_count(sources ^ variants), variants))
    sources = sources[order]
    variants = variants[order]
    _, group_starts, group_ids = np.unique(
        variants, return_index=True, return_inverse=True
    )
    hubs = sources[group_starts][group_ids]
    distance = np.bitwise_count(hubs ^ sources)
    # The canonical midpoint differs from the hub in the lower half of the differing bits.
    upper_half = hubs ^ sources
    for num_cleared in range(max_distance // 2):
        upper_half = np.where(
            num_cleared < distance // 2, upper_half & (upper_half - 1), upper_half
        )
    keep = (
        (hubs < sources)
        & (variants == sources ^ upper_half)
        & (distance <= max_distance)
    )
    return pa.record_batch(
        [hubs[keep].view(np.int64), sources[keep].view(np.int64)], names=["a", "b"]
    )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign batches sorted by cell so that no cell spans two batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        cells = rows["cell"].to_numpy()
        last_cell_start = np.searchsorted(cells, cells[-1])
        yield rows.slice(0, last_cell_start)
        pending = [rows.slice(last_cell_start)]
    yield from pending


def _find_collisions(
    batches: Iterator[pa.RecordBatch], max_distance: int, cell_bits: int
) -> Iterator[pa.RecordBatch]:
    _, masks, mask_offsets = _build_hamming_ball(math.ceil(max_distance / 2), cell_bits)
    for rows in _rebatch_by_cell(batches):
        fingerprints = rows["fingerprint"].to_numpy().view(np.uint64)
        delta_ids = rows["move"].to_numpy()
        sizes = np.diff(mask_offsets)[delta_ids]
        offsets = lengths_to_offsets(sizes)
        cell_starts = np.unique(rows["cell"].to_numpy(), return_index=True)[1]
        starts = cell_starts[
            np.unique(offsets[cell_starts] // _VARIANTS_AT_ONCE, return_index=True)[1]
        ]
        for start, end in zip(starts, [*starts[1:], len(delta_ids)]):
            chunk = slice(start, end)
            sources = np.repeat(fingerprints[chunk], sizes[chunk])
            index_shifts = np.repeat(
                mask_offsets[delta_ids[chunk]] - offsets[chunk], sizes[chunk]
            )
            variants = (
                sources ^ masks[np.arange(offsets[start], offsets[end]) + index_shifts]
            )
            yield _link_matching_variants(sources, variants, max_distance)


def find_fingerprint_links(
    fingerprints_df: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return distinct, verified edges ``a``, ``b`` connecting all ``fingerprint`` values within ``max_distance`` bits.

    The fingerprints must be distinct. The number of cells scales with their count, so that each cell fits in memory.
    """
    radius = math.ceil(max_distance / 2)
    num_variants = max(fingerprints_df.count(), 1) * sum(
        math.comb(64, count) for count in range(radius + 1)
    )
    cell_bits = max(
        _LEAST_CELL_BITS, math.ceil(math.log2(num_variants / _VARIANTS_PER_CELL))
    )
    cell_deltas = F.lit(np.array(_build_hamming_ball(radius, cell_bits)[0], np.int64))
    base_cells_df = fingerprints_df.select(
        "fingerprint", _xor_fold_column(F.col("fingerprint"), cell_bits).alias("home")
    )
    # The explode multiplies the rows, so repartition first, with an explicit count rather than one based on shuffle size.
    num_partitions = get_shuffle_parallelism(fingerprints_df.sparkSession)
    exploded_df = base_cells_df.repartition(num_partitions, "fingerprint").select(
        "*", F.posexplode(cell_deltas).alias("move", "step")
    )
    packed_df = exploded_df.select(
        F.col("home").bitwiseXOR(F.col("step")).alias("cell"), "fingerprint", "move"
    )
    configure_python_workers()
    find_edges = partial(
        _find_collisions, max_distance=max_distance, cell_bits=cell_bits
    )
    return (
        packed_df.repartition(num_partitions, "cell")
        .sortWithinPartitions("cell")
        .mapInArrow(find_edges, "a long, b long")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row of ``doc_id`` and ``text``.

    ``component_id`` is the minimum id in the row's connected component, including its own. Null and empty texts share
    the fingerprint zero. Fingerprints are deduplicated before the search, so a group may be of any size. Duplicate rows
    are preserved in the output, a null id is never chosen to label a component, and texts may be of any length. Empty
    input yields empty output, and other columns are ignored.
    """
    fingerprints_df = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("component_id")
        )
    )
    components_df = connected_components(
        find_fingerprint_links(distinct_df, max_distance)
    )
    nodes_df = distinct_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    nodes_df = materialize(
        nodes_df.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    min_ids_df = nodes_df.groupBy("component").agg(
        F.min("component_id").alias("component_id")
    )
    labeled_df = skew_aware_join(
        nodes_df.drop("component_id"), min_ids_df, "component", spread_by="fingerprint"
    ).drop("component")
    return skew_aware_join(
        fingerprints_df, labeled_df, "fingerprint", spread_by="doc_id"
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, preserving all columns.

    Filtering is by ``doc_id``: rows that share an id are kept or dropped together, and rows with a null id are kept.
    """
    groups_df = find_near_duplicate_groups(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    return exclude_documents(
        docs, groups_df.filter(F.col("doc_id") != F.col("component_id"))
    )
