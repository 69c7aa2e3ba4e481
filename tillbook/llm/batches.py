"""Helpers for running NumPy kernels over a column in Arrow slices of bounded size."""

import os
import sys
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.columns import sanitize_text

SLICE_SIZE = 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_python_workers() -> None:
    """Configure the active session for this package's Python UDFs.

    Cap Arrow batches at ``SLICE_SIZE`` unless the session already sets a limit, because the JVM keeps several off-heap
    copies of each batch. Add the package to the workers' ``PYTHONPATH`` for sessions run from a source checkout.
    """
    spark = SparkSession.active()
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_SIZE)
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_ranges(
    starts: np.ndarray, ends: np.ndarray, max_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split ranges into chunks of at most ``max_size``; return each chunk's range index and start. Skip empty ranges."""
    counts = -((starts - ends) // max_size)
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        range_ids,
        starts[range_ids]
        + (np.arange(len(range_ids)) - lengths_to_offsets(counts)[range_ids])
        * max_size,
    )


def to_list_array(offsets: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_slices(values: pa.Array, slice_size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Yield slices of non-null strings or lists, each with at most ``slice_size`` bytes or elements plus one row.

    Kernels use many times the memory of their input, so this limit applies regardless of the session's batch size.
    """
    row_sizes = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    slice_ids = lengths_to_offsets(row_sizes.to_numpy())[:-1] // slice_size
    _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
    for start, length in zip(starts, lengths):
        yield values.slice(start, length)


def map_slices(
    column: Column, kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``kernel`` to slices of a non-null column (see ``iter_slices``). It must return one value per row."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(kernel, iter_slices(batch))
        # Python workers are reused, so release the memory rather than hold it through stages that do not need it.
        pa.default_memory_pool().release_unused()

    configure_python_workers()
    return F.arrow_udf(apply, return_type)(column)


def map_texts(
    text: Column | str, kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``map_slices`` to whole texts, passing nulls to the kernel as empty strings."""
    return map_slices(sanitize_text(text), kernel, return_type)


@cache
def in_categories(categories: str) -> np.ndarray:
    """Return a boolean mask of the code points in the given major Unicode categories, such as ``L`` for letters."""
    codes = range(sys.maxunicode + 1)
    return np.fromiter(
        (unicodedata.category(chr(code))[0] in categories for code in codes),
        bool,
        len(codes),
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts as one flat array, along with the text offsets."""
    strings = texts.to_pylist()
    return np.frombuffer(
        "".join(strings).encode("utf-32-le"), "<u4"
    ), lengths_to_offsets([len(text) for text in strings])


def deduplicate_segments(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode the segments of ``codes``; return their indices and the dictionary's code points and offsets."""
    buffers = [None, pa.py_buffer(offsets * codes.itemsize), pa.py_buffer(codes)]
    segments = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    distinct_offsets = lengths_to_offsets(
        pc.binary_length(segments.dictionary).to_numpy() // codes.itemsize
    )
    distinct_codes = np.frombuffer(
        segments.dictionary.buffers()[2], codes.dtype, distinct_offsets[-1]
    )
    return segments.indices.to_numpy(), distinct_codes, distinct_offsets


class TokenizedWords:
    """A batch of texts tokenized into lowercase words: maximal runs of characters in the given Unicode categories.

    Words are dictionary-encoded, so per-word work runs once for each distinct word.

    :param max_length: if set, longer runs are split into multiple words.
    :ivar bounds: offsets delimiting each text's words.
    :ivar starts: each word's start position in its text, in code points; ``ends`` is exclusive.
    :ivar spelling: each word's index in the dictionary of distinct words.
    :ivar spelling_codes: the code points of all distinct words, delimited by ``spelling_bounds``.
    """

    def __init__(self, texts: pa.Array, categories: str, max_length: int | None = None):
        codes, text_offsets = to_code_points(pc.utf8_lower(texts))
        in_word = in_categories(categories).take(codes)
        continues_word = np.zeros(len(codes) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        if max_length and (ends - starts).max(initial=0) > max_length:
            run_indices, starts = split_ranges(starts, ends, max_length)
            ends = np.minimum(starts + max_length, ends[run_indices])
        self.bounds = np.searchsorted(starts, text_offsets)
        text_starts = np.repeat(text_offsets[:-1], np.diff(self.bounds))
        self.starts = starts - text_starts
        self.ends = ends - text_starts
        deduplicated = deduplicate_segments(
            codes[in_word], lengths_to_offsets(ends - starts)
        )
        self.spelling, self.spelling_codes, self.spelling_bounds = deduplicated

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def spellings(self) -> pa.Array:
        """Return the distinct words as strings."""
        joined = self.spelling_codes.tobytes().decode("utf-32-le")
        return pa.array(
            [
                joined[start:end]
                for start, end in pairwise(self.spelling_bounds.tolist())
            ],
            pa.string(),
        )

    def spellings_by_text(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, dictionary index) pairs as two parallel arrays."""
        pairs = pa.array(
            self.text_of_word * len(self.spelling_bounds) + self.spelling
        ).unique()
        return np.divmod(pairs.to_numpy(), len(self.spelling_bounds))

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word scalars or vectors by text. Texts without words sum to zero."""
        has_words = np.diff(self.bounds) > 0
        sums = np.zeros((len(has_words), *values.shape[1:]))
        sums[has_words] = np.add.reduceat(
            values, self.bounds[:-1][has_words], dtype=np.float64
        )
        return sums


class SubstringHashes:
    """64-bit polynomial hashing of any substring of a code point array in constant time."""

    _BASE = 0x9E3779B97F4A7C15

    def __init__(self, codes: np.ndarray):
        self._powers = np.cumprod(np.full(len(codes) + 1, self._BASE, np.uint64))
        inverse_powers = np.cumprod(
            np.full(len(codes), pow(self._BASE, -1, 2**64), np.uint64)
        )
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(codes * inverse_powers)]
        )

    def __call__(
        self, starts: np.ndarray, ends: np.ndarray, num_bits: int = 64, family: int = 0
    ) -> np.ndarray:
        """Hash each substring to ``num_bits`` bits. Equal substrings have equal hashes for the same ``family`` seed."""
        raw_hashes = (self._sums[ends] - self._sums[starts]) * self._powers[
            ends
        ] + np.uint64(family)
        return ((raw_hashes ^ (raw_hashes >> 32)) * np.uint64(self._BASE)) >> (
            64 - num_bits
        )
