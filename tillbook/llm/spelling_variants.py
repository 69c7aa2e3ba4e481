"""Group rare spelling variants under much more frequent words at edit distance 1.

Spark counts the vocabulary, partitions it into bounded candidate lists and sorts them; ``sorted_scan`` scans each list.
A list holds the words of two adjacent lengths that match outside a window of positions, and owns the pairs whose first
difference is inside that window, so every pair belongs to exactly one list. An oversized list is split by halving its
window, which prevents task skew from a common prefix, suffix or length without losing any pairs.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import to_code_points, configure_python_workers
from tillbook.llm.columns import ascii_lower, sanitize_text
from tillbook.llm.sorted_scan import PADDING, find_one_edit_links
from tillbook.operators.joins import skew_aware_join, get_shuffle_parallelism
from tillbook.storage.scratch import materialize

MIN_LENGTH = 7
MIN_COUNT = 2
DOMINANCE_RATIO = 10
MAX_LIST_LETTERS = 2**17

_LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"


def extract_latin_words(text: Column | str) -> Column:
    """Extract maximal runs of A-Z, a-z and U+00C0-U+00FF, lowercasing A-Z. Null text yields no words."""
    return F.regexp_extract_all(
        ascii_lower(sanitize_text(text)), F.lit(_LATIN_WORD_PATTERN), 0
    )


def count_words(
    occurrences: DataFrame, *, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return the count ``n`` of each ``word`` with at least ``min_length`` code points and ``min_count`` rows."""
    filtered = occurrences.filter(F.length("word") >= max(min_length, 1))
    return (
        filtered.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )


def _with_list_key(entries: DataFrame) -> DataFrame:
    """Add the ``list`` key (window bounds plus surrounding text), the substring ``inside`` it and its ``width``."""
    end = F.col("high") + F.length("word") - F.col("length")
    affixes = F.left("word", "low"), F.substr("word", end + 1)
    window_text = F.substr("word", F.col("low") + 1, end - F.col("low"))
    return entries.withColumns(
        {
            "list": F.concat_ws(":", "length", "low", "high", *affixes),
            "inside": window_text,
            "width": F.col("high") - F.col("low"),
        }
    )


def build_candidate_lists(
    vocabulary: DataFrame, list_letters: int = MAX_LIST_LETTERS
) -> DataFrame:
    """Assign each word to candidate lists: as the shorter word at its own ``length``, and the longer at one less.

    A list has at most ``list_letters`` letters inside its window, unless the window has width 1 or there is one word.
    """
    lengths = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("length")
    pending = vocabulary.select("word", "n", lengths).filter(F.col("length") > 0)
    pending = pending.withColumns({"low": F.lit(0), "high": F.col("length")})
    completed = []
    while True:
        entries = _with_list_key(pending)
        is_oversized = (F.col("count") * F.col("width") > list_letters) & (
            F.least("count", "width") > 1
        )
        oversized = materialize(
            entries.groupBy("list", "width").count().filter(is_oversized).select("list")
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, completed, entries)
        completed.append(
            skew_aware_join(entries, oversized, "list", "left_anti", spread_by="word")
        )
        midpoint = F.shiftright(F.col("low") + F.col("high"), 1)
        halves = F.array(
            F.struct("low", midpoint.alias("high")),
            F.struct(midpoint.alias("low"), "high"),
        )
        to_split = skew_aware_join(
            entries, oversized, "list", "left_semi", spread_by="word"
        )
        pending = materialize(to_split.select("word", "n", "length", F.inline(halves)))


def _rebatch_by_list(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no candidate list spans two batches."""
    carryover = []
    for batch in batches:
        entries = pa.concat_batches([*carryover, batch])
        last_list_start = pc.index(entries["list"], entries["list"][-1]).as_py()
        yield entries.slice(0, last_list_start)
        carryover = [entries.slice(last_list_start)]
    yield from carryover


def _summarize_neighbours(entries: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return the neighbour count and most frequent neighbour for each entry that has neighbours in its list."""
    code_points, offsets = to_code_points(entries["inside"])
    letters = np.full((len(entries), width + 1), PADDING, np.int32)
    letters[np.arange(width + 1) < np.diff(offsets)[:, None]] = code_points
    is_list_start = (
        np.diff(entries["list"].dictionary_encode().indices, prepend=-1) != 0
    )
    short_idx, other_idx, _ = find_one_edit_links(letters, is_list_start)
    # An insertion immediately after the window belongs to the next window, if there is one.
    is_owned = (letters[short_idx, :width] != letters[other_idx, :width]).any(
        axis=1
    ) | np.array(entries["is_last"])[short_idx]
    short_idx = short_idx[is_owned]
    other_idx = other_idx[is_owned]
    is_longer = letters[other_idx, width] != PADDING
    word_idx = np.append(short_idx, other_idx[is_longer])
    neighbour_idx = np.append(other_idx, short_idx[is_longer])

    frequency_order = pc.sort_indices(
        entries, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    best_rank = np.full(len(entries), len(entries))
    np.minimum.at(best_rank, word_idx, np.argsort(frequency_order)[neighbour_idx])
    matched_idx, counts = np.unique(word_idx, return_counts=True)
    top_neighbours = entries.take(frequency_order[best_rank[matched_idx]])
    columns = [
        entries["word"].take(matched_idx),
        counts,
        top_neighbours["word"],
        top_neighbours["n"],
    ]
    return pa.record_batch(columns, names=["word", "n_near", "near", "near_n"])


def _scan_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for entries in _rebatch_by_list(batches):
        for width in entries["width"].unique().to_pylist():
            yield _summarize_neighbours(
                entries.filter(pc.equal(entries["width"], width)), width
            )


def find_nearest_words(
    vocabulary: DataFrame, list_letters: int = MAX_LIST_LETTERS
) -> DataFrame:
    """Return each distinct ``word`` with its count ``n``, neighbour count ``n_near`` and most frequent neighbour.

    That neighbour is ``near`` and its count is ``near_n``. Neighbours differ by one inserted, deleted or substituted
    code point. Pairs are aggregated in the task that finds them and are never shuffled.
    """
    is_last = (F.col("high") == F.col("length")).alias("is_last")
    entries = build_candidate_lists(vocabulary, list_letters).select(
        "width", "list", "inside", "word", "n", is_last
    )
    partitioned = entries.repartition(
        get_shuffle_parallelism(vocabulary.sparkSession), "list"
    )
    configure_python_workers()
    neighbours = partitioned.sortWithinPartitions("width", "list", "inside").mapInArrow(
        _scan_lists, "word string, n_near long, near string, near_n long"
    )
    sort_key = F.when(F.col("near").isNotNull(), F.struct(-F.col("near_n"), "near"))
    return (
        vocabulary.unionByName(neighbours, allowMissingColumns=True)
        .groupBy("word")
        .agg(
            F.max("n").alias("n"),
            F.coalesce(F.sum("n_near"), F.lit(0)).alias("n_near"),
            F.min_by("near", sort_key).alias("near"),
            F.max("near_n").alias("near_n"),
        )
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Follow each ``word``'s chain of forms to its ``root`` by pointer jumping, doubling the distance each pass."""
    roots = forms.filter(F.col("form").isNotNull()).select(
        "word", F.col("form").alias("root")
    )
    while True:
        next_hops = roots.select(
            F.col("word").alias("root"), F.col("root").alias("further")
        )
        joined = materialize(
            skew_aware_join(roots, next_hops, "root", "left", spread_by="word")
        )
        if joined.filter(F.col("further").isNotNull()).isEmpty():
            return roots
        roots = joined.select("word", F.coalesce("further", "root").alias("root"))


def group_variants(
    occurrences: DataFrame,
    *,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    dominance: float = DOMINANCE_RATIO,
    list_letters: int = MAX_LIST_LETTERS,
) -> DataFrame:
    """Return ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each word from ``count_words``.

    A word's ``form`` is its most frequent neighbour if that is at least ``dominance`` times as frequent, else null.
    Ties are broken by code-point order. The ``root`` is the end of the chain of forms, or the word itself if it has no
    form. Null and empty words are dropped, and there is no maximum word length. Duplicate rows count as occurrences,
    empty input gives empty output, and other columns are ignored.

    :param occurrences: one row per occurrence of a ``word``, such as the exploded output of ``extract_latin_words``.
    :param list_letters: the size above which a candidate list is split. Does not affect the result.
    """
    if dominance <= 1:
        raise ValueError(
            "a form must be commoner than its variants, or two words could be each other's"
        )
    vocabulary = materialize(
        count_words(occurrences, min_length=min_length, min_count=min_count)
    )
    is_dominant = F.col("near_n") >= dominance * F.col("n")
    form_columns = {
        "form": F.when(is_dominant, F.col("near")),
        "form_n": F.when(is_dominant, F.col("near_n")),
    }
    forms = materialize(
        find_nearest_words(vocabulary, list_letters)
        .withColumns(form_columns)
        .drop("near", "near_n")
    )
    with_roots = forms.join(_resolve_roots(forms), "word", "left")
    return with_roots.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )
