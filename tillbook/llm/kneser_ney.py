"""Two class-conditional, character-level Kneser-Ney models, counted, estimated and stored in Spark.

Each model predicts a character from all preceding characters of the word, so it learns both whole words and stems.
Counts use absolute discounting and are never pruned. The discounted mass goes to lower-order models shared by both
classes: the continuation counts of character trigrams, bigrams and unigrams. Rare words are therefore smoothed towards
the shared distribution, and even a single occurrence affects their score.

Once a word extends past the prefixes seen in either class, its remaining characters are out of vocabulary and are not
scored: the minority class always backs off more, which would bias every unseen word towards it.
A word's log-ratio is therefore the sum of one stored weight per known prefix. The most frequent prefixes are broadcast
to the executors. The rest are stored as trie branches, and a word that extends past the frequent prefixes is joined
once, to its matching branch. The frequency cutoff affects performance but not the scores.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.batches import (
    SubstringHashes,
    TokenizedWords,
    to_list_array,
    lengths_to_offsets,
    to_code_points,
    map_texts,
    configure_python_workers,
    iter_slices,
)
from tillbook.llm.documents import get_side_table_bytes
from tillbook.operators.joins import skew_aware_join
from tillbook.storage.scratch import materialize

DISCOUNT = 0.95
BROADCAST_ENTRIES = 1_000_000
# Broadcast up to this many rare words to avoid shuffling the branch table.
MOST_BROADCAST_WORDS = 200_000
CLASSES = ("ordinary", "toxic")
SHARED_ORDERS = 3
ALPHABET = sys.maxunicode + 1
# Longer runs of letters, marks and digits are split into multiple words.
LONGEST_WORD = 32
# Added to the word count in length normalization, so that one unusual word cannot dominate a very short text.
EXTRA_WORDS = 20

# Boundary marker added before and after every word.
_EDGE = " "
_BANDS_PER_DOUBLING = 8
_PARTIAL_SUMS = "struct<n_words: long, sums: array<double>, deferred: array<struct<spelling: string, known: int>>>"


def _words(texts: pa.Array) -> tuple[TokenizedWords, pa.Array]:
    """Tokenize the texts and return the words with their distinct spellings, padded with boundary markers."""
    words = TokenizedWords(texts, "LMN", LONGEST_WORD)
    return words, pc.binary_join_element_wise(_EDGE, words.spellings(), _EDGE, "")


def _count_spellings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in (0, 1):
            for texts in iter_slices(
                batch["text"].filter(batch["toxic"].to_numpy() == label)
            ):
                words, spellings = _words(texts)
                counts = np.bincount(
                    words.spellings_by_text()[1], minlength=len(spellings)
                )
                yield pa.record_batch(
                    [spellings, counts * (1 - label), counts * label],
                    names=["spelling", *CLASSES],
                )


def count_prefixes(labelled_df: DataFrame) -> DataFrame:
    """Count the words starting with each prefix ``gram``, per class, over all rows of ``text`` and ``toxic``.

    Words are deduplicated within each text, so repetition cannot make a word look typical of the text's class.
    """
    configure_python_workers()
    class_sums = [F.sum(name).alias(name) for name in CLASSES]
    slice_counts = labelled_df.mapInArrow(
        _count_spellings, "spelling string, ordinary long, toxic long"
    )
    vocabulary = slice_counts.groupBy("spelling").agg(*class_sums)
    prefixes = vocabulary.withColumn(
        "end", F.explode(F.sequence(F.lit(len(_EDGE) + 1), F.length("spelling")))
    )
    return prefixes.groupBy(F.left("spelling", "end").alias("gram")).agg(*class_sums)


def _with_history_totals(grams: DataFrame, count_cols: Sequence[str]) -> DataFrame:
    """Add each count column's sum (``total_``) and distinct next characters (``kinds_``) per history, and materialize.

    A history has at most one n-gram per character of the alphabet, so window partitions stay small.
    """
    history = F.left("gram", F.length("gram") - 1).alias("history")
    last_char = F.right("gram", F.lit(1)).alias("last")
    history_window = Window.partitionBy("history")
    totals = [
        F.sum(name).over(history_window).alias(f"total_{name}") for name in count_cols
    ]
    distinct_counts = [
        F.count_if(F.col(name) > 0).over(history_window).alias(f"kinds_{name}")
        for name in count_cols
    ]
    totals_df = grams.select(history, last_char, *count_cols).select(
        "*", *totals, *distinct_counts
    )
    return materialize(
        totals_df.withColumn("gram", F.concat("history", "last")).drop(
            "history", "last"
        )
    )


def _interpolated_probability(count_col: str, discount: float) -> Column:
    """Return P(last character | history), with the discounted mass distributed according to ``lower``."""
    smoothed = F.greatest(F.col(count_col) - discount, F.lit(0)) + discount * F.col(
        f"kinds_{count_col}"
    ) * F.col("lower")
    return F.coalesce(F.try_divide(smoothed, f"total_{count_col}"), "lower")


def _with_shared_probability(
    grams: DataFrame, order: int, discount: float
) -> DataFrame:
    """Add ``lower`` to distinct n-grams: the probability of the last character under the shared model of ``order``."""
    if not order:
        return grams.withColumn("lower", F.lit(1 / ALPHABET))
    suffix = F.right("gram", F.lit(order))
    continuations = _with_history_totals(
        grams.groupBy(suffix.alias("gram")).count(), ["count"]
    )
    smoothed = _with_shared_probability(continuations, order - 1, discount)
    lookup_df = materialize(
        smoothed.select("gram", _interpolated_probability("count", discount)).toDF(
            "ending", "lower"
        )
    )
    return skew_aware_join(
        grams.withColumn("ending", suffix),
        lookup_df,
        "ending",
        broadcast_bytes=get_side_table_bytes(grams),
    )


def compute_prefix_weights(prefix_counts: DataFrame, discount: float) -> DataFrame:
    """Return each known prefix ``gram`` with its ``frequency`` and the log-ratio of its last character as ``weight``."""
    grams = _with_shared_probability(
        _with_history_totals(prefix_counts, CLASSES), SHARED_ORDERS, discount
    )
    p_ordinary, p_toxic = (
        _interpolated_probability(name, discount) for name in CLASSES
    )
    return grams.select(
        "gram",
        F.log(p_toxic / p_ordinary).alias("weight"),
        sum(map(F.col, CLASSES)).alias("frequency"),
    )


def _hash_grams(grams: pa.Array) -> pa.Array:
    code_points, offsets = to_code_points(grams)
    return pa.array(
        SubstringHashes(code_points)(offsets[:-1], offsets[1:]).view(np.int64)
    )


def _split_at_unknown_char() -> dict[str, Column]:
    """Split ``spelling`` into ``branch`` (the ``known`` prefix plus one character) and the ``rest``."""
    return {
        "branch": F.left("spelling", F.col("known") + 1),
        "rest": F.substr("spelling", F.col("known") + 2),
    }


def _mixture_log_ratio(weight: Column, toxic_prior: float) -> Column:
    """Return the log-ratio of a word that is drawn from the toxic model with probability ``toxic_prior``."""
    log_ordinary = F.lit(math.log1p(-toxic_prior))
    log_toxic = math.log(toxic_prior) + weight
    return F.greatest(log_ordinary, log_toxic) + F.log1p(
        F.exp(-F.abs(log_toxic - log_ordinary))
    )


class _FrequentPrefixTable:
    """Lookup table sent to every executor: the weights of up to ``limit`` most frequent prefixes, keyed by 64-bit hash.

    :ivar rare_frequency: the highest frequency among the excluded prefixes, or 0 if none were excluded.
    """

    def __init__(self, weights: DataFrame, limit: int):
        # Find the cutoff from a log-frequency histogram to avoid sorting the weights.
        bins = weights.groupBy(F.floor(_BANDS_PER_DOUBLING * F.log2("frequency")))
        histogram = sorted(
            bins.agg(F.max("frequency"), F.count("*")).collect(), reverse=True
        )
        cum_counts = accumulate(size for *_, size in histogram)
        self.rare_frequency = next(
            (
                max_freq
                for (_, max_freq, _), n in zip(histogram, cum_counts)
                if n > limit
            ),
            0,
        )
        frequent_df = weights.where(F.col("frequency") > self.rare_frequency)
        keys, values = (
            frequent_df.select(map_texts("gram", _hash_grams, "long"), "weight")
            .toArrow()
            .columns
        )
        self._keys = pd.Index(keys.to_numpy())
        self._weights = np.append(values.to_numpy(), 0.0)

    def _matched(self, spellings: pa.Array) -> pa.StructArray:
        """Return the length (``known``) and cumulative weight (``base``) of each spelling's longest frequent prefix."""
        code_points, offsets = to_code_points(spellings)
        spelling_ids = np.repeat(np.arange(len(spellings)), np.diff(offsets))
        key_idx = self._keys.get_indexer(
            SubstringHashes(code_points)(
                offsets[spelling_ids], np.arange(len(code_points)) + 1
            ).view(np.int64)
        )
        prefix_lengths = len(_EDGE) + np.bincount(
            spelling_ids[key_idx >= 0], minlength=len(spellings)
        ).astype(np.int32)
        base_weights = np.bincount(spelling_ids, self._weights[key_idx]).astype(
            np.float64
        )
        return pa.StructArray.from_arrays(
            [prefix_lengths, base_weights], ["known", "base"]
        )

    def branches(self, weights: DataFrame) -> DataFrame:
        """Group the excluded prefixes into one trie branch per shortest excluded prefix.

        ``twigs`` holds the branch's nodes, and ``base`` the cumulative weight of the frequent prefix before it.
        At most ``rare_frequency`` training words pass through a branch, which bounds its size.
        """
        rare_df = weights.where(
            F.col("frequency") <= self.rare_frequency
        ).withColumnRenamed("gram", "spelling")
        matched_df = rare_df.withColumn(
            "found",
            map_texts("spelling", self._matched, "struct<known: int, base: double>"),
        )
        by_branch = (
            matched_df.select("*", "found.*")
            .withColumns(_split_at_unknown_char())
            .groupBy("branch")
        )
        return by_branch.agg(
            F.max("base").alias("base"),
            F.collect_list(F.struct("rest", "weight")).alias("twigs"),
        )

    def partial_sums(
        self, toxic_priors: Sequence[float], texts: pa.Array
    ) -> pa.StructArray:
        """Return each text's word count, frequent-prefix log-ratio sum per prior, and words deferred to the join."""
        words, spellings = _words(texts)
        prefix_lengths, base_weights = map(
            np.asarray, self._matched(spellings).flatten()
        )
        mixture_ratios = np.logaddexp(
            np.log1p(-np.array(toxic_priors)),
            np.log(toxic_priors) + base_weights[:, None],
        )
        sums = words.sum_by_text(mixture_ratios.take(words.spelling, axis=0))
        sums_by_text = to_list_array(
            np.arange(len(texts) + 1) * len(toxic_priors), pa.array(sums.ravel())
        )
        is_deferred = (
            (prefix_lengths < pc.utf8_length(spellings).to_numpy())
            & (self.rare_frequency > 0)
        )[words.spelling]
        matches = pa.StructArray.from_arrays(
            [spellings, prefix_lengths], ["spelling", "known"]
        )
        deferred = to_list_array(
            lengths_to_offsets(is_deferred)[words.bounds],
            matches.take(words.spelling[is_deferred]),
        )
        return pa.StructArray.from_arrays(
            [np.diff(words.bounds), sums_by_text, deferred],
            ["n_words", "sums", "deferred"],
        )


@dataclass(frozen=True)
class KneserNeyPair:
    """The two interpolated models, stored as the materialized output of ``compute_prefix_weights``."""

    weights: DataFrame
    _common: _FrequentPrefixTable
    _branches: DataFrame | None

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        *,
        discount: float = DISCOUNT,
        broadcast_entries: int = BROADCAST_ENTRIES,
    ) -> KneserNeyPair:
        """Fit both models on all rows, which must have a non-null ``text`` and a ``toxic`` label of 0 or 1.

        :param broadcast_entries: maximum number of weights sent to the executors. The rest are looked up with a join.
        """
        if not 0 < discount < 1:
            raise ValueError("the discount must lie between 0 and 1")
        weights = materialize(
            compute_prefix_weights(count_prefixes(labelled_df), discount)
        )
        prefix_table = _FrequentPrefixTable(weights, broadcast_entries)
        return cls(
            weights,
            prefix_table,
            (
                materialize(prefix_table.branches(weights))
                if prefix_table.rare_frequency
                else None
            ),
        )

    def _with_deferred_words(
        self, df: DataFrame, toxic_priors: Sequence[float]
    ) -> DataFrame:
        """Correct ``sums`` with the branch weights of the ``deferred`` words, using one broadcast or salted join."""
        # Materialize the nondeterministic row IDs before use, so that a task retry cannot mismatch rows.
        indexed_df = materialize(df.withColumn("row", F.monotonically_increasing_id()))
        words_df = indexed_df.select("row", F.inline("deferred")).withColumns(
            _split_at_unknown_char()
        )
        if words_df.count() <= MOST_BROADCAST_WORDS:
            joined_df = self._branches.join(F.broadcast(words_df), "branch")
        else:
            joined_df = skew_aware_join(
                words_df, self._branches, "branch", spread_by="row"
            )
        matching_nodes = F.filter(
            "twigs", lambda node: F.startswith("rest", node["rest"])
        )
        weighted_df = joined_df.withColumn(
            "weight",
            F.aggregate(matching_nodes, "base", lambda acc, node: acc + node["weight"]),
        )
        corrections = [
            F.sum(
                _mixture_log_ratio(F.col("weight"), prior)
                - _mixture_log_ratio(F.col("base"), prior)
            )
            for prior in toxic_priors
        ]
        corrections_df = weighted_df.groupBy("row").agg(
            F.array(*corrections).alias("rest")
        )
        sums = F.coalesce(
            F.zip_with(
                "sums", "rest", lambda partial_sum, correction: partial_sum + correction
            ),
            "sums",
        )
        return indexed_df.join(corrections_df, "row", "left").withColumn("sums", sums)

    def log_ratios(
        self, docs: DataFrame, toxic_priors: Sequence[float], keep_cols: Sequence[str]
    ) -> DataFrame:
        """Score each row's ``text`` and return ``keep_cols``, ``n_words`` and ``ratios``, with one ratio per prior.

        A ratio is the toxic minus the ordinary log-likelihood, normalized by length. It is zero for a text with no words.

        :param toxic_priors: mixture weights between 0 and 1, each the fraction of a toxic text's words drawn from the
            toxic model. The rest come from the ordinary model, since most words in a toxic text are ordinary.
        """
        partial_sums = map_texts(
            "text", partial(self._common.partial_sums, toxic_priors), _PARTIAL_SUMS
        )
        scored_df = docs.select(
            F.struct(*keep_cols).alias("record"), partial_sums.alias("found")
        ).select("record", "found.*")
        if self._branches is not None:
            scored_df = self._with_deferred_words(scored_df, toxic_priors)
        ratios = F.transform(
            "sums", lambda total: total / (F.col("n_words") + EXTRA_WORDS)
        )
        return scored_df.select("record.*", "n_words", ratios.alias("ratios"))
