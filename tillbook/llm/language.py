"""Word-level language identification with a linear-chain conditional random field (CRF).

Emission scores come from a word's affixes, character n-grams and lexicon membership. Learned transitions link adjacent
words, and forward-backward computes the posteriors, so code-switched text is segmented into spans.
Posteriors only compare the trained languages, so a familiarity score is also reported to detect out-of-distribution
text. The model has a fixed size, and inference requires no shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import (
    SubstringHashes,
    TokenizedWords,
    to_list_array,
    lengths_to_offsets,
    split_ranges,
    map_texts,
    iter_slices,
)
from tillbook.llm.documents import SAMPLE_BYTES, draw_balanced_sample
from tillbook.llm.learning import Adam, ForwardBackward

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 4000
MIN_SCORE = 0.4
MIN_FAMILIARITY = 0.5

_RESULT_SCHEMA = """struct<lang: string, score: double, familiarity: double,
    spans: array<struct<lang: string, start: long, end: long>>>"""
_LETTER, _LETTERS_AND_MARKS = r"\p{L}", "LM"
_FEATURE_BITS = 17
_LONGEST_AFFIX, _LONGEST_GRAM = 4, 3
_LEXICON_WORDS = 200
_MEAN_STRETCH_WORDS, _SEQUENCE_WORDS = 12, 32
_BATCH_BYTES = 2**17
_LEAST_STEPS = 40
_RATE = 0.1
_DECAY = 1e-5
# An n-gram is common in a language if it occurs in at least this fraction of its sampled texts, and in at least two.
_COMMON_FRACTION = 0.01
# Long training texts are split into chunks of at most this many characters, at whitespace where possible.
_CHUNK_LENGTH = 2**14
_CHUNK_PATTERN = re.compile(
    rf".{{1,{_CHUNK_LENGTH}}}(?!\S)|.{{{_CHUNK_LENGTH}}}", re.DOTALL
)


def _split_into_chunks(texts: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Split the texts and return the chunks that contain a letter, in order, with the index of each source text."""
    chunks_by_text = pa.array(
        [_CHUNK_PATTERN.findall(text.as_py()) for text in texts], pa.list_(pa.string())
    )
    has_letter = pc.match_substring_regex(chunks_by_text.flatten(), _LETTER)
    return (
        chunks_by_text.flatten().filter(has_letter),
        pc.list_parent_indices(chunks_by_text).filter(has_letter).to_numpy(),
    )


def _batches(chunks: pa.Array, values: np.ndarray) -> list[tuple[pa.Array, np.ndarray]]:
    """Group consecutive chunks into mini-batches, each paired with its slice of ``values``."""
    batches = list(iter_slices(chunks, _BATCH_BYTES))
    return list(
        zip(
            batches,
            np.split(
                values, lengths_to_offsets([len(batch) for batch in batches])[1:-1]
            ),
        )
    )


def _hash_spellings(words: TokenizedWords) -> np.ndarray:
    return SubstringHashes(words.spelling_codes)(
        words.spelling_bounds[:-1], words.spelling_bounds[1:]
    )


def _extract_features(
    words: TokenizedWords, lexicons: Sequence[np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, for each feature type, the indices of the distinct spellings and their features' weight matrix rows."""
    hasher = SubstringHashes(words.spelling_codes)
    starts = words.spelling_bounds[:-1]
    ends = words.spelling_bounds[1:]
    for length in range(1, _LONGEST_AFFIX + 1):
        spelling_ids = np.flatnonzero(ends - starts >= length)
        yield spelling_ids, hasher(
            starts[spelling_ids], starts[spelling_ids] + length, _FEATURE_BITS, family=1
        ).view(np.int64)
        yield spelling_ids, hasher(
            ends[spelling_ids] - length, ends[spelling_ids], _FEATURE_BITS, family=2
        ).view(np.int64)
    char_to_spelling = np.repeat(np.arange(len(starts)), ends - starts)
    remaining_chars = ends[char_to_spelling] - np.arange(len(char_to_spelling))
    for length in range(1, _LONGEST_GRAM + 1):
        positions = np.flatnonzero(remaining_chars >= length)
        yield char_to_spelling[positions], hasher(
            positions, positions + length, _FEATURE_BITS, family=3
        ).view(np.int64)
    word_hashes = pa.array(hasher(starts, ends))
    for index, lexicon in enumerate(lexicons):
        spelling_ids = np.flatnonzero(pc.is_in(word_hashes, pa.array(lexicon)))
        yield spelling_ids, np.full(len(spelling_ids), 2**_FEATURE_BITS + index)


def _hash_char_ngrams(words: TokenizedWords) -> np.ndarray:
    """Hash the longest n-gram ending at each character of the distinct spellings."""
    ends = np.arange(len(words.spelling_codes)) + 1
    word_starts = words.spelling_bounds[:-1]
    starts = np.maximum(
        ends - _LONGEST_GRAM, np.repeat(word_starts, np.diff(words.spelling_bounds))
    )
    return SubstringHashes(words.spelling_codes)(starts, ends, _FEATURE_BITS).view(
        np.int64
    )


class _LanguageStats:
    """Word counts and n-gram document frequencies (see ``_hash_char_ngrams``) for one language's sampled texts.

    :param text_ids: the source text index of each chunk, ascending. A text counts once, however many chunks it has.
    """

    def __init__(self, chunks: pa.Array, text_ids: np.ndarray):
        self._words = Counter()
        self._grams = np.zeros(2**_FEATURE_BITS, np.int64)
        self._least_texts = max(2, _COMMON_FRACTION * len(np.unique(text_ids)))
        last_text_id = np.full(len(self._grams), -1)
        for batch, batch_text_ids in _batches(chunks, text_ids):
            words = TokenizedWords(batch, _LETTERS_AND_MARKS)
            self._words.update(
                dict(
                    zip(
                        _hash_spellings(words).tolist(),
                        np.bincount(words.spelling).tolist(),
                    )
                )
            )
            chunk_ids, spelling_ids = words.spellings_by_text()
            occurrence_ids, positions = split_ranges(
                words.spelling_bounds[spelling_ids],
                words.spelling_bounds[spelling_ids + 1],
                1,
            )
            pairs = pa.array(
                batch_text_ids[chunk_ids[occurrence_ids]] * len(self._grams)
                + _hash_char_ngrams(words)[positions]
            ).unique()
            pair_text_ids, ngram_ids = np.divmod(pairs.to_numpy(), len(self._grams))
            self._grams += np.bincount(
                ngram_ids[pair_text_ids > last_text_id[ngram_ids]],
                minlength=len(self._grams),
            )
            np.maximum.at(last_text_id, ngram_ids, pair_text_ids)

    def lexicon(self, extra_words: Sequence[str]) -> np.ndarray:
        top_words = np.array(
            [
                word
                for word, count in self._words.most_common(_LEXICON_WORDS)
                if count > 1
            ],
            np.uint64,
        )
        return np.union1d(
            top_words,
            _hash_spellings(
                TokenizedWords(pa.array(extra_words, pa.string()), _LETTERS_AND_MARKS)
            ),
        )

    def familiarity(self) -> np.ndarray:
        """Return a score per n-gram, scaled so that new text in the language averages about 1 and a foreign script 0.

        Expected coverage of new text is a leave-one-out estimate. With too few texts, every n-gram scores 1.
        """
        coverage = (
            self._grams[self._grams - 1 >= self._least_texts].sum() / self._grams.sum()
        )
        return (
            (self._grams >= self._least_texts) / coverage
            if coverage
            else np.ones(len(self._grams))
        )


def _scatter_add_rows(
    matrix: np.ndarray, source_rows: np.ndarray, target_rows: np.ndarray, num_rows: int
) -> np.ndarray:
    """Sum the ``source_rows`` of ``matrix`` into the ``target_rows`` of a new matrix."""
    return np.stack(
        [
            np.bincount(target_rows, column.take(source_rows), num_rows)
            for column in matrix.T
        ],
        axis=1,
        dtype=np.float32,
    )


def _sample_code_switched_order(
    words: TokenizedWords, rng: np.random.Generator
) -> np.ndarray:
    """Return a word permutation that shuffles segments of different texts, to simulate code-switching for training."""
    is_segment_start = rng.random(len(words.spelling)) < 1 / _MEAN_STRETCH_WORDS
    segment_ids = np.cumsum(is_segment_start) + words.text_of_word
    return np.argsort(rng.permutation(segment_ids[-1] + 1)[segment_ids], kind="stable")


@dataclass(frozen=True)
class LanguageModel:
    """A trained language tagger; see ``fit`` and ``identify``."""

    languages: list[str]
    lexicons: list[np.ndarray]
    familiarity: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        sample_documents: int = SAMPLE_DOCUMENTS,
        sample_bytes: int = SAMPLE_BYTES,
        word_lists: Mapping[str, Sequence[str]] | None = None,
        seed: int = 0,
    ) -> LanguageModel:
        """Train on the full ``text`` and ``lang`` label of each document. Rows where either is null are ignored.

        Long texts are split across mini-batches, so batch memory does not depend on text length. With no usable rows,
        the model has no languages and labels every text as undetermined.

        :param sample_documents: maximum number of training documents, divided equally among the languages.
        :param sample_bytes: maximum total size of the sampled documents.
        :param word_lists: extra words for each language's lexicon, added to its most frequent words in the sample.
        """
        labelled_df = docs.select(F.col("lang").cast("string").alias("label"), "text")
        sample = draw_balanced_sample(
            labelled_df.filter(F.col("text").rlike(_LETTER)),
            sample_documents,
            seed,
            sample_bytes,
        )
        (chunks, text_ids), languages = _split_into_chunks(sample["text"]), sorted(
            sample["label"].unique().to_pylist()
        )
        labels = pc.index_in(
            sample["label"], pa.array(languages, pa.string())
        ).to_numpy()[text_ids]
        num_languages = len(languages)
        lexicons = []
        familiarity = np.zeros((2**_FEATURE_BITS, num_languages), np.float16, order="F")
        for index, language in enumerate(languages):
            stats = _LanguageStats(
                chunks.filter(labels == index), text_ids[labels == index]
            )
            lexicons.append(stats.lexicon((word_lists or {}).get(language, [])))
            familiarity[:, index] = stats.familiarity()
        weights = np.zeros(
            (2**_FEATURE_BITS + num_languages, num_languages), np.float32, order="F"
        )
        model = cls(
            languages,
            lexicons,
            familiarity,
            weights,
            np.zeros((num_languages, num_languages), np.float32),
        )
        if num_languages > 1:
            model._train(chunks, labels, np.random.default_rng(seed))
        # The driver process is long-lived, so release the memory used by the training batches.
        pa.default_memory_pool().release_unused()
        return model

    def _train(
        self, chunks: pa.Array, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Maximize the conditional likelihood over mini-batches for at least one epoch, reshuffling segments each step."""
        permutation = rng.permutation(len(chunks))
        batches = _batches(chunks.take(permutation), labels[permutation])
        optimizer = Adam([self.weights, self.transitions])
        num_steps = max(len(batches), _LEAST_STEPS)
        for step, (batch, batch_labels) in zip(range(num_steps), cycle(batches)):
            words = TokenizedWords(batch, _LETTERS_AND_MARKS)
            spelling_ids, feature_ids = map(
                np.concatenate, zip(*_extract_features(words, self.lexicons))
            )
            num_spellings = len(words.spelling_bounds) - 1
            order = _sample_code_switched_order(words, rng)
            emissions = _scatter_add_rows(
                self.weights, feature_ids, spelling_ids, num_spellings
            ).take(words.spelling[order], axis=0)
            positions = np.arange(len(order))
            crf = ForwardBackward(
                emissions,
                self.transitions,
                np.append(positions[::_SEQUENCE_WORDS], len(order)),
            )
            emission_grad, transition_grad = crf.gradients(
                batch_labels[words.text_of_word[order]]
            )
            spelling_grad = _scatter_add_rows(
                emission_grad, positions, words.spelling[order], num_spellings
            )
            weight_grad = _scatter_add_rows(
                spelling_grad, spelling_ids, feature_ids, len(self.weights)
            )
            gradients = [
                weight_grad / len(order) + _DECAY * self.weights,
                transition_grad / len(order),
            ]
            optimizer.step(gradients, _RATE * min(1, 2 * (1 - step / num_steps)))

    def identify(self, text: Column | str) -> Column:
        """Return a struct column of ``lang``, ``score``, ``familiarity`` and ``spans``, computed over the full text.

        ``lang`` is the language with the largest expected fraction of the letters, and ``score`` is that fraction.
        Ties are broken by sort order. ``familiarity`` is near 1 if the text contains as many common character n-grams
        as the training texts of its languages, and near 0 for an unseen script. ``spans`` are runs of words in one
        language, as end-exclusive code point offsets. A text that is null or has no letters returns ``und``, with zero
        scores and no spans. A long text takes as much time as its chunks would, and about 40 bytes of memory
        per character. Results are deterministic, and empty input produces empty output.
        """
        return map_texts(text, self.identify_batch, _RESULT_SCHEMA)

    def _posteriors(self, words: TokenizedWords) -> np.ndarray:
        if not len(words.spelling):
            return np.zeros((0, 1))
        num_spellings = len(words.spelling_bounds) - 1
        feature_groups = _extract_features(words, self.lexicons)
        scores = sum(
            _scatter_add_rows(self.weights, feature_ids, spelling_ids, num_spellings)
            for spelling_ids, feature_ids in feature_groups
        )
        return ForwardBackward(
            scores.take(words.spelling, axis=0), self.transitions, words.bounds
        ).marginals

    def _familiar_letters(self, words: TokenizedWords, tags: np.ndarray) -> np.ndarray:
        """Sum the familiarity scores of each word's character n-grams in its predicted language."""
        if not len(tags):
            return np.zeros(0)
        lengths = np.diff(words.spelling_bounds)
        spelling_ids = np.repeat(np.arange(len(lengths)), lengths)
        return _scatter_add_rows(
            self.familiarity, _hash_char_ngrams(words), spelling_ids, len(lengths)
        )[words.spelling, tags]

    def identify_batch(self, texts: pa.Array) -> pa.StructArray:
        """Compute the ``identify`` result for an Arrow array in the current process."""
        is_identifiable = pc.and_(
            pc.match_substring_regex(texts, _LETTER), bool(self.languages)
        )
        words = TokenizedWords(
            pc.if_else(is_identifiable, texts, ""), _LETTERS_AND_MARKS
        )
        posteriors = self._posteriors(words)
        letter_counts = words.sum_by_text(
            posteriors * (words.ends - words.starts)[:, None]
        )
        totals = letter_counts.sum(axis=1)
        lang_codes = pa.array([*self.languages, UNDETERMINED])
        predictions = lang_codes.take(
            np.where(totals > 0, letter_counts.argmax(axis=1), len(self.languages))
        )
        scores = letter_counts.max(axis=1) / np.where(totals > 0, totals, 1)
        tags = posteriors.argmax(axis=1)
        familiarity = np.minimum(
            words.sum_by_text(self._familiar_letters(words, tags))
            / np.maximum(totals, 1),
            1,
        )
        first_word_idx = np.flatnonzero(
            np.diff(words.text_of_word * len(lang_codes) + tags, prepend=-1)
        )
        last_word_idx = np.append(first_word_idx, len(tags))[1:] - 1
        columns = [
            lang_codes.take(tags[first_word_idx]),
            words.starts[first_word_idx],
            words.ends[last_word_idx],
        ]
        spans = pa.StructArray.from_arrays(columns, ["lang", "start", "end"])
        spans_by_text = to_list_array(
            np.searchsorted(first_word_idx, words.bounds), spans
        )
        fields = {
            "lang": predictions,
            "score": scores,
            "familiarity": familiarity,
            "spans": spans_by_text,
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
    min_familiarity: float = MIN_FAMILIARITY,
) -> DataFrame:
    """Keep the rows whose ``text`` is in one of ``languages`` with at least ``min_score``, preserving all columns.

    By default, all of the model's languages are accepted, as are texts that mix two of them.
    Texts below ``min_familiarity``, such as unseen scripts or encoded data, are dropped.
    Texts that are null or have no letters are always dropped. If the model has no languages
    and ``languages`` is not set, there is nothing else to filter on, so all other texts are kept.
    """
    if not model.languages and languages is None:
        return docs.filter(F.col("text").rlike(_LETTER))
    prediction = model.identify("text")
    allowed_languages = [
        language
        for language in model.languages
        if languages is None or language in languages
    ]
    is_confident = (
        (prediction["score"] >= min_score)
        & (prediction["score"] > 0)
        & (prediction["familiarity"] >= min_familiarity)
    )
    return docs.filter(prediction["lang"].isin(allowed_languages) & is_confident)
