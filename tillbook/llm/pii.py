"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Regex rules detect the standard formats. A character-level BiLSTM-CRF also scans the full text to catch what they miss,
such as ``name at host dot org`` or a phone number without a country code. Inference requires no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import to_code_points, map_texts
from tillbook.llm.char_tagger import CharTagger
from tillbook.llm.documents import SAMPLE_BYTES, draw_balanced_sample
from tillbook.llm.pii_examples import OUTSIDE_TAG, NUM_TAGS, ExampleGenerator
from tillbook.llm.pii_rules import (
    PII_KINDS,
    Span,
    is_plausible,
    reading_order,
    find_rule_spans,
)

SAMPLE_DOCUMENTS = 1000
TRAINING_STEPS = 1500
MIN_CONFIDENCE = 0.5

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, by_rule: boolean>>"
_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "by_rule": pa.bool_()}
)


def tags_to_spans(tags: np.ndarray) -> list[Span]:
    """Decode one text's BIO tags into spans."""
    kind_ids = (tags + 1) // 2
    starts = np.flatnonzero(
        (tags % 2 == 1) | (np.diff(kind_ids, prepend=OUTSIDE_TAG) != 0)
    ).tolist()
    segments = zip(starts, [*starts[1:], len(tags)])
    return [
        Span(PII_KINDS[kind_ids[start] - 1], start, end)
        for start, end in segments
        if tags[start] != OUTSIDE_TAG
    ]


def _is_same_token(left: str, right: str) -> bool:
    """Check whether two adjacent characters belong to one number, or to one word in a cased, space-delimited script."""
    return (left + right).isdecimal() or (
        left.swapcase() != left and right.swapcase() != right
    )


def _expand_to_word_boundaries(text: str, span: Span) -> Span:
    """Expand the span so that it does not split a word or number."""
    kind, start, end = span
    while start and _is_same_token(text[start - 1], text[start]):
        start -= 1
    while end < len(text) and _is_same_token(text[end - 1], text[end]):
        end += 1
    return Span(kind, start, end)


def _sample_annotated_texts(
    annotated: DataFrame, sample_size: int, seed: int, sample_bytes: int
) -> list[tuple[str, list[Span]]]:
    """Sample full texts with their valid spans of a known kind. Half of the sample has such spans, if enough texts do."""
    valid_spans = F.filter(
        "spans",
        lambda span: span["kind"].isin(*PII_KINDS) & (span["start"] < span["end"]),
    )
    spans = F.coalesce(valid_spans, F.array())
    labelled_df = annotated.select(
        (F.size(spans) > 0).alias("label"), "text", spans.alias("spans")
    )
    sample = draw_balanced_sample(
        labelled_df, sample_size, seed, sample_bytes
    ).to_pylist()
    return [
        (
            row["text"],
            [Span(span["kind"], span["start"], span["end"]) for span in row["spans"]],
        )
        for row in sample
    ]


@dataclass(frozen=True)
class PiiModel:
    """A PII detector that combines regex rules with a trained tagger.

    :ivar min_confidence: the minimum tagger confidence in a span, relative to predicting no span at that position.
    """

    tagger: CharTagger
    min_confidence: float = MIN_CONFIDENCE

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        annotated: DataFrame | None = None,
        *,
        sample_documents: int = SAMPLE_DOCUMENTS,
        sample_bytes: int = SAMPLE_BYTES,
        steps: int = TRAINING_STEPS,
        seed: int = 0,
    ) -> PiiModel:
        """Train on full texts from the ``text`` column, labelled by the rules and augmented with synthetic spans.

        Null texts are skipped. Empty input still produces a model, trained on synthetic spans only.

        :param annotated: additional training data, with ``text`` and ``spans`` of ``kind``, ``start`` and ``end``.
        :param sample_documents: the maximum number of texts sampled from each of the two DataFrames.
        :param sample_bytes: the maximum total size of the sample from each DataFrame.
        """
        # Stratify so that half of the sample contains "@". It is cheap to check and tends to co-occur with other PII.
        labelled_df = docs.select(F.col("text").contains("@").alias("label"), "text")
        sample = draw_balanced_sample(labelled_df, sample_documents, seed, sample_bytes)
        labelled_texts = [
            (text, find_rule_spans(text)) for text in sample["text"].to_pylist()
        ]
        if annotated is not None:
            labelled_texts += _sample_annotated_texts(
                annotated, sample_documents, seed, sample_bytes
            )
        tagger = CharTagger(NUM_TAGS, seed)
        tagger.train(ExampleGenerator(labelled_texts, seed).window, steps)
        return cls(tagger)

    def find(self, text: Column | str) -> Column:
        """Return each text's PII spans (``kind``, ``start``, ``end``, ``by_rule``), sorted by start and then kind.

        Offsets are in code points and ``end`` is exclusive. All rule-based spans are kept, even where two kinds
        overlap. Tagger spans in any format are added if they pass validation for their kind, such as a card's Luhn
        check, and extend beyond the rule-based spans. Null and empty texts have no spans, identical texts get identical
        spans, and empty input produces no rows. Texts may be of any length and use about 30 bytes of memory per character.
        """
        return map_texts(text, self._find_batch, _SPANS_SCHEMA)

    def redact(self, text: Column | str) -> Column:
        """Replace each PII span with a placeholder for its kind, such as ``<EMAIL>``. Null becomes an empty string."""
        return map_texts(text, self._redact_batch, "string")

    def spans(self, texts: pa.Array) -> list[dict[Span, bool]]:
        """Return each text's sorted spans, mapped to whether a rule detected them. Runs in the current process."""
        code_points, offsets = to_code_points(texts)
        all_tags = self.tagger.tag(
            code_points,
            offsets,
            math.log(self.min_confidence / (1 - self.min_confidence)),
        )
        results = []
        for text, tags in zip(texts.to_pylist(), np.split(all_tags, offsets[1:-1])):
            by_rule, rule_mask, last_end = (
                dict.fromkeys(find_rule_spans(text), True),
                np.zeros(len(text), bool),
                0,
            )
            for span in by_rule:
                rule_mask[span.start : span.end] = True
            for predicted_span in tags_to_spans(tags) if tags.any() else []:
                if predicted_span.start >= last_end:
                    kind, start, last_end = span = _expand_to_word_boundaries(
                        text, predicted_span
                    )
                    uncovered_chars = compress(
                        text[start:last_end], ~rule_mask[start:last_end]
                    )
                    if any(map(str.isalnum, uncovered_chars)) and is_plausible(
                        kind, text[start:last_end]
                    ):
                        by_rule[span] = False
            results.append(
                {span: by_rule[span] for span in sorted(by_rule, key=reading_order)}
            )
        return results

    def _find_batch(self, texts: pa.Array) -> pa.Array:
        rows = [
            [(*span, by_rule) for span, by_rule in spans.items()]
            for spans in self.spans(texts)
        ]
        return pa.array(rows, pa.list_(_SPAN_ARROW_TYPE))

    def _redact_batch(self, texts: pa.Array) -> pa.Array:
        redacted = []
        for text, spans in zip(texts.to_pylist(), self.spans(texts)):
            parts, cursor = [], 0
            for kind, start, end in spans:
                parts += (
                    [text[cursor:start], f"<{kind.upper()}>"] if start >= cursor else []
                )
                cursor = max(cursor, end)
            redacted.append("".join(parts) + text[cursor:])
        return pa.array(redacted, pa.string())
