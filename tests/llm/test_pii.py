"""Test rule-based and model-based PII detection. All addresses and numbers are synthetic."""

import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, read_rows, with_conflicting_columns
from tests.llm.handwritten import TEXTS_WITH_PII, TEXTS_WITHOUT_PII
from tests.support import create_df, collect_rows, get_sample_data_dir
from tillbook.llm.char_tagger import CORE
from tillbook.llm.pii import PiiModel, _sample_annotated_texts, tags_to_spans
from tillbook.llm.pii_examples import ExampleGenerator
from tillbook.llm.pii_rules import PII_KINDS, Span, find_rule_spans
from tillbook.llm.queries import personal_data

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a_@.+- (0٣é",
    "x@y.z",
    "1.2.3.",
    "255",
    "256",
    "0000",
    "4111111111111111",
    "+1 (555) 010",
]


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    spans = []
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(char) for char in reversed(match[0]) if char.isdigit()]
            luhn_sum = sum(
                int("0246813579"[digit]) if i % 2 else digit
                for i, digit in enumerate(digits)
            )
            if (
                kind == "email"
                or (
                    kind == "ip"
                    and all(int(octet) <= 255 for octet in match[0].split("."))
                )
                or (kind == "card" and 12 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark) -> PiiModel:
    return PiiModel.fit(with_conflicting_columns(documents(spark, [None, ""])))


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=3).map("".join))
def test_rules_match_reference_patterns(text):
    assert find_rule_spans(text) == reference_spans(text)


def test_rules_run_in_linear_time_on_long_character_runs():
    assert (
        find_rule_spans(
            "a" * 500_000 + " @ " + "1" * 500_000 + " " + "0" * 9000 + ".1.1.1"
        )[0].kind
        == "ip"
    )


def test_model_outperforms_rules_on_held_out_examples(model):
    generator = ExampleGenerator([], seed=99)
    texts, tag_sequences = zip(*[generator.window(2000) for _ in range(30)])
    expected = {
        (i, span)
        for i, tags in enumerate(tag_sequences)
        for span in tags_to_spans(tags)
    }
    predicted = {
        (i, span)
        for i, spans in enumerate(model.spans(pa.array(texts)))
        for span in spans
    }
    rule_spans = {
        (i, span) for i, text in enumerate(texts) for span in find_rule_spans(text)
    }
    assert rule_spans <= predicted and len(rule_spans & expected) / len(expected) < 0.5
    assert (
        len(predicted & expected) / len(expected) > 0.85
        and len(predicted & expected) / len(predicted) > 0.93
    )


def test_model_detects_handwritten_examples_missed_by_rules(model):
    annotated = [
        (kind, sentence)
        for kind, sentences in TEXTS_WITH_PII.items()
        for sentence in sentences
    ]
    expected = {
        (n, Span(kind, text.index("«"), text.index("»") - 1))
        for n, (kind, text) in enumerate(annotated)
    }
    texts = pa.array(
        [re.sub("[«»]", "", text) for _, text in annotated] + TEXTS_WITHOUT_PII
    )
    tagger_spans = {
        (n, span)
        for n, spans in enumerate(model.spans(texts))
        for span, from_rule in spans.items()
        if not from_rule
    }
    assert (
        len(tagger_spans & expected) / len(expected) >= 0.85
        and len(tagger_spans & expected) / len(tagger_spans) >= 0.9
    )


def test_detects_span_regardless_of_window_boundaries(model):
    texts = [
        ("some words " * 90)[:offset] + " (415) 555-0132 and more"
        for offset in range(0, 2 * CORE, 3)
    ]
    expected = [
        {Span("phone", text.index("("), text.index(" and")): False} for text in texts
    ]
    assert model.spans(pa.array(texts)) == expected


def test_handles_null_empty_duplicate_and_long_texts(spark, model):
    long_text = "plain é😀 words " * 30_000
    texts = [
        None,
        "",
        "ann@example.org",
        "ann@example.org",
        long_text + "415-555-0199 now",
        "1.2.3.4@example.org x",
    ]
    docs = with_conflicting_columns(documents(spark, texts)).coalesce(1)
    redacted = ["", "", "<EMAIL>", "<EMAIL>", long_text + "<PHONE> now", "<EMAIL> x"]
    assert [
        text for (text,) in collect_rows(docs.select(model.redact("text")))
    ] == redacted
    kinds = [
        doc_kinds
        for (doc_kinds,) in collect_rows(docs.select(model.find("text")["kind"]))
    ]
    assert kinds == [[], [], ["email"], ["email"], ["phone"], ["email", "ip"]]
    assert collect_rows(documents(spark, [None]).select(model.find("text"))) == [([],)]
    assert collect_rows(documents(spark, []).select(model.find("text"))) == []


def test_tags_to_spans_handles_missing_begin_tags():
    assert tags_to_spans(np.array([2, 2, 1, 0, 4, 6, 0])) == [
        ("email", 0, 2),
        ("email", 2, 3),
        ("ip", 4, 5),
        ("card", 5, 6),
    ]


def test_training_windows_include_span_at_end_of_long_text(spark):
    long_text = "word " * 100_000 + "x0199"
    spans = [
        {"kind": "phone", "start": 500_000, "end": 500_005},
        {"kind": "name", "start": 0, "end": 4},
        None,
    ]
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    sample = _sample_annotated_texts(
        create_df(spark, schema, [(long_text, spans), (None, spans), ("z", None)]),
        5,
        0,
        2**20,
    )
    assert sorted(sample) == [(long_text, [("phone", 500_000, 500_005)]), ("z", [])]
    generator = ExampleGenerator(sample, seed=0)
    windows = [generator.window(80) for _ in range(50)]
    training_entities = {
        (kind, text[start:end])
        for text, tags in windows
        for kind, start, end in tags_to_spans(tags)
    }
    assert ("phone", "x0199") in training_entities


def test_sample_report_includes_rule_spans_and_skips_clean_text(spark):
    data_dir = get_sample_data_dir("sf0.01")
    texts = {doc["doc_id"]: doc["text"] for doc in read_rows(data_dir, "documents")}
    report = collect_rows(personal_data(spark, data_dir))
    assert sorted(row[0] for row in report) == sorted(texts)
    for doc_id, *counts, digest, spans in report:
        expected = reference_spans(texts[doc_id])
        serialized = [":".join(map(str, span)) for span in expected]
        assert counts == [
            sum(span[0] == kind for span in expected) for kind in PII_KINDS
        ]
        assert digest == sha256(",".join(serialized).encode()).hexdigest() and set(
            serialized
        ) <= set(spans.split(","))
        assert not spans or re.search("[0-9@]", texts[doc_id])
