"""Tests for language identification on held-out documents and synthetic code-switched text."""

import base64
import random
import re
import tracemalloc
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import (
    get_executed_plan,
    create_df,
    collect_rows,
    get_sample_data_dir,
)
from tillbook.llm.batches import SubstringHashes
from tillbook.llm.documents import draw_balanced_sample
from tillbook.llm.language import LanguageModel, filter_by_language
from tillbook.llm.queries import document_languages, read_table

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rng = random.Random(0)
    rows = [
        (generate_text(rng, 40, language), language)
        for language in SYLLABLES
        for _ in range(30)
    ]
    edge_cases = [(None, "dd"), ("", "dd"), ("123", "dd"), ("no label", None), rows[0]]
    return LanguageModel.fit(
        with_conflicting_columns(create_df(spark, LABELLED_SCHEMA, rows + edge_cases)),
        word_lists={"bb": ["Xq"]},
    )


def identify_languages(
    spark, model: LanguageModel, texts: list[str | None]
) -> list[dict]:
    return [
        prediction
        for (prediction,) in collect_rows(
            documents(spark, texts).coalesce(1).select(model.identify("text"))
        )
    ]


def test_held_out_accuracy(spark):
    data_dir = get_sample_data_dir("sf0.01")
    labels = {doc["doc_id"]: doc["lang"] for doc in read_rows(data_dir, "documents")}
    report = document_languages(spark, data_dir)
    rows = collect_rows(report)
    correct = [
        predicted == labels[doc_id]
        for doc_id, held_out, predicted, *_ in rows
        if held_out
    ]
    assert (
        len(rows) == len(labels)
        and 150 < len(correct) < 250
        and sum(correct) / len(correct) > 0.97
    )
    assert (
        all(0 <= row[3] <= 1 for row in rows)
        and get_executed_plan(report).count("ArrowEvalPython") == 1
    )


def reference_word_scores(model: LanguageModel, word: str) -> np.ndarray:
    def hash_text(text: str, bits: int = 64, family: int = 0) -> int:
        hashes = SubstringHashes(np.array([*map(ord, text)], np.uint32))
        return hashes(np.array([0]), np.array([len(text)]), bits, family)[0]

    lengths = range(1, len(word) + 1)
    features = [(word[:n], 1) for n in lengths[:4]] + [
        (word[-n:], 2) for n in lengths[:4]
    ]
    features += [
        (word[start : start + n], 3)
        for n in lengths[:3]
        for start in range(len(word) - n + 1)
    ]
    feature_indices = [int(hash_text(ngram, 17, family)) for ngram, family in features]
    feature_indices += [
        2**17 + index
        for index, lexicon in enumerate(model.lexicons)
        if hash_text(word) in lexicon
    ]
    return model.weights[feature_indices].sum(axis=0, dtype=float)


@pytest.mark.parametrize(
    "text", ["Kato, ungber! лони", "x", "naen ö-mi sch ka", "tzka 7 vaen qq"]
)
def test_score_is_expected_letter_fraction_over_all_label_sequences(model, text):
    low_confidence_model = replace(model, weights=model.weights / 10)
    words = re.findall(r"[^\W\d]+", text.lower())
    weighted_letter_counts = np.zeros(3)
    scores = [reference_word_scores(low_confidence_model, word) for word in words]
    for path in product(range(3), repeat=len(words)):
        path_score = sum(row[tag] for row, tag in zip(scores, path)) + sum(
            model.transitions[pair] for pair in pairwise(path)
        )
        weighted_letter_counts += np.exp(path_score) * np.bincount(
            path, [*map(len, words)], 3
        )
    (prediction,) = low_confidence_model.identify_batch(pa.array([text])).to_pylist()
    assert prediction["lang"] == model.languages[weighted_letter_counts.argmax()]
    assert prediction["score"] == pytest.approx(
        weighted_letter_counts.max() / weighted_letter_counts.sum(), rel=1e-4
    )


def test_tie_resolves_to_first_language_and_empty_input_returns_no_rows(spark, model):
    uniform_model = replace(
        model, weights=0 * model.weights, transitions=0 * model.transitions
    )
    (prediction,) = identify_languages(spark, uniform_model, ["лони"])
    assert (prediction["lang"], prediction["score"]) == ("aa", pytest.approx(1 / 3))
    assert identify_languages(spark, model, []) == []


def test_fit_learns_from_end_of_long_text(spark):
    rng = random.Random(0)
    rows = [
        (generate_text(rng, 3000, language) + f" {last_word}" * 20, language)
        for language, last_word in [("aa", "qv"), ("bb", "xw")]
    ]
    model = LanguageModel.fit(create_df(spark, LABELLED_SCHEMA, rows))
    assert [
        (prediction["lang"], prediction["score"] > 0.9)
        for prediction in identify_languages(spark, model, ["qv", "xw"])
    ] == [
        ("aa", True),
        ("bb", True),
    ]


def test_fit_on_very_long_text_bounds_memory_and_counts_it_once(spark):
    rng = random.Random(0)
    rows = [
        (generate_text(rng, 40, language), language)
        for language in SYLLABLES
        for _ in range(30)
    ]
    long_text = (
        (generate_text(rng, 1000) + " pflw ") * 800 + "0 " * 200_000 + "qv " * 50
    )
    labelled_df = create_df(spark, LABELLED_SCHEMA, [*rows, (long_text, "aa")])
    tracemalloc.start()
    try:
        model = LanguageModel.fit(labelled_df)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 10 * len(long_text)
    predictions = model.identify_batch(
        pa.array(
            [
                *[generate_text(rng, 10, language) for language in SYLLABLES],
                "qv",
                "pflw",
            ]
        )
    ).to_pylist()
    assert [prediction["lang"] for prediction in predictions] == [
        *SYLLABLES,
        "aa",
        "aa",
    ]
    assert (
        min(prediction["score"] for prediction in predictions) > 0.5
        and predictions[-1]["familiarity"] == 0
    )


def test_filter_drops_unseen_scripts_and_encoded_data_but_keeps_prose(spark):
    docs = read_table(spark, get_sample_data_dir("sf0.01"), "documents")
    model = LanguageModel.fit(docs.filter("doc_id % 2 = 0"))
    encoded = base64.b64encode(random.Random(0).randbytes(600)).decode()
    out_of_domain_docs = documents(
        spark,
        [
            "Вчера вечером шёл сильный дождь, и мы остались дома.",
            "今天的天气非常好",
            encoded,
        ],
    )
    assert collect_rows(filter_by_language(out_of_domain_docs, model)) == []
    assert (
        filter_by_language(docs, model).count()
        == filter_by_language(docs, model, min_familiarity=0).count()
        > 990
    )


def test_code_switched_text_is_split_at_word_boundaries(spark, model):
    rng = random.Random(1)
    first = generate_text(rng, 6, "cc")
    second = generate_text(rng, 30, "bb")
    third = generate_text(rng, 5, "aa")
    text = f"{first}, {second}! {third}."
    (prediction,) = identify_languages(spark, model, [text])
    assert prediction["lang"] == "bb" and 0.6 < prediction["score"] < 0.9
    spans = [
        (span["lang"], text[span["start"] : span["end"]])
        for span in prediction["spans"]
    ]
    assert spans == [("cc", first), ("bb", second), ("aa", third)]


def test_unknown_words_are_classified_by_context_and_lexicons(spark, model):
    predictions = identify_languages(
        spark, model, ["kato 漢 mika", "лони 漢 вако", "xq"]
    )
    assert [
        [span["lang"] for span in prediction["spans"]] for prediction in predictions
    ] == [["aa"], ["cc"], ["bb"]]


def test_handles_texts_without_letters_and_very_long_texts(spark, model):
    undetermined = {"lang": "und", "score": 0.0, "familiarity": 0.0, "spans": []}
    assert (
        identify_languages(spark, model, [None, "", "12 + 3 😀", "́"])
        == [undetermined] * 4
    )
    predictions = identify_languages(
        spark, model, ["KATO " * 60_000, None, "ung" * 100_000, "ung" * 100_000]
    )
    assert [prediction["lang"] for prediction in predictions] == [
        "aa",
        "und",
        "bb",
        "bb",
    ]


def test_filter_preserves_columns_and_keeps_allowed_languages(spark, model):
    docs = with_conflicting_columns(
        documents(spark, ["kato mika", "berung schach", None, "42"])
    )
    assert filter_by_language(docs, model).columns == docs.columns
    assert collect_rows(filter_by_language(docs, model), "doc_id") == [(0,), (1,)]
    assert collect_rows(
        filter_by_language(docs, model, languages=["bb"]), "doc_id"
    ) == [(1,)]


@pytest.mark.parametrize(("rows", "expected"), [([], "und"), ([("kato", "aa")], "aa")])
def test_fit_with_zero_or_one_language(spark, rows, expected):
    model = LanguageModel.fit(create_df(spark, LABELLED_SCHEMA, rows))
    assert [
        prediction["lang"]
        for prediction in identify_languages(spark, model, ["word", None])
    ] == [expected, "und"]
    assert collect_rows(
        filter_by_language(documents(spark, ["word", None, "1"]), model), "doc_id"
    ) == [(0,)]


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    rows = [
        (f"text number {n}", "rare" if n < 60 else "common") for n in range(3000)
    ] + [("copy", "common")] * 3000
    labelled_df = create_df(spark, "text string, label string", rows)
    sample = draw_balanced_sample(labelled_df, 80, seed=0)
    assert sample == draw_balanced_sample(labelled_df.repartition(3), 80, seed=0)
    assert len(sample) == 80 and {
        tuple(row.values()) for row in sample.to_pylist()
    } < set(rows)
    assert 25 < sample["label"].to_pylist().count("rare") < 55
    assert (
        290
        < sum(
            map(
                len,
                draw_balanced_sample(labelled_df, 80, 0, sample_bytes=310)[
                    "text"
                ].to_pylist(),
            )
        )
        <= 310
    )
