"""Test the Kneser-Ney models against a pure-Python reference, and toxicity scoring on held-out documents.

The toxic words are synthetic.
"""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import (
    get_executed_plan,
    create_df,
    collect_rows,
    get_sample_data_dir,
)
from tillbook.llm import kneser_ney
from tillbook.llm.kneser_ney import (
    ALPHABET,
    DISCOUNT,
    EXTRA_WORDS,
    LONGEST_WORD,
    SHARED_ORDERS,
    KneserNeyPair,
)
from tillbook.llm.queries import toxicity_scores
from tillbook.llm.toxicity import Calibration, ToxicityModel

LABELS_SCHEMA = "doc_id long, toxic int"
LABELLED_SCHEMA = "text string, toxic int"


def reference_words(text: str) -> list[str]:
    return [
        f" {word} " for word in re.findall(rf"[^\W_]{{1,{LONGEST_WORD}}}", text.lower())
    ]


class ReferenceKneserNey:
    """One order of standard interpolated Kneser-Ney, using an n-gram's last ``order`` characters (all if 0)."""

    def __init__(self, ngrams: list[str], order: int, lower_order_model):
        self.order = order
        self.lower = lower_order_model
        self.after = defaultdict(Counter)
        for ngram in ngrams:
            self.after[ngram[-order:-1]][ngram[-1]] += 1

    def __call__(self, ngram: str) -> float:
        counts = self.after.get(ngram[-self.order : -1])
        if not counts:
            return self.lower(ngram)
        return (
            max(counts[ngram[-1]] - DISCOUNT, 0)
            + DISCOUNT * len(counts) * self.lower(ngram)
        ) / counts.total()


def fit_reference_models(rows: list[tuple[str, int]]) -> list[ReferenceKneserNey]:
    def build_shared_model(higher_ngrams: set[str], order: int):
        if not order:
            return lambda ngram: 1 / ALPHABET
        return ReferenceKneserNey(
            list(higher_ngrams),
            order,
            build_shared_model({ngram[-order:] for ngram in higher_ngrams}, order - 1),
        )

    ngrams = [[], []]
    for text, label in rows:
        ngrams[label] += [
            word[: end + 1]
            for word in set(reference_words(text))
            for end in range(1, len(word))
        ]
    return [
        ReferenceKneserNey(
            class_ngrams, 0, build_shared_model({*ngrams[0], *ngrams[1]}, SHARED_ORDERS)
        )
        for class_ngrams in ngrams
    ]


def reference_log_ratio(
    models: list[ReferenceKneserNey], text: str, toxic_weight: float
) -> float:
    total, words = 0.0, reference_words(text)
    for word in words:
        ngrams = [word[: end + 1] for end in range(1, len(word))]
        seen_ngrams = [
            ngram
            for ngram in ngrams
            if any(ngram[-1] in model.after.get(ngram[:-1], ()) for model in models)
        ]
        p_nontoxic, p_toxic = (math.prod(map(model, seen_ngrams)) for model in models)
        total += math.log(
            (1 - toxic_weight) * p_nontoxic + toxic_weight * p_toxic
        ) - math.log(p_nontoxic)
    return total / (len(words) + EXTRA_WORDS)


def ratios(
    spark, models: KneserNeyPair, texts: list[str], toxic_weights: list[float]
) -> list[float]:
    scored_rows = sorted(
        collect_rows(
            models.log_ratios(documents(spark, texts), toxic_weights, ["doc_id"]),
            "doc_id",
            "ratios",
        )
    )
    return [ratio for _, doc_ratios in scored_rows for ratio in doc_ratios]


def test_reference_probabilities_sum_to_one_for_any_context():
    for model in fit_reference_models([("ab abc b", 0), ("ab ca", 1), ("ab", 1)]):
        for context in (" ", " a", " ab", " c", " zab"):
            unseen_mass = (ALPHABET - 4) * model(context + "?")
            assert sum(
                model(context + char) for char in "abc "
            ) + unseen_mass == pytest.approx(1)


@pytest.mark.parametrize(
    ("broadcast_entries", "broadcast_words"), [(0, 100_000), (200, 0), (100_000, 0)]
)
def test_log_ratios_match_reference_regardless_of_broadcast_limits(
    spark, nothing_broadcast, monkeypatch, broadcast_entries, broadcast_words
):
    monkeypatch.setattr(kneser_ney, "MOST_BROADCAST_WORDS", broadcast_words)
    rng = random.Random(0)

    def sample_toxic_term() -> str:
        return rng.choice(
            [
                "Grok",
                "zib zab",
                "злюка7",
                "gr" + "o" * 70,
                f"snarf{generate_text(rng, 1)}",
            ]
        )

    rows = [(generate_text(rng, 20), 0) for _ in range(200)] + [("", 1)]
    rows += [
        (f"{generate_text(rng, 9)} {sample_toxic_term()} {generate_text(rng, 9)}", 1)
        for _ in range(100)
    ]
    models = KneserNeyPair.fit(
        create_df(spark, LABELLED_SCHEMA, rows), broadcast_entries=broadcast_entries
    )
    reference_models = fit_reference_models(rows)
    texts = [
        f"{generate_text(rng, n)} {sample_toxic_term()} unseen katox {sample_toxic_term()}"
        for n in range(40)
    ]
    texts += ["zib zab " * 5000, "grok", "grok", "gro", "", "?"]
    expected = [
        reference_log_ratio(reference_models, text, weight)
        for text in texts
        for weight in (0.9, 0.01)
    ]
    assert ratios(spark, models, texts, [0.9, 0.01]) == pytest.approx(
        expected, rel=1e-8
    )


def test_rare_toxic_word_score_increases_with_each_occurrence(spark):
    rng = random.Random(0)
    rows = [(generate_text(rng, 20), n % 2) for n in range(400)]
    toxic_words = ["blarg", "crumph", "dweez", "flomp", "gruzz"]
    rows += [
        (f"{generate_text(rng, 20)} {word}", 1)
        for occurrences, word in enumerate(toxic_words)
        for _ in range(occurrences)
    ]
    scores = ratios(
        spark,
        KneserNeyPair.fit(create_df(spark, LABELLED_SCHEMA, rows)),
        toxic_words,
        [0.1],
    )
    assert (
        scores == sorted(set(scores))
        and scores[0] == pytest.approx(0)
        and scores[1] > 0.01
    )


def test_calibration_includes_minority_class(spark):
    rng = random.Random(0)
    docs_df = documents(
        spark, [generate_text(rng, 30) + " grok" * (n < 3) for n in range(500)]
    )
    labels_df = create_df(spark, LABELS_SCHEMA, [(n, int(n < 3)) for n in range(500)])
    model = ToxicityModel.fit(docs_df, labels_df, calibration_documents=40)
    assert model.calibration != Calibration()
    assert sorted(
        collect_rows(model.score(docs_df).filter("score >= 0.5"), "doc_id")
    ) == [(0,), (1,), (2,)]


def test_held_out_precision_and_recall(spark):
    input_dir = get_sample_data_dir("sf0.1")
    true_labels = {
        label["doc_id"]: label["toxic"] for label in read_rows(input_dir, "labels")
    }
    scores_df = toxicity_scores(spark, input_dir)
    rows = collect_rows(scores_df)
    assert len(rows) == 10_000 and all(
        0 <= score <= 1 and predicted == (score >= 0.5) for *_, score, predicted in rows
    )
    pairs = [
        (true_labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in rows
        if held_out and doc_id in true_labels
    ]
    tp, fn, fp = map(pairs.count, [(1, 1), (1, 0), (0, 1)])
    assert tp / (tp + fn) > 0.9 and tp / (tp + fp) > 0.9
    assert get_executed_plan(scores_df).count("ArrowEvalPython") == 1


def test_handles_edge_case_rows_and_heavily_duplicated_toxic_text(
    spark, nothing_broadcast
):
    rng = random.Random(0)
    texts = [
        generate_text(rng, 30)
        + (" grok " if n % 4 == 0 else " ")
        + generate_text(rng, 30)
        for n in range(600)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(600)] + [
        (n, 1) for n in range(600, 900)
    ]
    labels += [(0, 0), (0, 1), (900, 1), (901, None), (None, 1), (5000, 0)]
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, *[texts[0]] * 300, None, ""])
    )
    labels_df = with_conflicting_columns(create_df(spark, LABELS_SCHEMA, labels))
    model = ToxicityModel.fit(docs_df.withColumn("toxic", docs_df["text"]), labels_df)
    unseen_texts = [
        generate_text(rng, 40) + " Grok!",
        generate_text(rng, 40),
        generate_text(rng, 100_000),
        "words never seen",
        None,
        "",
        "?!",
    ]
    scores = [
        score
        for _, score in sorted(
            collect_rows(
                model.score(with_conflicting_columns(documents(spark, unseen_texts)))
            )
        )
    ]
    assert [score >= 0.5 for score in scores] == [True] + [False] * 6 and scores[
        -3:
    ] == [0, 0, 0]


@pytest.mark.parametrize("texts", [[], ["no label"]])
def test_empty_tables(spark, tmp_path, texts):
    with pytest.warns(UserWarning, match="default curve"):
        scores_df = toxicity_scores(
            spark, write_corpus(tmp_path, documents=enumerate(texts))
        )
    assert collect_rows(scores_df, "predicted") == [(0,)] * len(texts)
