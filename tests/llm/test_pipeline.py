"""Test each corpus pipeline stage on a synthetic corpus with known data quality issues."""

import random

from corpus_pipeline import STAGES, run
from tests.llm.corpus import generate_text, with_conflicting_columns, write_corpus
from tests.support import collect_rows
from tillbook.llm.queries import read_table
from tillbook.storage.scratch import materialize


def test_each_stage_removes_only_expected_data(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (n, generate_text(rng, 50, lang) + "\nAll rights reserved", lang)
        for n, lang in enumerate(["aa", "bb"] * 10)
    ]
    long_text = generate_text(rng, 30_000)
    benchmark_text = generate_text(rng, 25, "bb")
    rows += [
        (30, None, "aa"),
        (31, "", None),
        (32, "12 34", "aa"),
        (33, generate_text(rng, 20), None),
    ]
    rows += [
        (40, long_text, "aa"),
        (41, long_text + " kato", "aa"),
        (42, long_text, "aa"),
        (43, "all rights reserved", "aa"),
    ]
    rows += [
        (50, f"{generate_text(rng, 9, 'bb')} {benchmark_text}", "bb"),
        rows[0],
        (60, "今天的天气非常好", None),
        (61, "Шёл дождь", "aa"),
    ]
    data_dir = write_corpus(
        tmp_path, documents=rows, benchmark=[(1, benchmark_text), (2, None)]
    )

    docs = input_docs = with_conflicting_columns(
        read_table(spark, data_dir, "documents")
    )
    removed_ids = {}
    for name, stage in STAGES:
        assert docs.columns == input_docs.columns
        prev_docs, docs = docs, materialize(stage(spark, docs, data_dir))
        removed_ids[name] = sorted(
            doc_id
            for (doc_id,) in set(collect_rows(prev_docs, "doc_id"))
            - set(collect_rows(docs, "doc_id"))
        )
        if name == "line_dedup":
            assert all(
                "rights" not in text and len(text) == n_chars
                for text, n_chars in collect_rows(docs, "text", "n_chars")
            )
    assert removed_ids == {
        "language_id": [30, 31, 32, 60, 61],
        "line_dedup": [],
        "near_dedup": [41, 42],
        "decontamination": [50],
        "bpe": [],
    }
    assert all(
        len(token_ids) == n_tokens
        for token_ids, n_tokens in collect_rows(docs, "token_ids", "n_tokens")
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert collect_rows(run(spark, write_corpus(tmp_path))) == []
