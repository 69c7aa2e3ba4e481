"""Tests for phrase search and benchmark overlap against a brute-force scan, reference SQL and known examples."""

import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    assert_matches_corpus_sql,
    documents,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import (
    get_executed_plan,
    create_df,
    in_order,
    collect_rows,
    count_rows_read,
    get_sample_data_dir,
)
from tillbook.llm import phrase_index
from tillbook.llm.decontamination import detect_contamination, drop_contaminated
from tillbook.llm.phrase_index import PhraseIndex
from tillbook.llm.queries import benchmark_overlap, read_table
from tillbook.llm.queries_sql import BENCHMARK_OVERLAP

ITEMS_SCHEMA = "item_id long, text string"


def test_sample_documents_match_reference_sql(spark):
    data_dir = get_sample_data_dir("sf0.01")
    report = benchmark_overlap(spark, data_dir)
    assert_matches_corpus_sql(report, data_dir, BENCHMARK_OVERLAP)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(report))


def test_small_vocabulary_with_edge_cases_matches_reference_sql(
    spark, tmp_path, nothing_broadcast
):
    rng = random.Random(0)

    def generate_text(num_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "b", "É"]) + rng.choice(" _-\n")
            for _ in range(num_words)
        )

    texts = [
        None,
        "",
        "...",
        "solo",
        "a " * 5000,
        *[generate_text(rng.randrange(80)) for _ in range(60)],
    ]
    items = [(n, texts[n + 5][6:40]) for n in range(14)]
    items += [(20, None), (21, "!"), (None, "b b b"), (22, "Solo"), (22, "é é")]
    items += [(23, "a " * 12), (24, "a " * 10), items[0]]
    data_dir = write_corpus(tmp_path, documents=enumerate(texts), benchmark=items)
    assert_matches_corpus_sql(
        benchmark_overlap(spark, data_dir), data_dir, BENCHMARK_OVERLAP
    )


def test_persisted_index_finds_exact_and_proximity_matches(spark, tmp_path):
    texts = [
        "so the rare bird sings",
        "the rare old bird sings",
        "the rare sings bird",
        "the rare a b c bird sings",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "the bird sings the bird sings")]
    PhraseIndex.build(
        create_df(spark, "doc_id long, text string", rows), str(tmp_path / "index")
    )
    index = PhraseIndex.open(spark, str(tmp_path / "index"))
    items = create_df(spark, ITEMS_SCHEMA, [(7, "The rare bird sings.")])
    contaminated_row = (0, 5, 4, ["7"], [{"start": 1, "end": 5}], True)
    clean_rows = [
        (doc_id, num_words, 0, [], [], False)
        for doc_id, num_words in [(None, 6), (1, 5), (2, 4), (3, 7)]
    ]
    assert in_order(collect_rows(detect_contamination(index, items))) == in_order(
        [contaminated_row, contaminated_row, *clean_rows]
    )
    proximity_matches = detect_contamination(index, items, slop=1).where("contaminated")
    assert sorted(collect_rows(proximity_matches, "doc_id")) == [(0,), (0,), (1,), (2,)]


@pytest.mark.parametrize(("slop", "pushed_terms"), [(0, 100), (1, 0), (2, 100)])
def test_search_matches_brute_force_scan(spark, monkeypatch, slop, pushed_terms):
    rng = random.Random(slop)
    vocabulary = "aaaabbbccdefg"
    texts = [rng.choices(vocabulary, k=rng.randrange(40)) for _ in range(50)]
    phrases = [rng.choices(vocabulary + "z", k=rng.randrange(6)) for _ in range(60)]
    word_counts = Counter(word for text in texts for word in text)
    expected = []
    for phrase_id, phrase in enumerate(phrases):
        for doc_id, text in enumerate(texts if phrase else []):
            anchor, word_by_position = phrase.index(
                min(phrase, key=word_counts.__getitem__)
            ), dict(enumerate(text))
            for start in (
                position - anchor
                for position, word in enumerate(text)
                if word == phrase[anchor]
            ):
                windows = [
                    range(start + offset - slop, start + offset + slop + 1)
                    for offset in range(len(phrase))
                ]
                if all(
                    word in map(word_by_position.get, window)
                    for word, window in zip(phrase, windows)
                ):
                    expected.append((phrase_id, doc_id, start))
    monkeypatch.setattr(phrase_index, "MOST_PUSHED_TERMS", pushed_terms)
    index = PhraseIndex.build(documents(spark, map(" ".join, texts)), group_postings=50)
    matches = index.search(
        create_df(spark, "phrase long, words array<string>", enumerate(phrases)), slop
    )
    assert (
        sorted(
            collect_rows(
                matches.join(index.documents, "doc"), "phrase", "doc_id", "start"
            )
        )
        == expected
    )


def test_search_skips_most_of_index(spark):
    data_dir = get_sample_data_dir("sf0.01")
    index = PhraseIndex.build(
        read_table(spark, data_dir, "documents"), group_postings=500
    )
    items = read_table(spark, data_dir, "benchmark").where("item_id < 5")
    assert (
        count_rows_read(spark, lambda: collect_rows(detect_contamination(index, items)))
        < index.postings.count() / 3
    )


def test_contamination_threshold_is_ten_words(spark):
    words = [f"w{n}" for n in range(14)]
    texts = [" ".join(words[2:12]), " ".join(words[2:11]), None]
    docs = with_conflicting_columns(documents(spark, texts))
    clean_docs = drop_contaminated(
        docs,
        with_conflicting_columns(
            create_df(spark, ITEMS_SCHEMA, [(1, " ".join(words))])
        ),
    )
    assert clean_docs.columns == docs.columns and sorted(
        collect_rows(clean_docs, "doc_id")
    ) == [(1,), (2,)]


def test_handles_empty_corpus_and_empty_benchmark(spark):
    assert (
        collect_rows(
            detect_contamination(
                PhraseIndex.build(documents(spark, [])),
                create_df(spark, ITEMS_SCHEMA, [(1, "a b")]),
            )
        )
        == []
    )
    report = detect_contamination(
        PhraseIndex.build(documents(spark, ["two words"])),
        create_df(spark, ITEMS_SCHEMA, []),
    )
    assert collect_rows(report) == [(0, 2, 0, [], [], False)]
