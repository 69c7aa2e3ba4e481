"""Test spelling variant grouping against brute-force pairwise edit distance on synthetic words."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, with_conflicting_columns, write_corpus
from tests.support import create_df, in_order, collect_rows, settings
from tillbook.llm.queries import word_variants
from tillbook.llm.sorted_scan import PADDING, find_one_edit_links
from tillbook.llm.spelling_variants import (
    build_candidate_lists,
    group_variants,
    extract_latin_words,
)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for char_a in a:
        prev_row, row = row, [row[0] + 1]
        for column, char_b in enumerate(b):
            row.append(
                min(
                    prev_row[column] + (char_a != char_b),
                    prev_row[column + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def brute_force_variants(counts: dict[str, int], dominance: int) -> list[tuple]:
    neighbors = {
        a: sorted((-counts[b], b) for b in counts if edit_distance(a, b) == 1)
        for a in counts
    }
    parents = {
        a: ranked[0][1]
        for a, ranked in neighbors.items()
        if ranked and -ranked[0][0] >= dominance * counts[a]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return [
        (
            a,
            parents.get(a),
            find_root(a),
            n,
            len(neighbors[a]),
            counts.get(parents.get(a)),
        )
        for a, n in counts.items()
    ]


def create_occurrences_df(spark, counts: dict[str | None, int]):
    counts_df = create_df(spark, "word string, n int", counts.items())
    return counts_df.withColumn("word", F.explode(F.array_repeat("word", F.col("n"))))


def to_code_point_matrix(words: list[str], width: int) -> np.ndarray:
    return np.array([[*map(ord, word), PADDING][: width + 1] for word in words])


@pytest.mark.parametrize("width", [1, 2, 5])
def test_scan_finds_one_edit_pairs_within_each_list(width):
    rng = random.Random(width)
    candidate_lists = [
        {"".join(rng.choices("ab\0", k=width + rng.randrange(2))) for _ in range(size)}
        for size in (90, 1, 40)
    ]
    list_ids, words = zip(
        *[
            (list_id, word)
            for list_id, members in enumerate(candidate_lists)
            for word in sorted(members)
        ]
    )
    query_indices, match_indices, _ = find_one_edit_links(
        to_code_point_matrix(words, width), np.diff(list_ids, prepend=-1) > 0
    )
    assert sorted(zip(query_indices, match_indices)) == [
        (a, b)
        for a, b in product(range(len(words)), repeat=2)
        if list_ids[a] == list_ids[b]
        and len(words[a]) == width
        and edit_distance(words[a], words[b]) == 1
    ]


def test_scan_computes_one_dp_row_per_prefix_and_prunes_distant_prefixes():
    rng = random.Random(0)
    words = sorted({"".join(rng.choices("abc", k=6)) for _ in range(80)})
    prefixes = {word[:end] for word in words for end in range(1, 7)}
    is_unpruned = [
        any(edit_distance(word[:end], p[:-1]) <= 1 for end in range(7))
        for word in words
        for p in prefixes
    ]
    *_, rows_computed = find_one_edit_links(
        to_code_point_matrix(words, 6), np.arange(len(words)) == 0
    )
    assert rows_computed == sum(is_unpruned) < len(is_unpruned) / 2


@pytest.mark.parametrize("list_letters", [2**17, 12])
def test_groups_match_brute_force_regardless_of_list_size(
    spark, nothing_broadcast, list_letters
):
    rng = random.Random(0)
    words = ["".join(rng.choices("aaabb:￮😀", k=rng.randint(1, 7))) for _ in range(500)]
    counts = {word: rng.choice([1, 1, 2, 4, 8, 16, 32]) for word in words}
    occurrences_df = with_conflicting_columns(
        create_occurrences_df(spark, {**counts, None: 5, "": 5})
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        variants_df = group_variants(
            occurrences_df,
            min_length=0,
            min_count=1,
            dominance=2,
            list_letters=list_letters,
        )
    assert in_order(collect_rows(variants_df)) == in_order(
        brute_force_variants(counts, 2)
    )


def test_applies_thresholds_breaks_ties_and_resolves_chains(spark):
    counts = {
        "seperat": 2,
        "seperate": 20,
        "separate": 200,
        "sepirate": 200,
        "sepxrate": 21,
    }
    counts |= {"sepyrate": 1, "eperat": 99}
    assert in_order(
        collect_rows(group_variants(create_occurrences_df(spark, counts)))
    ) == [
        ("separate", None, "separate", 200, 3, None),
        ("seperat", "seperate", "separate", 2, 1, 20),
        ("seperate", "separate", "separate", 20, 4, 200),
        ("sepirate", None, "sepirate", 200, 3, None),
        ("sepxrate", None, "sepxrate", 21, 3, None),
    ]


def test_candidate_lists_stay_within_size_limit_for_shared_prefix_and_suffix(spark):
    rows = [
        (f"inter{''.join(middle)}ation", 2) for middle in product("abcdefgh", repeat=4)
    ]
    sizes_df = (
        build_candidate_lists(create_df(spark, "word string, n long", rows), 1000)
        .groupBy("list", "width")
        .count()
    )
    assert (
        max(count * width for width, count in collect_rows(sizes_df, "width", "count"))
        <= 1000
    )


def test_handles_null_empty_accented_and_long_texts(spark):
    long_prefix = "z" * 300_000
    texts = [None, "", "ÉCLAIRS1Éclairs", f"{long_prefix}a {long_prefix}b " * 2]
    words_df = documents(spark, texts).select(
        F.explode(extract_latin_words("text")).alias("word")
    )
    actual = collect_rows(
        group_variants(words_df, list_letters=2**13), "word", "n", "n_near"
    )
    assert sorted(actual) == [
        (long_prefix + "a", 2, 1),
        (long_prefix + "b", 2, 1),
        ("Éclairs", 2, 0),
    ]


def test_report_aggregates_counts_across_documents(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, documents=enumerate(["Receive, receive!"] * 10 + ["receeve"] * 2)
    )
    assert dict(collect_rows(word_variants(spark, data_dir), "word", "root")) == {
        "receeve": "receive",
        "receive": "receive",
    }


def test_accepts_empty_input_and_rejects_dominance_that_allows_cycles(spark):
    assert collect_rows(group_variants(create_occurrences_df(spark, {}))) == []
    with pytest.raises(ValueError):
        group_variants(create_occurrences_df(spark, {}), dominance=1)
