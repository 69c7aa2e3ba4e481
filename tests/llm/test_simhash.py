"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpus import (
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import (
    brute_force_components,
    create_df,
    in_order,
    collect_rows,
    get_sample_data_dir,
    settings,
)
from tillbook.llm import simhash
from tillbook.llm.queries import near_duplicates
from tillbook.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_fingerprint_links,
    find_near_duplicate_groups,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_fingerprint_groups(
    fingerprints: set[int], max_distance: int
) -> dict[int, frozenset[int]]:
    similar_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= max_distance
    ]
    return brute_force_components(
        [*[[value] for value in fingerprints], *similar_pairs]
    )


def test_fingerprints_match_reference_on_edge_cases(spark):
    long_text = generate_text(random.Random(0), 30_000)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "ÉA b\x0bc",
        "a b c d",
        "a b c d e",
        "a b\x1cc",
        "x x x x x x",
        long_text,
    ]
    texts += [(" " * 70_000).join("abcdef"[:n_words]) for n_words in (2, 4, 6)] + [
        "a b " + "c" * 200_000 + " d e"
    ]
    actual = collect_rows(documents(spark, texts).select(fingerprint("text")))
    assert [value % 2**64 for (value,) in actual] == [
        reference_fingerprint(text) for text in texts
    ]


@pytest.mark.parametrize(
    ("distance", "cell_bits"),
    [(0, 12), (1, 12), (2, 12), (3, 12), (4, 12), (4, 3), (4, 27)],
)
def test_connected_components_match_brute_force(
    spark, monkeypatch, distance, cell_bits
):
    rng = random.Random(distance)

    def flip_random_bits(base: int, bits: range, max_flips: int) -> int:
        return base ^ sum(
            1 << bit for bit in rng.sample(bits, rng.randint(0, max_flips))
        )

    fingerprints = {flip_random_bits(2**64 - 1, range(0, 64, 5), 6) for _ in range(150)}
    fingerprints |= {
        flip_random_bits(base, range(64), 4)
        for base in [0, *map(rng.getrandbits, [64] * 40)]
        for _ in range(6)
    }
    monkeypatch.setattr(simhash, "_LEAST_CELL_BITS", cell_bits)
    signed_df = create_df(
        spark,
        "fingerprint long",
        [((value + 2**63) % 2**64 - 2**63,) for value in fingerprints],
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        links = [
            (a % 2**64, b % 2**64)
            for a, b in collect_rows(find_fingerprint_links(signed_df, distance))
        ]
    assert len(set(links)) == len(links) and all(
        (a ^ b).bit_count() <= distance for a, b in links
    )
    assert brute_force_components(
        [*[[value] for value in fingerprints], *links]
    ) == brute_force_fingerprint_groups(fingerprints, distance)


def test_sample_document_groups_match_brute_force(spark):
    data_dir = get_sample_data_dir("sf0.01")
    fingerprints = {
        doc["doc_id"]: reference_fingerprint(doc["text"])
        for doc in read_rows(data_dir, "documents")
    }
    groups = brute_force_fingerprint_groups(set(fingerprints.values()), 4)
    expected = [
        (
            doc_id,
            f"{value:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in groups[value]
            ),
        )
        for doc_id, value in fingerprints.items()
    ]
    assert any(len(group) > 1 for group in groups.values())
    assert sorted(collect_rows(near_duplicates(spark, data_dir))) == expected


def test_handles_nulls_duplicate_rows_and_large_groups(spark, nothing_broadcast):
    rows = [(1, None), (2, ""), (3, " "), (4, "alone"), (4, "alone"), (None, "ALONE")]
    rows += [(n, "a copy") for n in range(10, 900)]
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(create_df(spark, "doc_id long, text string", rows))
    )
    expected = [
        (None, 4),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (4, 4),
        *[(n, 10) for n in range(10, 900)],
    ]
    assert in_order(collect_rows(groups_df, "doc_id", "component_id")) == expected


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    text = generate_text(random.Random(1), 3000)
    docs = with_conflicting_columns(
        documents(spark, [text, "other", text + " more", text.upper(), None])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and sorted(
        collect_rows(deduplicated_df, "doc_id")
    ) == [(0,), (1,), (4,)]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(find_near_duplicate_groups(documents(spark, []))) == []
