"""Tests for the tokenization automaton against the ``tokenizers`` library and a naive BPE implementation."""

import os
import random
from hashlib import sha256
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, read_rows, with_conflicting_columns
from tests.support import (
    get_executed_plan,
    create_df,
    collect_rows,
    get_sample_data_dir,
)
from tillbook.llm.bpe import TokenAutomaton
from tillbook.llm.queries import TOKENIZER_FILE, token_digests

TEXT_FRAGMENTS = [
    *"aAé1٣ \t\n 　\x1c\x85'.,sd𝒜😀́Ᲊ",
    "'re",
    "'ll",
    "'ve",
    "  ",
    "<|endoftext|>",
    "<|",
    "the",
]


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def automaton() -> TokenAutomaton:
    return TokenAutomaton.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path())


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.one_of(st.text(), st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)),
        min_size=1,
        max_size=5,
    )
)
def test_encoding_matches_tokenizers_library(automaton, library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert automaton.encode_batch(pa.array(texts, pa.string())).to_pylist() == expected


def reference_bpe_merge(word: bytes, merges: list[tuple[bytes, bytes]]) -> list[bytes]:
    tokens = [bytes([byte]) for byte in word]
    while candidates := [
        (merges.index(pair), pos)
        for pos, pair in enumerate(zip(tokens, tokens[1:]))
        if pair in merges
    ]:
        _, pos = min(candidates)
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(6))
def test_matches_reference_with_self_merges_and_unreachable_merges(seed):
    rng = random.Random(seed)
    vocabulary = {bytes([byte]): byte for byte in range(256)}
    known_tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 25:
        pair = rng.choice(known_tokens), rng.choice(known_tokens)
        token = b"".join(pair)
        if (
            pair not in merges
            and len(token) <= 5
            and not any(token in merge for merge in merges)
        ):
            merges.append(pair)
            known_tokens.append(token)
            vocabulary.setdefault(token, len(vocabulary))
    automaton = TokenAutomaton(vocabulary, merges)
    for word in (
        bytes(letters)
        for length in range(10)
        for letters in product(b"ab", repeat=length)
    ):
        assert list(automaton.walk(word)) == [
            vocabulary[token] for token in reference_bpe_merge(word, merges)
        ]


def test_round_trips_null_empty_duplicate_and_long_texts(spark, automaton, library):
    texts = [
        None,
        "",
        "it's",
        "it's",
        "a" * 100_000,
        " " * 5000 + "x",
        "é😀 word, 12.\n" * 200_000,
        "\0",
    ]
    docs = with_conflicting_columns(documents(spark, texts)).coalesce(1)
    encoded = docs.select(automaton.encode("text").alias("ids"))
    assert collect_rows(encoded) == [
        (library.encode(text or "", add_special_tokens=False).ids,) for text in texts
    ]
    assert collect_rows(encoded.select(automaton.decode("ids"))) == [
        (text or "",) for text in texts
    ]
    assert collect_rows(documents(spark, []).select(automaton.round_trip("text"))) == []


def test_decode_handles_truncated_utf8_and_unknown_ids(spark, automaton, library):
    partial_emoji_ids = library.encode("😀").ids[:1]
    rows = [
        (partial_emoji_ids,),
        ([50256, 64],),
        ([99_999, None, -1, 64],),
        ([],),
        (None,),
    ]
    decoded = create_df(spark, "ids array<int>", rows).select(automaton.decode("ids"))
    assert collect_rows(decoded) == [
        (library.decode(partial_emoji_ids),),
        ("<|endoftext|>a",),
        ("a",),
        ("",),
        ("",),
    ]


def test_rejects_out_of_order_merges():
    vocabulary = {bytes([byte]): byte for byte in range(256)} | {
        b"ab": 256,
        b"abc": 257,
    }
    with pytest.raises(ValueError, match="comes before"):
        TokenAutomaton(vocabulary, [(b"ab", b"c"), (b"a", b"b")])


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenAutomaton.from_file(tokenizer_path("word_bpe_49k.json"))


def test_token_digests_match_library_on_sample_data(spark, library):
    data_dir = get_sample_data_dir("sf0.001")
    expected = []
    for doc in read_rows(data_dir, "documents"):
        ids = library.encode(doc["text"], add_special_tokens=False).ids
        hash_inputs = [
            ",".join(map(str, ids)),
            library.decode(ids, skip_special_tokens=False),
        ]
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *[sha256(text.encode()).hexdigest() for text in hash_inputs],
            )
        )
    digests = token_digests(spark, data_dir)
    assert sorted(collect_rows(digests)) == expected
    plan = get_executed_plan(digests)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
