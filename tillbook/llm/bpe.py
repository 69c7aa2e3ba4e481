"""Byte-level BPE implemented as a tokenization automaton.

The automaton is deterministic over tokens and accepts exactly the token sequences that BPE can produce, so each
word has a unique path. It is built from the automaton that accepts all byte sequences, by applying one gadget
per merge (Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024).

Encoding and decoding are column functions that need no shuffle. The lookup tables depend only on the vocabulary.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from tillbook.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    to_code_points,
    deduplicate_segments,
    map_slices,
    map_texts,
)

# Bytes that map to themselves in byte-level vocabularies. The rest map to U+0100 and up, in order.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# English contraction suffixes that the byte-level pre-tokenizer treats as separate words.
_CLITICS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_START, _NO_TOKEN = 0, -1
# Each task caches the token ids of recent words, up to this total word length in characters.
_MAX_CACHED_LENGTH = 2**21
# Classification uses about 100 bytes per character, so the Unicode range is processed in this many chunks.
_UNICODE_PARTS = 64


def _build_character_classes() -> np.ndarray:
    """Classify every code point with the ``tokenizers`` regex engine, whose Unicode version may differ from Python's."""
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for codes in np.array_split(
        np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4"), _UNICODE_PARTS
    ):
        chars = codes.tobytes().decode("utf-32-le")
        for char_class, negated_pattern in (
            (_LETTER, r"\P{L}+"),
            (_NUMBER, r"\P{N}+"),
            (_SPACE, r"\S+"),
        ):
            classes[
                list(
                    map(
                        ord,
                        normalizers.Replace(Regex(negated_pattern), "").normalize_str(
                            chars
                        ),
                    )
                )
            ] = char_class
    return classes


def _find_word_offsets(
    codes: np.ndarray, classes: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return the offsets at which the byte-level pre-tokenizer splits text into words.

    A word is a contraction suffix or a run of one character class. The last whitespace character before a word is
    split from its run, and becomes part of that word if it is a plain space.
    """
    is_text_boundary = np.zeros(len(codes) + 1, bool)
    is_text_boundary[text_offsets] = True
    is_split = is_text_boundary.copy()
    is_split[1:-1] |= classes[1:] != classes[:-1]
    last_spaces = np.flatnonzero(
        (classes == _SPACE) & is_split[1:] & ~is_text_boundary[1:]
    )
    is_split[last_spaces] = True
    is_split[last_spaces[codes[last_spaces] == ord(" ")] + 1] = False
    apostrophes = np.flatnonzero((codes == ord("'")) & is_split[:-1])
    for suffix in _CLITICS:
        starts = apostrophes
        for offset, letter in enumerate(suffix[1:], 1):
            starts = starts[~is_text_boundary[starts + offset]]
            starts = starts[codes[starts + offset] == ord(letter)]
        is_split[starts + 1], is_split[starts + len(suffix)] = False, True
    return np.flatnonzero(is_split)


def _decode_labels(spellings: pa.Array, lists: pa.Array) -> pa.Array:
    """Look up each token id's bytes in ``spellings``, concatenate them per list and decode the result as UTF-8."""
    ids = lists.flatten()
    is_known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(spellings)))
    tokens = spellings.take(pc.if_else(is_known, ids, None)).fill_null(b"")
    joined = pc.binary_join(
        to_list_array(
            lengths_to_offsets(pc.list_value_length(lists).to_numpy()), tokens
        ),
        b"",
    )
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )


class _AutomatonBuilder:
    """Builds the tokenization automaton one merge at a time.

    All arcs with the same label enter the same state, ``target[label]``. The gadget for the merge ``left right`` adds
    an arc for the merged token wherever the pair could be read, and redirects ``left`` to a copy of its target that has
    no arc for ``right``. State copies are stored as a tree, as are the sets of states that lack a label's arc:
    gadget n adds node n to both. An arc is missing when its state and its label descend from the same gadget.
    """

    def __init__(self, alphabet: Sequence[int]):
        self.target = dict.fromkeys(alphabet, _START)
        self._lacking = dict.fromkeys(alphabet, 0)
        self._copied_state, self._extended_set = [0], [0]
        self._parts: set[int] = set()

    def _has_arc(self, state: int, label: int) -> bool:
        exclusion_set = self._lacking[label]
        while state and exclusion_set and state != exclusion_set:
            if state > exclusion_set:
                state = self._copied_state[state]
            else:
                exclusion_set = self._extended_set[exclusion_set]
        return not (state and exclusion_set)

    def apply(self, left: int, right: int, merged: int) -> None:
        """Apply the next merge rule. The automaton is unchanged if the two tokens can never be adjacent."""
        self._parts.update((left, right))
        if (
            left not in self.target
            or right not in self.target
            or not self._has_arc(self.target[left], right)
        ):
            return
        if merged in self._parts:
            raise ValueError(
                f"token {merged} is used by a merge that comes before the one that makes it"
            )
        gadget = len(self._copied_state)
        self.target[merged] = self.target[right]
        self._copied_state.append(self.target[left])
        self._extended_set.append(self._lacking[right])
        self.target[left] = self._lacking[right] = gadget
        self._lacking[merged] = self._lacking[left]

    def table(self) -> tuple[dict[int, bytes], dict[int, int]]:
        """Return each reachable state's arc bitmap and each label's bit index. Labels with the same arcs share a bit."""
        set_to_bit = {
            exclusion_set: bit
            for bit, exclusion_set in enumerate(set(self._lacking.values()))
        }
        missing_arcs = [
            1 << set_to_bit[node] if node in set_to_bit else 0
            for node in range(len(self._extended_set))
        ]
        # Collect the labels each gadget removed, then propagate them to get every state's missing arcs.
        for gadget in reversed(range(1, len(missing_arcs))):
            missing_arcs[self._extended_set[gadget]] |= missing_arcs[gadget]
        missing_arcs[_START] = 0
        for state in range(1, len(missing_arcs)):
            missing_arcs[state] |= missing_arcs[self._copied_state[state]]
        num_bytes = len(set_to_bit) // 8 + 1
        states = {_START, *self.target.values()}
        arcs = {
            state: (~missing_arcs[state]).to_bytes(num_bytes, "little", signed=True)
            for state in states
        }
        return arcs, {
            label: set_to_bit[exclusion_set]
            for label, exclusion_set in self._lacking.items()
        }


class TokenAutomaton:
    """A compiled byte-level BPE tokenizer.

    :param vocabulary: mapping from token bytes to token id; must include all 256 single bytes.
    :param merges: token pairs, highest priority first. Each token is a single byte or the result of an earlier merge.
    :param special_tokens: strings that are encoded as a single id wherever they occur in a text.
    """

    def __init__(
        self,
        vocabulary: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[str, int] | None = None,
    ):
        builder = _AutomatonBuilder([vocabulary[bytes([byte])] for byte in range(256)])
        for left, right in merges:
            builder.apply(vocabulary[left], vocabulary[right], vocabulary[left + right])
        self._arcs, label_to_bit = builder.table()
        self._special = dict(special_tokens or {})
        label_to_token = {label: token for token, label in vocabulary.items()}
        label_to_token.update(
            {label: token.encode() for token, label in self._special.items()}
        )
        labels = range(max(label_to_token) + 1)
        self._spellings = pa.array(
            [label_to_token.get(label, b"") for label in labels], pa.binary()
        )
        self._length = [len(label_to_token.get(label, b"")) for label in labels]
        self._target = [builder.target.get(label) for label in labels]
        self._bit = [label_to_bit.get(label) for label in labels]
        self._index_labels({label_to_token[label]: label for label in builder.target})
        self._classes = _build_character_classes()
        self._remembered, self._remembered_length = {}, 0

    def _index_labels(self, token_to_label: Mapping[bytes, int]) -> None:
        """Build a byte trie, recording the longest match at each node and each token's longest proper prefix token."""
        self._trie, self._longest, self._shorter = (
            {},
            [_NO_TOKEN],
            [_NO_TOKEN] * len(self._length),
        )
        for token, label in sorted(token_to_label.items()):
            node = 0
            for byte in token:
                if (edge := node << 8 | byte) not in self._trie:
                    self._trie[edge] = len(self._longest)
                    self._longest.append(self._longest[node])
                node = self._trie[edge]
            self._shorter[label], self._longest[node] = self._longest[node], label

    @classmethod
    def from_file(cls, path: str) -> TokenAutomaton:
        """Load and compile a ``tokenizers`` JSON file. Its truncation, padding and template settings are ignored."""
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported = [
            (
                model["type"],
                pre_tokenizer.get("type"),
                pre_tokenizer.get("use_regex", True),
            )
            != ("BPE", "ByteLevel", True),
            config["normalizer"] or pre_tokenizer.get("add_prefix_space"),
            *map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            ),
            *(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            ),
        ]
        if any(unsupported):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        non_printable_bytes = [
            byte for byte in range(256) if byte not in _PRINTABLE_BYTES
        ]
        to_latin1 = {
            0x100 + index: byte for index, byte in enumerate(non_printable_bytes)
        }
        special_tokens = {token["content"]: token["id"] for token in added_tokens}
        token_bytes = {
            token: token.translate(to_latin1).encode("latin-1")
            for token in model["vocab"]
            if token not in special_tokens
        }
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        vocabulary = {
            token_bytes[token]: model["vocab"][token] for token in token_bytes
        }
        return cls(
            vocabulary,
            [(token_bytes[left], token_bytes[right]) for left, right in merges],
            special_tokens,
        )

    def encode(self, text: Column | str) -> Column:
        """Encode each text as token ids, without truncation. Null or empty text yields an empty array.

        Each text is encoded in one piece, which takes about 15 bytes of memory per character.
        """
        return map_texts(text, self.encode_batch, "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode arrays of token ids to text.

        Null arrays, null ids and unknown ids decode to empty strings. Invalid UTF-8 is replaced with U+FFFD.
        """
        id_lists = F.coalesce(ids, F.array().cast("array<int>"))
        return map_slices(id_lists, partial(_decode_labels, self._spellings), "string")

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode each text in a single UDF, returning a struct of its ``ids`` and the ``decoded`` text."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self.encode_batch(texts)
            return pa.StructArray.from_arrays(
                [ids, _decode_labels(self._spellings, ids)], ["ids", "decoded"]
            )

        return map_texts(
            text, encode_and_decode, "struct<ids: array<int>, decoded: string>"
        )

    def walk(self, word: bytes) -> tuple[int, ...]:
        """Return the token ids along the unique automaton path for ``word``.

        Tokens are tried longest first, with backtracking. Dead-end positions are memoized and never revisited,
        so the running time is linear in the word's length.
        """
        trie = self._trie
        arcs = self._arcs
        bit = self._bit
        length = self._length
        next_prefix = self._shorter
        path = []
        dead_ends = set()
        position = 0
        state = _START
        end = len(word)
        while position < end:
            node, lookahead = 0, position
            while lookahead < end and (child := trie.get(node << 8 | word[lookahead])):
                node, lookahead = child, lookahead + 1
            label = self._longest[node]
            while (
                not arcs[state][bit[label] >> 3] >> (bit[label] & 7) & 1
                or position + length[label] in dead_ends
            ):
                while next_prefix[label] == _NO_TOKEN:
                    dead_ends.add(position)
                    label = path.pop()
                    position = position - length[label]
                    state = self._target[path[-1]] if path else _START
                label = next_prefix[label]
            path.append(label)
            position = position + length[label]
            state = self._target[label]
        return tuple(path)

    def _encode_plain(self, texts: pa.Array) -> pa.ListArray:
        codes, text_offsets = to_code_points(texts)
        word_offsets = _find_word_offsets(
            codes, self._classes.take(codes), text_offsets
        )
        word_indices, distinct_codes, distinct_offsets = deduplicate_segments(
            codes, word_offsets
        )
        joined = distinct_codes.tobytes().decode("utf-32-le")
        words = [
            joined[start:end] for start, end in pairwise(distinct_offsets.tolist())
        ]
        if self._remembered_length > _MAX_CACHED_LENGTH:
            self._remembered, self._remembered_length = {}, 0
        new_entries = {
            word: self.walk(word.encode())
            for word in words
            if word not in self._remembered
        }
        self._remembered |= new_entries
        self._remembered_length += sum(map(len, new_entries))
        token_ids = pa.array(
            [self._remembered[word] for word in words], pa.list_(pa.int32())
        ).take(word_indices)
        return to_list_array(
            token_ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
            token_ids.values,
        )

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts in the current process, splitting on special tokens and encoding each part separately."""
        if not self._special:
            return self._encode_plain(texts)
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, sorted(self._special, key=len, reverse=True)))})"
        )
        split_texts = [special_pattern.split(text) for text in texts.to_pylist()]
        parts = [part for text in split_texts for part in text]
        plain_ids = self._encode_plain(pa.array(parts, pa.string()))
        special_ids = pa.array(
            [
                [self._special[part]] if part in self._special else None
                for part in parts
            ],
            plain_ids.type,
        )
        ids = (
            pc.coalesce(special_ids, plain_ids)
            if len(parts) > len(split_texts)
            else plain_ids
        )
        return to_list_array(
            ids.offsets.to_numpy()[
                lengths_to_offsets([len(text) for text in split_texts])
            ],
            ids.values,
        )
