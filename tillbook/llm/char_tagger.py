"""A character-level bidirectional LSTM with CRF transitions, in NumPy.

Tags use BIO encoding: 0 is outside any span, an odd tag begins a span and the next even tag continues it. Arrays are
laid out as (time, direction, unit, window), so one matrix product advances all windows.

The network reads a text in overlapping windows and scores the core of each. All cores are decoded in parallel and then
reconciled at their boundaries until they form the Viterbi path of the whole text.
"""

import string
import unicodedata
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa

from tillbook.llm.batches import to_code_points, split_ranges
from tillbook.llm.learning import Adam, ForwardBackward

# A window is a core with a margin of context on both sides.
CORE, MARGIN = 448, 32

# The vocabulary is ASCII plus these non-ASCII classes, matched by Unicode category prefix. "" is the fallback.
_UNICODE_CATEGORIES = ("Ll", "L", "M", "P", "")
# Digit symbols follow. They encode the run length, capped at this value, and whether the digit is zero.
_MAX_DIGIT_RUN = 17
_FIRST_DIGIT_SYMBOL = 128 + len(_UNICODE_CATEGORIES)
_NUM_SYMBOLS = _FIRST_DIGIT_SYMBOL + 2 * _MAX_DIGIT_RUN
_LETTERS = [*string.ascii_lowercase.encode(), 128, 129, 130]
_DIGITS = [*range(_FIRST_DIGIT_SYMBOL, _NUM_SYMBOLS)]
_ASCII_LOWER = np.frombuffer(bytes(range(128)).lower(), np.uint8)
_ASCII_REPLACEMENTS = {"Zs": " ", "Pd": "-", "Ps": "(", "Pe": ")", "Pi": '"', "Pf": '"'}
_EMBEDDING, _HIDDEN = 10, 16
_INPUT_SIZE = _EMBEDDING + _HIDDEN + 1
_WINDOWS_AT_ONCE, _CORES_AT_ONCE = 512, 1536
# Short windows train fastest. Occasional long ones keep the LSTM state from drifting over long untagged text.
_TRAINING_WIDTHS = (256, *[80] * 9)
_TRAINING_CHARACTERS = 2560
_RATE = 0.02
_FORBIDDEN_SCORE = -1e4
# Scores are quantized to integer multiples of this unit, so ties do not depend on summation order.
_SCORE_UNIT, _HIGHEST_SCORE = 1 / 64, 128
_WARMUP_LENGTH = 32


@cache
def _encode_symbol(code: int) -> int:
    character = chr(code).lower()[0]
    category = unicodedata.category(character)
    base = unicodedata.normalize("NFKD", character).lower()[0]
    if category == "Nd":
        return ord("0") + unicodedata.digit(character)
    if base.isascii() or category in _ASCII_REPLACEMENTS:
        return ord(base if base.isascii() else _ASCII_REPLACEMENTS[category])
    return 128 + next(
        index
        for index, prefix in enumerate(_UNICODE_CATEGORIES)
        if category.startswith(prefix)
    )


def encode_symbols(code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Map each code point to its lowercase ASCII equivalent (e.g. for accents and dashes) or its Unicode class.

    Digits of any script are encoded by run length, which is more informative about a number than its value.
    """
    symbols = _ASCII_LOWER.take(code_points, mode="clip")
    is_non_ascii = code_points >= 128
    unique_codes, inverse = np.unique(code_points[is_non_ascii], return_inverse=True)
    symbols[is_non_ascii] = np.array(
        [_encode_symbol(code) for code in unique_codes.tolist()], np.uint8
    )[inverse]
    digit_indices = np.flatnonzero(symbols - ord("0") < 10)
    run_lengths = np.diff(
        np.flatnonzero(
            (np.diff(digit_indices, prepend=-2) > 1) | np.isin(digit_indices, offsets)
        ),
        append=len(digit_indices),
    )
    symbols[digit_indices] = (
        _FIRST_DIGIT_SYMBOL
        + 2 * (run_lengths.clip(max=_MAX_DIGIT_RUN) - 1).repeat(run_lengths)
        + (symbols[digit_indices] == ord("0"))
    )
    return symbols


def _viterbi_forward(
    scores: np.ndarray, transitions: np.ndarray, entry_scores: np.ndarray
) -> np.ndarray:
    """Return the best path score for each (time, tag, core), given the scores just before each core."""
    trellis = scores.astype(np.int32)
    prev_scores = entry_scores
    core_transitions = transitions[:, :, None].repeat(scores.shape[2], axis=2)
    for step_scores in trellis:
        step_scores += (prev_scores[:, None] + core_transitions).max(axis=0)
        prev_scores = step_scores
    return trellis


def _viterbi_backtrack(
    trellis: np.ndarray, transitions: np.ndarray, next_tags: np.ndarray
) -> np.ndarray:
    """Backtrack each core's path from the tag that follows it. Most cores cannot leave tag 0 and are skipped."""
    needs_backtrack = next_tags != 0
    for tag in range(1, len(transitions)):
        needs_backtrack |= (trellis[:, tag] - trellis[:, 0]).max(axis=0) > transitions[
            0, 0
        ] - transitions[tag, 0]
    paths = np.zeros((len(trellis), len(next_tags)), np.uint8)
    core_indices = np.flatnonzero(needs_backtrack)
    tags = next_tags[core_indices]
    for step in reversed(range(len(trellis))):
        paths[step, core_indices] = tags = (
            transitions[:, tags] + trellis[step][:, core_indices]
        ).argmax(axis=0)
    return paths


def viterbi_decode(
    scores: np.ndarray, transitions: np.ndarray, is_continuation: np.ndarray
) -> np.ndarray:
    """Return the Viterbi path of each text, indexed by (time, core). Tag 0 is assumed before and after each text.

    Every core is first decoded from an estimate of its neighbours' boundary states. Cores with a wrong estimate are
    decoded again until convergence, so the result exactly matches a sequential pass over the text. Paths merge within
    a few characters, so nearly all estimates are correct.

    :param scores: integer scores indexed by (time, tag, core); ``transitions`` must also be integers.
    :param is_continuation: whether each core belongs to the same text as the previous core.
    """
    num_steps, num_tags, num_cores = scores.shape
    start_scores = np.where(np.arange(num_tags) == 0, 0, -(2**24)).astype(np.int32)[
        :, None
    ]
    exit_scores = _viterbi_forward(
        scores[-_WARMUP_LENGTH:], transitions, np.zeros((num_tags, num_cores), np.int32)
    )[-1]
    paths = np.zeros((num_steps, num_cores), np.uint8)
    prev_entry_scores = np.ones((num_tags, num_cores), np.int32)
    while True:
        entry_scores = np.where(
            is_continuation,
            np.roll(exit_scores - exit_scores.max(axis=0), 1, axis=1),
            start_scores,
        )
        next_tags = np.roll(np.where(is_continuation, paths[0], 0), -1)
        last_tags = (exit_scores + transitions[:, next_tags]).argmax(axis=0)
        stale_cores = np.flatnonzero(
            (entry_scores != prev_entry_scores).any(axis=0) | (last_tags != paths[-1])
        )
        if not len(stale_cores):
            return paths
        for batch in np.array_split(
            stale_cores, -(-len(stale_cores) // _CORES_AT_ONCE)
        ):
            trellis = _viterbi_forward(
                scores.take(batch, axis=2), transitions, entry_scores[:, batch]
            )
            paths[:, batch] = _viterbi_backtrack(trellis, transitions, next_tags[batch])
            exit_scores[:, batch] = trellis[-1]
        prev_entry_scores = entry_scores


class CharTagger:
    """A BiLSTM-CRF character tagger, with training and Viterbi decoding."""

    def __init__(self, tags: int, seed: int):
        rng = np.random.default_rng(seed)

        def sample_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        # Initialize letter embeddings around a shared mean, and likewise digits, so training generalizes within each group.
        self.embedding = sample_normal(1, _EMBEDDING, _NUM_SYMBOLS)
        self.embedding[:, _LETTERS] = sample_normal(0.8, _EMBEDDING, 1) + sample_normal(
            0.4, _EMBEDDING, len(_LETTERS)
        )
        self.embedding[:, _DIGITS] = sample_normal(0.8, _EMBEDDING, 1) + sample_normal(
            0.6, _EMBEDDING, _MAX_DIGIT_RUN
        ).repeat(2, 1)
        # Rows: the input, forget and output gates and the candidate. Columns: embedding, hidden state and bias.
        self.recurrent = sample_normal(0.2, 2, 4 * _HIDDEN, _INPUT_SIZE)
        self.recurrent[:, _HIDDEN : 2 * _HIDDEN, -1] = np.linspace(0, 2, _HIDDEN)
        self.output = sample_normal(0.2, 2, tags, _HIDDEN + 1)
        self.transitions = np.zeros((tags, tags), np.float32)
        for inside_tag in range(2, tags, 2):
            self.transitions[:, inside_tag] = _FORBIDDEN_SCORE
            self.transitions[inside_tag - 1 : inside_tag + 1, inside_tag] = 0

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, self.recurrent, self.output, self.transitions]

    def emissions(
        self, symbols: np.ndarray, activations: tuple[list, list] | None = None
    ) -> np.ndarray:
        """Return emission scores by (time, tag, window), recording per-direction ``activations`` for backpropagation."""
        num_steps, num_windows = symbols.shape
        dtype = self.embedding.dtype
        scores = np.zeros((num_steps, len(self.transitions), num_windows), dtype)
        for direction, timesteps in enumerate(
            (range(num_steps), reversed(range(num_steps)))
        ):
            # Reuse the same buffers at every step so they stay in the CPU cache.
            inputs, gates, cell = (
                np.zeros((size, num_windows), dtype)
                for size in (_INPUT_SIZE, 4 * _HIDDEN, _HIDDEN)
            )
            embedded = inputs[:_EMBEDDING]
            hidden = inputs[_EMBEDDING:-1]
            inputs[-1] = 1
            (input_gate, forget_gate, output_gate, candidate), sigmoid_gates = (
                np.split(gates, 4),
                gates[: 3 * _HIDDEN],
            )
            for step in timesteps:
                self.embedding.take(symbols[step], axis=1, out=embedded, mode="clip")
                np.tanh(
                    np.matmul(self.recurrent[direction], inputs, out=gates), out=gates
                )
                # A sigmoid is a shifted and scaled tanh, so one tanh call covers all four gates.
                sigmoid_gates *= 0.5
                sigmoid_gates += 0.5
                if activations is not None:
                    activations[direction].append(np.concatenate([inputs, gates, cell]))
                cell *= forget_gate
                cell += np.multiply(input_gate, candidate, out=candidate)
                np.multiply(output_gate, np.tanh(cell, out=hidden), out=hidden)
                scores[step] += self.output[direction] @ inputs[_EMBEDDING:]
        return scores

    def gradients(self, symbols: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the windows' negative log-likelihood with respect to each of ``parameters``."""
        (num_steps, num_windows), activations = symbols.shape, ([], [])
        flat_emissions = (
            self.emissions(symbols, activations)
            .transpose(2, 0, 1)
            .reshape(num_windows * num_steps, -1)
        )
        crf = ForwardBackward(
            flat_emissions, self.transitions, np.arange(num_windows + 1) * num_steps
        )
        d_scores, d_transitions = crf.gradients(tags.T.ravel())
        d_scores = d_scores.reshape(num_windows, num_steps, -1).transpose(1, 2, 0)
        d_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
        inputs, states = np.split(np.stack(activations, axis=1), [_INPUT_SIZE], axis=2)
        input_gate, forget_gate, output_gate, candidate, prev_cell = np.split(
            states, 5, axis=2
        )
        tanh_cell = np.tanh(forget_gate * prev_cell + input_gate * candidate)
        d_hidden_from_scores = self.output[:, :, :-1].mT @ d_scores
        hidden_to_cell = output_gate * (1 - tanh_cell**2)
        gate_derivatives = [
            candidate * 2 * input_gate * (1 - input_gate),
            prev_cell * 2 * forget_gate * (1 - forget_gate),
            tanh_cell * 2 * output_gate * (1 - output_gate),
            input_gate * (1 - candidate**2),
        ]
        d_gates = np.concatenate(gate_derivatives, axis=2)
        d_inputs = np.zeros_like(inputs)
        d_hidden = d_cell = 0
        for step in reversed(range(num_steps)):
            d_hidden = d_hidden + d_hidden_from_scores[step]
            d_cell = d_cell + d_hidden * hidden_to_cell[step]
            d_gates[step] *= np.concatenate([d_cell, d_cell, d_hidden, d_cell], axis=1)
            d_inputs[step] = self.recurrent.mT @ d_gates[step]
            d_hidden = d_inputs[step, :, _EMBEDDING:-1]
            d_cell = d_cell * forget_gate[step]
        d_embedded = (
            d_inputs[:, 0, :_EMBEDDING] + d_inputs[::-1, 1, :_EMBEDDING]
        ).swapaxes(0, 1)
        d_embedding = np.stack(
            [
                np.bincount(symbols.ravel(), d_unit.ravel(), _NUM_SYMBOLS)
                for d_unit in d_embedded
            ]
        )
        hidden = np.concatenate([output_gate * tanh_cell, inputs[:, :, -1:]], axis=2)
        return [
            d_embedding,
            (d_gates @ inputs.mT).sum(axis=0),
            (d_scores @ hidden.mT).sum(axis=0),
            d_transitions,
        ]

    def train(
        self, sample_window: Callable[[int], tuple[str, np.ndarray]], num_steps: int
    ) -> None:
        """Run ``num_steps`` Adam steps with learning rate decay, each on newly sampled windows of text and tags."""
        optimizer = Adam(self.parameters)
        for step in range(num_steps):
            width = _TRAINING_WIDTHS[step % len(_TRAINING_WIDTHS)]
            texts, tags = zip(
                *[sample_window(width) for _ in range(_TRAINING_CHARACTERS // width)]
            )
            symbols = encode_symbols(*to_code_points(pa.array(texts))).reshape(
                len(texts), -1
            )
            gradients = self.gradients(symbols.T, np.stack(tags, axis=1))
            norm = max(np.sqrt(sum((gradient**2).sum() for gradient in gradients)), 1)
            optimizer.step(
                [gradient / norm for gradient in gradients],
                _RATE * min(1, 2 * (1 - step / num_steps)),
            )

    def core_scores(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return quantized scores by (time, tag, core), whether each core continues a text, and each core's length.

        Texts are padded with spaces, and positions past the end of a text are forced to tag 0.
        """
        text_indices, starts = split_ranges(offsets[:-1], offsets[1:], CORE)
        chars_before = starts - offsets[text_indices]
        chars_remaining = offsets[text_indices + 1] - starts
        positions = np.arange(-MARGIN, CORE + MARGIN)[:, None]
        symbols = encode_symbols(code_points, offsets)
        scores = np.empty((CORE, len(self.transitions), len(starts)), np.int16)
        for batch in np.array_split(
            np.arange(len(starts)), len(starts) // _WINDOWS_AT_ONCE + 1
        ):
            in_text = (positions >= -chars_before[batch]) & (
                positions < chars_remaining[batch]
            )
            emissions = self.emissions(
                np.where(
                    in_text,
                    symbols.take(starts[batch] + positions, mode="clip"),
                    ord(" "),
                )
            )
            core_emissions = emissions[MARGIN:-MARGIN].clip(
                -_HIGHEST_SCORE, _HIGHEST_SCORE, out=emissions[MARGIN:-MARGIN]
            )
            np.multiply(
                core_emissions,
                1 / _SCORE_UNIT,
                out=scores[:, :, batch[0] : batch[-1] + 1],
                casting="unsafe",
            )
        pad_steps, pad_cores = np.nonzero(np.arange(CORE)[:, None] >= chars_remaining)
        scores[pad_steps, 0, pad_cores] = 3 * _HIGHEST_SCORE / _SCORE_UNIT
        return scores, chars_before > 0, np.minimum(chars_remaining, CORE)

    def whole_transitions(self, span_penalty: float) -> np.ndarray:
        """Return the transitions quantized like ``core_scores``, minus ``span_penalty`` for those that begin a span."""
        return (
            (self.transitions - span_penalty * (np.arange(len(self.transitions)) % 2))
            / _SCORE_UNIT
        ).astype(np.int32)

    def tag(
        self, code_points: np.ndarray, offsets: np.ndarray, span_penalty: float = 0.0
    ) -> np.ndarray:
        """Tag every code point of the texts delimited by ``offsets``, using the Viterbi path of each whole text.

        :param span_penalty: the log-odds margin by which a span must outscore leaving its characters untagged.
        """
        if not len(code_points):
            return np.zeros(0, np.uint8)
        scores, is_continuation, lengths = self.core_scores(code_points, offsets)
        return viterbi_decode(
            scores, self.whole_transitions(span_penalty), is_continuation
        ).T[np.arange(CORE) < lengths[:, None]]
