"""Test sequence inference against brute force, and backpropagation against finite differences."""

from itertools import pairwise, product

import numpy as np
import pytest

from tillbook.llm.char_tagger import CORE, CharTagger, viterbi_decode
from tillbook.llm.learning import BLOCK_POSITIONS, ForwardBackward


def brute_force_path_scores(
    emissions: np.ndarray, transitions: np.ndarray
) -> dict[tuple[int, ...], float]:
    return {
        path: emissions[range(len(path)), path].sum()
        + sum(transitions[tag_pair] for tag_pair in pairwise(path))
        for path in product(range(len(transitions)), repeat=len(emissions))
    }


def test_marginals_match_brute_force_for_variable_length_sequences():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 0, 3, 4, 4, 9, 11])
    emissions = rng.normal(size=(11, 3))
    transitions = rng.normal(size=(3, 3))
    expected = np.zeros_like(emissions)
    for start, end in pairwise(np.unique(bounds)):
        for path, score in brute_force_path_scores(
            emissions[start:end], transitions
        ).items():
            expected[range(start, end), path] += np.exp(score)
    actual = ForwardBackward(emissions, transitions, bounds).marginals
    assert actual == pytest.approx(expected / expected.sum(axis=1, keepdims=True))


def test_blockwise_marginals_match_sequential_forward_backward():
    rng = np.random.default_rng(0)
    bounds = np.cumsum(
        [0, 4 * BLOCK_POSITIONS + 7, 0, BLOCK_POSITIONS, BLOCK_POSITIONS + 1, 3]
    )
    # Use weak emissions and strong self-transitions so that evidence propagates across blocks.
    emissions = rng.normal(0, 0.05, (bounds[-1], 3))
    transitions = rng.normal(size=(3, 3)) + 9 * np.eye(3)
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    non_start_positions = [
        position for position in range(bounds[-1]) if position not in bounds
    ]
    for position in non_start_positions:
        forward[position] += np.logaddexp.reduce(
            forward[position - 1] + transitions.T, axis=1
        )
    for position in reversed(non_start_positions):
        backward[position - 1] = np.logaddexp.reduce(
            transitions + emissions[position] + backward[position], axis=1
        )
    expected = np.exp(
        forward
        + backward
        - np.logaddexp.reduce(forward + backward, axis=1, keepdims=True)
    )
    assert ForwardBackward(emissions, transitions, bounds).marginals == pytest.approx(
        expected
    )


def test_marginals_are_numerically_stable_on_long_alternating_sequence():
    emissions = np.tile(np.array([[500, 0], [0, 500]], np.float32), (5000, 1))
    marginals = ForwardBackward(
        emissions, 9 * np.eye(2, dtype=np.float32), np.array([0, 10_000])
    ).marginals
    assert marginals.argmax(axis=1).tolist() == [0, 1] * 5000


@pytest.fixture
def tagger() -> CharTagger:
    """Return an untrained tagger with double-precision parameters."""
    tagger = CharTagger(3, seed=0)
    tagger.embedding, tagger.recurrent, tagger.output, _ = (
        array.astype(float) for array in tagger.parameters
    )
    tagger.transitions = np.random.default_rng(1).normal(size=(3, 3))
    return tagger


def test_gradients_match_finite_differences(tagger):
    symbols = np.array([[5, 9], [7, 5], [5, 1], [2, 3]])
    tags = np.array([[0, 1], [1, 2], [2, 0], [0, 0]])

    def compute_loss() -> float:
        scores = [
            brute_force_path_scores(window, tagger.transitions)
            for window in tagger.emissions(symbols).transpose(2, 0, 1)
        ]
        return sum(
            np.logaddexp.reduce([*paths.values()]) - paths[tuple(gold)]
            for paths, gold in zip(scores, tags.T)
        )

    for parameter, gradient in zip(tagger.parameters, tagger.gradients(symbols, tags)):
        delta = 1e-7 * np.random.default_rng(2).normal(size=parameter.shape)
        base_loss = compute_loss()
        parameter += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )
        parameter -= delta


def reference_viterbi(scores: np.ndarray, transitions: np.ndarray) -> list[int]:
    """Decode the whole sequence in one pass, assuming tag 0 before its start and after its end."""
    trellis = [transitions[0] + scores[0]]
    for row in scores[1:]:
        trellis.append((trellis[-1][:, None] + transitions).max(axis=0) + row)
    path = [0]
    for step_scores in reversed(trellis):
        path.append(int((step_scores + transitions[:, path[-1]]).argmax()))
    return path[:0:-1]


def test_viterbi_finds_the_best_path():
    rng = np.random.default_rng(3)
    scores = rng.integers(-999, 999, (5, 3, 8))
    transitions = rng.integers(-999, 999, (3, 3), np.int32)
    decoded = viterbi_decode(scores, transitions, np.zeros(8, bool))
    for core_scores, path in zip(scores.transpose(2, 0, 1), decoded.T):
        path_scores = brute_force_path_scores(core_scores, transitions)
        totals = {
            tags: transitions[0, tags[0]] + score + transitions[tags[-1], 0]
            for tags, score in path_scores.items()
        }
        assert tuple(path) == max(totals, key=totals.get)


@pytest.mark.parametrize("stickiness", [0, 30, 3000])
def test_windowed_viterbi_matches_single_pass_even_when_paths_never_merge(stickiness):
    rng = np.random.default_rng(stickiness)
    scores = rng.integers(-9, 9, (20, 4, 30))
    transitions = rng.integers(-9, 9, (4, 4), np.int32) + stickiness * np.eye(
        4, dtype=np.int32
    )
    bounds = [0, 1, 18, 20, 30]
    decoded = viterbi_decode(scores, transitions, ~np.isin(np.arange(30), bounds))
    for start, end in pairwise(bounds):
        sequence_scores = scores[:, :, start:end].transpose(2, 0, 1).reshape(-1, 4)
        assert decoded[:, start:end].T.ravel().tolist() == reference_viterbi(
            sequence_scores, transitions
        )


def test_multi_window_text_decodes_to_best_valid_path():
    tagger = CharTagger(5, seed=1)
    bounds = np.cumsum([0, 3 * CORE + 5, 0, 1, CORE])
    code_points = np.random.default_rng(0).integers(32, 1200, bounds[-1], np.uint32)
    scores, _, lengths = tagger.core_scores(code_points, bounds)
    char_scores = scores.transpose(2, 0, 1)[np.arange(CORE) < lengths[:, None]]
    tags = tagger.tag(code_points, bounds)
    assert {0, 1, 2} < set(tags)
    for start, end in pairwise(np.unique(bounds)):
        path = tags[start:end].tolist()
        assert path == reference_viterbi(
            char_scores[start:end], tagger.whole_transitions(0)
        )
        assert all(
            prev_tag in (tag - 1, tag)
            for prev_tag, tag in pairwise([0, *path])
            if tag in (2, 4)
        )
