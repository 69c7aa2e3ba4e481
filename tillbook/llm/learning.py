"""Linear-chain CRF inference and the Adam optimizer, shared by the two sequence taggers."""

from collections.abc import Sequence

import numpy as np

from tillbook.llm.batches import split_ranges

BLOCK_POSITIONS = 256

# Floor on log-scores, so that no label has zero probability and the scaled recursion does not underflow.
_MIN_SCORE = -30.0


class Adam:
    """Adam optimizer that updates the given parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._parameters = parameters
        self._means = [np.zeros_like(parameter) for parameter in parameters]
        self._squares = [np.zeros_like(parameter) for parameter in parameters]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        step_size = (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for parameter, first_moment, second_moment, gradient in zip(
            self._parameters, self._means, self._squares, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / (matrix @ np.ones((matrix.shape[1], 1), matrix.dtype))


def _compute_incoming_messages(
    evidence: np.ndarray,
    transition_matrix: np.ndarray,
    starts: np.ndarray,
    continuation_blocks: np.ndarray,
) -> np.ndarray:
    """Compute the incoming message of each block. ``continuation_blocks`` continue the previous block's sequence.

    A full block acts on a message as a single transfer matrix. These matrices are computed for all blocks at once,
    so a sequence takes one step per block rather than one per position.
    """
    num_labels = len(transition_matrix)
    incoming = np.ones((len(starts), num_labels), evidence.dtype)
    transfers = np.tile(
        np.eye(num_labels, dtype=evidence.dtype), (len(continuation_blocks), 1, 1)
    )
    for offset in range(BLOCK_POSITIONS if len(continuation_blocks) else 0):
        weighted = (
            transfers
            * evidence.take(starts[continuation_blocks - 1] + offset, axis=0)[:, None]
        )
        transfers = _normalize_rows(
            (weighted.reshape(-1, num_labels) @ transition_matrix).reshape(
                len(continuation_blocks), -1
            )
        ).reshape(transfers.shape)
    for block, transfer in zip(continuation_blocks.tolist(), transfers):
        message = incoming[block - 1] @ transfer
        incoming[block] = message / message.sum()
    return incoming


def _compute_messages(
    evidence: np.ndarray, transition_matrix: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute the forward message into each position. Step t processes position t of every block."""
    sequence_ids, starts = split_ranges(offsets[:-1], offsets[1:], BLOCK_POSITIONS)
    lengths = np.diff(starts, append=len(evidence))
    longest_first = np.argsort(-lengths, kind="stable")
    message = _compute_incoming_messages(
        evidence,
        transition_matrix,
        starts,
        np.flatnonzero(starts > offsets[sequence_ids]),
    )[longest_first]
    starts = starts[longest_first]
    messages = np.empty_like(evidence)
    for step, num_active in enumerate(
        (len(lengths) - np.cumsum(np.bincount(lengths))[:-1]).tolist()
    ):
        positions = starts[:num_active] + step
        messages[positions] = message[:num_active]
        message = _normalize_rows(
            (message[:num_active] * evidence.take(positions, axis=0))
            @ transition_matrix
        )
    return messages


class ForwardBackward:
    """Exact label posteriors of a linear-chain conditional random field, for a batch of variable-length sequences.

    :param emissions: label scores, with one row per position of the concatenated sequences.
    :param transitions: transition scores, indexed by previous label (row) and next label (column).
    :param offsets: the boundaries of the sequences in ``emissions``.
    :ivar marginals: label probabilities, with one row per position.
    """

    def __init__(
        self, emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
    ):
        row_max = np.ascontiguousarray(emissions.T).max(axis=0)[:, None]
        self._evidence = np.exp(np.maximum(emissions - row_max, _MIN_SCORE))
        self._moves = np.exp(np.maximum(transitions - transitions.max(), _MIN_SCORE))
        self._bounds = offsets
        self._from_left = _compute_messages(self._evidence, self._moves, offsets)
        reversed_evidence, reversed_transitions = map(
            np.ascontiguousarray, (self._evidence[::-1], self._moves.T)
        )
        self._from_right = _compute_messages(
            reversed_evidence, reversed_transitions, offsets[-1] - offsets[::-1]
        )[::-1]
        self.marginals = _normalize_rows(
            self._from_left * self._evidence * self._from_right
        )

    def gradients(self, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the labels' negative log-likelihood with respect to emissions and transitions."""
        one_hot = np.eye(len(self._moves), dtype=self.marginals.dtype)[labels]
        non_initial = np.setdiff1d(
            np.arange(len(labels)), self._bounds, assume_unique=True
        )
        alpha = _normalize_rows(self._from_left * self._evidence).take(
            non_initial - 1, axis=0
        )
        beta = _normalize_rows(self._from_right * self._evidence).take(
            non_initial, axis=0
        )
        normalizers = np.einsum("ij,ij->i", alpha @ self._moves, beta)[:, None]
        expected_transitions = self._moves * ((alpha / normalizers).T @ beta)
        observed_transitions = one_hot.take(non_initial - 1, axis=0).T @ one_hot.take(
            non_initial, axis=0
        )
        return self.marginals - one_hot, expected_transitions - observed_transitions
