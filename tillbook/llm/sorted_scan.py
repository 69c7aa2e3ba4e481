"""Find words at edit distance 1 in sorted lists, using banded dynamic programming with prefix reuse.

The edit distance matrix between a query word and a list entry has one row per character of the entry. With a maximum
distance of 1, only the three cells around the diagonal matter. Rows for a prefix shared with the next entry are reused.
Once every cell in a row exceeds 1, all entries with that prefix are pruned.
Each query word has its own cursor, and all cursors advance together in vectorized NumPy operations.
"""

import numpy as np

# Right-pads a row of code points; never a valid code point itself.
PADDING = -1

_FIRST_ROW = np.array([2, 0, 1], np.uint8)


def _shared_prefix_lengths(
    code_points: np.ndarray, is_list_start: np.ndarray
) -> np.ndarray:
    """Return each entry's longest common prefix (LCP) length with the previous entry in its list, plus a zero sentinel."""
    mismatches = code_points != np.roll(code_points, 1, axis=0)
    return np.append(np.where(is_list_start, 0, mismatches.argmax(axis=1)), 0)


def _find_range_ends(lcp: np.ndarray, num_columns: int) -> np.ndarray:
    """For each entry and column, return the index of the next entry that differs from it at or before that column."""
    indices = np.arange(len(lcp))[:, None]
    boundaries = np.where(lcp[:, None] <= np.arange(num_columns), indices, len(lcp))
    return np.minimum.accumulate(boundaries[::-1])[::-1][1:]


def find_one_edit_links(
    code_points: np.ndarray, is_list_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Pair each short word with the entries in its list at an edit distance of exactly 1.

    :param code_points: one row per entry. A long word fills its row; a short word has at least one character and
        ends in a single ``PADDING``. The entries in each list must be distinct and sorted.
    :param is_list_start: whether each entry is the first in its list.
    :return: the short word indices, the matching entry indices, and the number of matrix rows computed.
    """
    width = code_points.shape[1] - 1
    lengths = width + (code_points[:, -1] != PADDING)
    lcp = _shared_prefix_lengths(code_points, is_list_start)
    range_ends = _find_range_ends(lcp, width + 1)
    list_offsets = np.append(np.flatnonzero(is_list_start), len(code_points))
    list_ids = np.cumsum(is_list_start) - 1
    query = np.flatnonzero((lengths == width) & (np.diff(list_offsets)[list_ids] > 1))
    cursor = list_offsets[list_ids[query]]
    end = list_offsets[list_ids[query] + 1]
    depth = np.zeros_like(query)
    query_chars = np.pad(code_points, [(0, 0), (1, 1)], constant_values=PADDING)
    dp_rows = np.tile(_FIRST_ROW[:, None], query_chars.size)
    links = [np.zeros((2, 0), np.int64)]
    rows_computed = 0
    while len(query):
        char = code_points[cursor, depth]
        flat_index = query * query_chars.shape[1] + depth
        left, diag, right = dp_rows.take(flat_index, axis=1)
        left = np.minimum(left + (query_chars.take(flat_index) != char), diag + 1)
        diag = np.minimum(
            diag + (query_chars.take(flat_index + 1) != char),
            np.minimum(right, left) + 1,
        )
        right = np.minimum(right + (query_chars.take(flat_index + 2) != char), diag + 1)
        dp_rows[:, flat_index + 1] = left, diag, right
        rows_computed += len(query)

        is_entry_end = depth + 1 == lengths[cursor]
        is_pruned = np.minimum(np.minimum(left, right), diag) > 1
        is_match = is_entry_end & (np.where(depth < width, diag, left) == 1)
        links.append(np.stack([query[is_match], cursor[is_match]]))
        cursor = np.where(is_pruned, range_ends[cursor, depth], cursor + is_entry_end)
        depth = np.where(is_pruned | is_entry_end, lcp[cursor], depth + 1)
        is_active = cursor < end
        query = query[is_active]
        cursor = cursor[is_active]
        end = end[is_active]
        depth = depth[is_active]
    query_indices, entry_indices = np.concatenate(links, axis=1)
    return query_indices, entry_indices, rows_computed
