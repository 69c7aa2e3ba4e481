"""Coalesce sparse values into a few ranges that a Parquet reader can check against its min/max statistics."""

import heapq
from collections.abc import Iterable
from itertools import pairwise

MAX_RANGES = 32
# Only split at gaps wider than 1 / RESOLUTION of the total span; narrower ones do not justify an extra range.
RESOLUTION = 1024


def coalesce_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge disjoint ranges into at most ``MAX_RANGES``, splitting at the widest gaps. Bounds are inclusive."""
    sorted_ranges = sorted(ranges)
    if not sorted_ranges:
        return []
    gap_threshold = max((sorted_ranges[-1][1] - sorted_ranges[0][0]) // RESOLUTION, 1)
    gaps = [
        (start - end, index)
        for index, ((_, end), (start, _)) in enumerate(pairwise(sorted_ranges), 1)
    ]
    splits = sorted(
        index
        for width, index in heapq.nlargest(MAX_RANGES - 1, gaps)
        if width > gap_threshold
    )
    return [
        (sorted_ranges[lo][0], sorted_ranges[hi - 1][1])
        for lo, hi in pairwise([0, *splits, len(sorted_ranges)])
    ]
