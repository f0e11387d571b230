"""Balanced bin packing using the largest differencing method of Karmarkar and Karp (1982)."""

from __future__ import annotations

import heapq
import math
from bisect import insort
from collections.abc import Sequence

# A bin is a (load, item indices) pair. A partial partition is a list of bins sorted by ascending
# load, with empty bins omitted.
Bin = tuple[int, list[int]]


def balance_bins(sizes: Sequence[int], num_bins: int) -> list[Bin]:
    """Partition items into at most ``num_bins`` bins of nearly equal load, sorted by ascending load.

    Each item starts as its own partial partition. The two with the greatest imbalance are merged,
    pairing the lightest bins of one with the heaviest bins of the other, until one partition remains.
    """
    heap = [(-size, index, [(size, [index])]) for index, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tie_break, first = heapq.heappop(heap)
        merged = _merge_partitions(first, heap[0][2], num_bins)
        min_load = merged[0][0] if len(merged) == num_bins else 0
        heapq.heapreplace(heap, (min_load - merged[-1][0], tie_break, merged))
    return heap[0][2] if heap else []


def pack_bins(
    sizes: Sequence[int], capacity: int, max_windows: float = math.inf
) -> list[Bin] | None:
    """Pack items no larger than ``capacity`` into balanced bins, adding bins until none is over capacity.

    The bin count grows in proportion to the largest overload. Return None if it exceeds ``max_windows``.
    """
    num_bins = math.ceil(sum(sizes) / capacity)
    while num_bins <= max_windows:
        bins = balance_bins(sizes, num_bins)
        if not bins or bins[-1][0] <= capacity:
            return bins
        num_bins = math.ceil(num_bins * bins[-1][0] / capacity)
    return None


def _merge_partitions(first: list[Bin], second: list[Bin], num_bins: int) -> list[Bin]:
    """Merge bins pairwise in opposite load order. Each side's heaviest bins pair with any empty ones and are unchanged."""
    longer, shorter = (first, second) if len(first) >= len(second) else (second, first)
    overlap = max(len(longer) + len(shorter) - num_bins, 0)
    pairs = zip(longer[:overlap], reversed(shorter[:overlap]), strict=True)
    merged = [
        (load + other_load, items + other_items)
        for (load, items), (other_load, other_items) in pairs
    ]
    del longer[:overlap]
    for new_bin in merged + shorter[overlap:]:
        insort(longer, new_bin)
    return longer
