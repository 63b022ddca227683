"""Bin packing by large-item matching, followed by best-fit decreasing."""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict

import numpy as np


def pack_bins(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin index and its offset within that bin.

    A bin holds at most two items larger than a third of its capacity, so packing them is a matching
    problem: the largest unmatched item opens a bin and is paired with the largest that still fits.
    The smaller items are then packed by best-fit decreasing, opening new bins as needed.
    """
    order = np.argsort(lengths, kind="stable").tolist()
    sizes = lengths.tolist()
    bins = np.empty(len(sizes), np.int64)
    offsets = np.empty(len(sizes), np.int64)
    bin_loads = []

    def assign_to_bin(item: int, bin_index: int) -> None:
        if bin_index == len(bin_loads):
            bin_loads.append(0)
        bins[item], offsets[item] = bin_index, bin_loads[bin_index]
        bin_loads[bin_index] += sizes[item]

    first_large = bisect_right(order, capacity // 3, key=sizes.__getitem__)
    small_items = order[:first_large]
    large_items = order[first_large:]
    while large_items:
        assign_to_bin(large_items.pop(), len(bin_loads))
        if num_fitting := bisect_right(
            large_items, capacity - bin_loads[-1], key=sizes.__getitem__
        ):
            assign_to_bin(large_items.pop(num_fitting - 1), len(bin_loads) - 1)

    free_space_index = _FreeSpaceIndex()
    for bin_index, load in enumerate(bin_loads):
        free_space_index.add(capacity - load, bin_index)
    for item in reversed(small_items):
        bin_index = free_space_index.take_tightest(sizes[item], default=len(bin_loads))
        assign_to_bin(item, bin_index)
        free_space_index.add(capacity - bin_loads[bin_index], bin_index)
    return bins, offsets


class _FreeSpaceIndex:
    """Index of bins by free space. Bit ``n`` of the bitmask is set if some bin has exactly ``n`` units free."""

    def __init__(self) -> None:
        self._bins: dict[int, list[int]] = defaultdict(list)
        self._rooms = 0

    def add(self, free_space: int, bin_index: int) -> None:
        self._bins[free_space].append(bin_index)
        self._rooms |= 1 << free_space

    def take_tightest(self, size: int, default: int) -> int:
        candidate_mask = self._rooms >> size
        if not candidate_mask:
            return default
        free_space = size + (candidate_mask & -candidate_mask).bit_length() - 1
        if len(self._bins[free_space]) == 1:
            self._rooms ^= 1 << free_space
        return self._bins[free_space].pop()
