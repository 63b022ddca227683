"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across buckets of suffixes.

The sort order is stored as ranks: a suffix's rank is the number of suffixes known to be smaller.
Tied suffixes share a rank, and each step refines these groups in place.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from topicloom.llm.kernels.hashing import sliding_uint64
from topicloom.llm.kernels.ragged import run_offsets

SHALLOW_DEPTH = 16

_SYMBOL_BYTES = 8
_COMPARISON_BATCH_SIZE = 4096
_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])


def rank_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    shallow_depth: int = SHALLOW_DEPTH,
) -> np.ndarray:
    """Rank suffixes by bucket and then by their first ``depth`` bytes, which must lie within ``data``.

    Two suffixes share a rank if and only if their buckets and prefixes match. Sorting by rank gives the suffix array.
    """
    ranks = _rank_by_first_bytes(data, starts, buckets, depth)
    _multikey_quicksort(data, starts, ranks, min(shallow_depth, depth))
    _sort_by_blind_tries(data, starts, ranks, depth)
    return ranks


def _rank_by_first_bytes(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    keys = buckets.astype(np.int64)
    for byte_offset in range(min(depth, 2)):
        keys = keys << 8 | data[starts + byte_offset]
    order = np.argsort(keys)
    offsets = run_offsets(keys[order])
    ranks = np.empty(len(starts), np.int64)
    ranks[order] = np.repeat(offsets[:-1], np.diff(offsets))
    return ranks


def _find_tied_suffixes(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of suffixes with tied ranks, in random order, and their group IDs."""
    is_tied_rank = np.bincount(ranks) > 1
    tied = np.random.default_rng(0).permutation(np.flatnonzero(is_tied_rank[ranks]))
    return tied, (np.cumsum(is_tied_rank) - 1)[ranks[tied]]


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, ranks: np.ndarray, max_depth: int
) -> None:
    """Partition each group three ways around a pivot symbol; only the equal partition advances to the next symbol."""
    if max_depth < _SYMBOL_BYTES:
        return
    symbols = sliding_uint64(data)
    active, group_ids = _find_tied_suffixes(ranks)
    depths = np.zeros(group_ids.max(initial=-1) + 1, np.int64)
    while len(active):
        symbol = symbols[starts[active] + depths[group_ids]].byteswap()
        pivots = np.empty(len(depths), np.uint64)
        pivots[group_ids] = symbol
        pivot = pivots[group_ids]
        partition_ids = 3 * group_ids + (symbol >= pivot) + (symbol > pivot)
        sizes = np.bincount(partition_ids, minlength=3 * len(depths)).reshape(-1, 3)
        ranks[active] += (np.cumsum(sizes, axis=1) - sizes).ravel()[partition_ids]

        depths = (depths[:, None] + (0, _SYMBOL_BYTES, 0)).ravel()
        needs_split = (sizes.ravel() > 1) & (depths + _SYMBOL_BYTES <= max_depth)
        is_active = needs_split[partition_ids]
        active = active[is_active]
        group_ids = (np.cumsum(needs_split) - 1)[partition_ids[is_active]]
        depths = depths[needs_split]


def _sort_by_blind_tries(
    data: np.ndarray, starts: np.ndarray, ranks: np.ndarray, depth: int
) -> None:
    tied, group_ids = _find_tied_suffixes(ranks)
    if len(tied):
        ranks[tied] += _BlindTries(
            data, starts[tied], group_ids, depth
        ).smaller_in_group()


class _BlindTries:
    """One binary Patricia trie for each group of strings.

    A node stores only the bit position at which its two subtrees differ. A lookup therefore skips
    long common prefixes and needs a full comparison with only one leaf.
    ``links`` has one slot per root, followed by two per node. A slot holds either ``~string`` for a
    leaf or the index of a node's first slot, which also indexes that node's bit position in ``bits``.
    """

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, group_ids: np.ndarray, depth: int
    ) -> None:
        self.data = data
        self.starts = starts
        self.group = group_ids
        self.strings = sliding_window_view(data, depth)
        self.roots = self.used = int(group_ids.max()) + 1
        self.links = np.zeros(self.roots + 2 * len(starts), np.int64)
        self.bits = np.zeros_like(self.links)
        #: Maps each string to the leaf with the same value.
        self.leaf = np.arange(len(starts))

        self.links[group_ids] = ~self.leaf
        pending = np.flatnonzero(self.links[group_ids] != ~self.leaf)
        while len(pending):
            pending = self._insert(pending, 8 * depth)

    def _bit(self, string_ids: np.ndarray, bit_positions: np.ndarray) -> np.ndarray:
        return (
            self.data[self.starts[string_ids] + (bit_positions >> 3)]
            >> (7 - (bit_positions & 7))
            & 1
        )

    def _descend(self, string_ids: np.ndarray, bit_limits: np.ndarray) -> np.ndarray:
        """Return the slot each string reaches by branching on its bits at positions below ``bit_limits``."""
        slots = self.group[string_ids]
        active = np.arange(len(string_ids))
        while len(active):
            nodes = self.links[slots[active]]
            can_descend = (nodes >= 0) & (self.bits[nodes] < bit_limits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            slots[active] = nodes + self._bit(string_ids[active], self.bits[nodes])
        return slots

    def _first_difference(
        self, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> np.ndarray:
        """Return the position of the first differing bit for each pair of strings, or -1 if they are equal."""
        bit_positions = np.empty(len(left_ids), np.int64)
        for start in range(0, len(left_ids), _COMPARISON_BATCH_SIZE):
            batch = slice(start, start + _COMPARISON_BATCH_SIZE)
            left_starts = self.starts[left_ids[batch]]
            right_starts = self.starts[right_ids[batch]]
            byte_offsets = np.argmax(
                self.strings[left_starts] != self.strings[right_starts], axis=1
            )
            diff_bits = (
                self.data[left_starts + byte_offsets]
                ^ self.data[right_starts + byte_offsets]
            )
            bit_positions[batch] = np.where(
                diff_bits > 0, 8 * byte_offsets + _LEADING_ZEROS[diff_bits], -1
            )
        return bit_positions

    def _insert(self, string_ids: np.ndarray, length: int) -> np.ndarray:
        """Insert one string per target slot and return the conflicting strings to retry."""
        nearest = ~self.links[
            self._descend(string_ids, np.full(len(string_ids), length))
        ]
        bit_positions = self._first_difference(string_ids, nearest)
        self.leaf[string_ids[bit_positions < 0]] = nearest[bit_positions < 0]
        string_ids = string_ids[bit_positions >= 0]
        bit_positions = bit_positions[bit_positions >= 0]

        slots, selected = np.unique(
            self._descend(string_ids, bit_positions), return_index=True
        )
        nodes = self.used + 2 * np.arange(len(slots))
        branch = self._bit(string_ids[selected], bit_positions[selected])
        self.bits[nodes] = bit_positions[selected]
        self.links[nodes + branch] = ~string_ids[selected]
        self.links[nodes + 1 - branch] = self.links[slots]
        self.links[slots] = nodes
        self.used += 2 * len(slots)
        return np.delete(string_ids, selected)

    def smaller_in_group(self) -> np.ndarray:
        """For each string, count the lexicographically smaller strings in its group."""
        levels, slots = [], np.arange(self.roots)
        while len(slots := slots[self.links[slots] >= 0]):
            levels.append((slots, self.links[slots]))
            slots = np.concatenate([self.links[slots], self.links[slots] + 1])

        leaf_slots = np.flatnonzero(self.links < 0)
        slot_by_leaf = np.empty(len(self.leaf), np.int64)
        slot_by_leaf[~self.links[leaf_slots]] = leaf_slots
        subtree_sizes = np.bincount(slot_by_leaf[self.leaf], minlength=self.used)
        for slots, nodes in reversed(levels):
            subtree_sizes[slots] = subtree_sizes[nodes] + subtree_sizes[nodes + 1]
        rank_offsets = np.zeros(self.used, np.int64)
        for slots, nodes in levels:
            rank_offsets[nodes] = rank_offsets[slots]
            rank_offsets[nodes + 1] = rank_offsets[slots] + subtree_sizes[nodes]
        return rank_offsets[slot_by_leaf[self.leaf]]
