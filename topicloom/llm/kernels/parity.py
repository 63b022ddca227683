"""Shingle sets and their parity sketches.

Each shingle flips the bit indexed by its hash. A shingle shared by two sets flips the same bit in
both, so the Hamming distance between sketches never exceeds the size of the sets' symmetric difference.
A full-width sketch has one bit per possible hash and is stored sparsely as the indices of its set
bits. XOR-folding it down to a few 64-bit words preserves the bound.
"""

from __future__ import annotations

import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from topicloom.llm.kernels.hashing import mix64, rabin_karp
from topicloom.llm.kernels.ragged import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from topicloom.llm.kernels.texts import TextBatch

SKETCH_WORDS = 64

_BITS_PER_DIFFERENCE = 16
_MIN_BITS = 256


class ShingleSets(NamedTuple):
    """The distinct shingle hashes of each text, in ascending order."""

    hashes: np.ndarray
    offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


class SketchBlocks(NamedTuple):
    """Blocking keys of sketches. Within a band, a set shares at least ``needed`` keys with each similar set."""

    keys: np.ndarray
    owner: np.ndarray
    band: np.ndarray
    needed: np.ndarray


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash each text's shingles of ``width`` lower-cased words. A shorter text yields one shingle, if it has any words."""
    words = TextBatch.of(texts).lowered().words()
    lengths = np.minimum(words.counts(), width)
    counts = np.where(lengths > 0, words.counts() - lengths + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    hashes = rabin_karp(words.hashes(), starts, starts + np.repeat(lengths, counts))
    offsets = lengths_to_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    unique_indices = run_offsets(parent_indices(counts), hashes)[:-1]
    return ShingleSets(hashes[unique_indices], np.searchsorted(unique_indices, offsets))


def compute_size_bands(threshold: Fraction) -> np.ndarray:
    """Return the maximum set size of each band, chosen so that similar sets fall in the same or adjacent bands."""
    upper_bounds = [1]
    while upper_bounds[-1] < 1 << 31:
        upper_bounds.append(
            math.ceil(upper_bounds[-1] * max(1 / threshold**2, Fraction(6, 5)))
        )
    return np.array(upper_bounds)


def build_sketch_blocks(
    sets: ShingleSets, threshold: Fraction, upper_bounds: np.ndarray
) -> SketchBlocks:
    """Partition each full-width sketch into blocks, once per band that may contain a smaller similar set.

    Similar sets differ in at most ``max_distance`` bits and a band has twice as many blocks, so by the
    pigeonhole principle the remaining blocks match. Empty blocks get no key, since all sets would collide
    on it. The few sets that could differ in all their non-empty blocks share one fallback key per band.
    """
    non_empty = np.flatnonzero(sets.sizes())
    sizes = sets.sizes()[non_empty]
    min_band = np.searchsorted(
        upper_bounds, -(-sizes * threshold.numerator // threshold.denominator)
    )
    num_bands = np.searchsorted(upper_bounds, sizes) - min_band + 1
    set_ids = np.repeat(non_empty, num_bands)
    bands = concat_ranges(min_band, num_bands)
    sizes = np.repeat(sizes, num_bands)

    def max_distance(smaller_size: np.ndarray) -> np.ndarray:
        return (
            smaller_size
            * (threshold.denominator - threshold.numerator)
            // threshold.numerator
        )

    hashes = sets.hashes[concat_ranges(sets.offsets[set_ids], sizes)]
    rows = parent_indices(sizes)
    block_ids = (hashes >> 32) * np.repeat(
        2 * max_distance(upper_bounds[bands]) + 8, sizes
    ).astype(np.uint64) >> 32
    block_starts = run_offsets(rows, block_ids)[:-1]
    block_hashes = np.bitwise_xor.reduceat(hashes, block_starts)
    rows = rows[block_starts]

    min_matches = np.bincount(rows, minlength=len(set_ids)) - max_distance(
        np.minimum(sizes, upper_bounds[bands])
    )
    fallback_rows = np.flatnonzero(min_matches < 1)
    block_hashes = np.append(block_hashes, np.zeros(len(fallback_rows), np.uint64))
    rows = np.append(rows, fallback_rows)
    return SketchBlocks(
        block_hashes ^ mix64(bands + 1)[rows],
        set_ids[rows],
        bands[rows],
        np.maximum(min_matches, 1)[rows],
    )


def build_folded_sketches(sets: ShingleSets) -> np.ndarray:
    """Return the XOR-folded sketches, one row of ``SKETCH_WORDS`` 64-bit words per set."""
    sketches = np.zeros((len(sets.sizes()), SKETCH_WORDS), np.uint64)
    word_indices = parent_indices(sets.sizes()) * SKETCH_WORDS + (
        (sets.hashes >> 6) % SKETCH_WORDS
    ).astype(np.int64)
    np.bitwise_xor.at(sketches.ravel(), word_indices, 1 << (sets.hashes & 63))
    return sketches


def hamming_margins(
    left: np.ndarray,
    left_sizes: np.ndarray,
    right: np.ndarray,
    right_sizes: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Return the allowed distance minus the observed distance for each sketch pair. A negative margin rules out a match."""
    size_sums = left_sizes[:, None] + right_sizes
    max_distances = (
        size_sums
        * (threshold.denominator - threshold.numerator)
        // (threshold.denominator + threshold.numerator)
    )
    # Narrower sketches suffice for small distances, so keep folding until set bits would start to collide.
    while 64 * (half := left.shape[1] // 2) >= max(
        _BITS_PER_DIFFERENCE * max_distances.max(), _MIN_BITS
    ):
        left = left[:, :half] ^ left[:, half:]
        right = right[:, :half] ^ right[:, half:]
    distances = np.zeros(max_distances.shape, np.int32)
    for left_words, right_words in zip(left.T, right.T.copy()):
        distances += np.bitwise_count(left_words[:, None] ^ right_words)
    return max_distances - np.maximum(
        distances, np.abs(left_sizes[:, None] - right_sizes)
    )
