"""Minimizers: the anchor of each byte window is its substring with the smallest hash.

Identical windows have identical anchors, and adjacent windows usually share an anchor.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from topicloom.llm.kernels.hashing import BASES, sliding_uint64, mix64
from topicloom.llm.kernels.ragged import run_offsets
from topicloom.llm.kernels.texts import TextBatch

_BLOCK_SIZE = 1 << 15
_POSITION_BITS = 24


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows with the same anchor. ``hits`` counts the anchor positions in each run."""

    text: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    hits: np.ndarray


def _widen_windows(
    values: np.ndarray,
    width: int,
    target_width: int,
    combine: Callable[..., np.ndarray],
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` positions by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    combined = left >> 29
    combined ^= left
    combined *= BASES[1]
    combined += right
    return combined


def _find_anchors(
    data: np.ndarray, window_size: int, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window indices where the anchor changes, with each new anchor's position and hash."""
    prefix_length = min(length, 8)
    prefixes = sliding_uint64(data)[: len(data) - prefix_length + 1] & (
        (1 << 8 * prefix_length) - 1
    )
    hashes = _widen_windows(prefixes * BASES[0], prefix_length, length, _combine_hashes)
    # Pack the position into the low bits so that hash ties resolve to the leftmost occurrence.
    packed = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    minimizers = _widen_windows(packed, 1, window_size - length + 1, np.minimum)
    change_points = run_offsets(minimizers)[:-1]
    positions = (minimizers[change_points] & ((1 << _POSITION_BITS) - 1)).astype(
        np.int64
    )
    return change_points, positions, mix64(hashes[positions]).view(np.int64)


def find_anchor_runs(texts: TextBatch, window_size: int, length: int) -> AnchorRuns:
    """Group each text's windows into runs by their ``length``-byte anchor. Texts must be at least one window long."""
    blocks = []
    for start in range(0, len(texts.data) - window_size + 1, _BLOCK_SIZE):
        change_points, positions, hashes = _find_anchors(
            texts.data[start : start + _BLOCK_SIZE + window_size - 1],
            window_size,
            length,
        )
        blocks.append((change_points + start, positions + start, hashes))
    change_points, positions, hashes = map(np.concatenate, zip(*blocks))
    unique_indices = run_offsets(positions)[:-1]
    change_points = change_points[unique_indices]
    hashes = hashes[unique_indices]

    # Drop windows that cross a text boundary.
    limits = texts.offsets[1:] - window_size + 1
    boundaries = np.union1d(change_points, np.concatenate([texts.offsets[:-1], limits]))
    text_indices = np.searchsorted(texts.offsets, boundaries[:-1], "right") - 1
    is_in_bounds = boundaries[:-1] < limits[text_indices]
    text_indices = text_indices[is_in_bounds]
    starts = boundaries[:-1][is_in_bounds]
    ends = boundaries[1:][is_in_bounds]
    anchors = hashes[np.searchsorted(change_points, starts, "right") - 1]

    offsets = run_offsets(text_indices, anchors)
    first, last = offsets[:-1], offsets[1:] - 1
    text_indices = text_indices[first]
    starts = starts[first]
    return AnchorRuns(
        text_indices,
        starts - texts.offsets[text_indices],
        ends[last] - starts,
        anchors[first],
        np.diff(offsets),
    )
