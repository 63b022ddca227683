"""Simple-8b codec (Anh and Moffat, 2010), which packs as many token ids as fit into each 64-bit word.

A word has a selector in its top 4 bits and 60 bits of equal-width slots, least significant first.
Ids are encoded in blocks and no word spans two blocks, so a block can be decoded from its offset alone.
A slot stores its id plus one. Zero is an escape code: the id is read from a second stream in the
same format. This keeps a rare large id from widening the slots of its neighbours.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from topicloom.llm.kernels.ragged import lengths_to_offsets

BLOCK_IDS = 512

#: The smallest id that is escaped. Smaller ids fit at least four to a word.
ESCAPE_THRESHOLD = (1 << 15) - 1

#: Slots per word and bits per slot, for selectors 0 to 15.
SLOTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])


class EncodedBlocks(NamedTuple):
    """The main and escape streams, each with its block start offsets and a final end offset."""

    words: np.ndarray
    word_offsets: np.ndarray
    escapes: np.ndarray
    escape_offsets: np.ndarray


def encode(ids: np.ndarray) -> EncodedBlocks:
    """Encode unsigned 32-bit token ids."""
    block_offsets = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))
    escaped = np.flatnonzero(ids >= ESCAPE_THRESHOLD)
    values = ids + 1
    values[escaped] = 0
    return EncodedBlocks(
        *_pack(values, block_offsets),
        *_pack(
            ids[escaped] - ESCAPE_THRESHOLD, np.searchsorted(escaped, block_offsets)
        ),
    )


def decode(
    encoded: EncodedBlocks, first_block: int = 0, end_block: int = -1
) -> np.ndarray:
    """Decode the token ids in blocks ``[first_block, end_block)``. Defaults to all blocks."""
    ids = _unpack(
        encoded.words[
            encoded.word_offsets[first_block] : encoded.word_offsets[end_block]
        ]
    )
    escapes = _unpack(
        encoded.escapes[
            encoded.escape_offsets[first_block] : encoded.escape_offsets[end_block]
        ]
    )
    escaped = np.flatnonzero(ids == 0)
    ids -= 1
    ids[escaped] = escapes + ESCAPE_THRESHOLD
    return ids


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values starting at each position."""
    selectors = np.full(len(values), len(SLOTS) - 1, np.uint8)
    rolling_max, window = values, 1
    for slots, bits in zip(SLOTS[-2::-1].tolist(), BITS[-2::-1].tolist()):
        rolling_max = np.maximum(
            rolling_max[: window - slots], rolling_max[slots - window :]
        )
        window = slots
        fits = rolling_max < 1 << bits
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors


def _pack(
    values: np.ndarray, block_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack values greedily, vectorised across blocks. Return the words and each block's offset into them."""
    densest = _densest_selectors(values)
    densest_by_length = np.searchsorted(-SLOTS, -np.arange(BLOCK_IDS + 1)).astype(
        np.uint8
    )
    is_word_start = np.zeros(len(values), bool)
    positions = block_offsets[:-1]
    ends = block_offsets[1:]
    while (is_active := positions < ends).any():
        positions = positions[is_active]
        ends = ends[is_active]
        selectors = np.maximum(densest[positions], densest_by_length[ends - positions])
        is_word_start[positions], densest[positions] = True, selectors
        positions = positions + SLOTS[selectors]

    starts = np.flatnonzero(is_word_start)
    selectors = densest[starts]
    words = selectors.astype(np.uint64) << 60
    for selector in np.flatnonzero(np.bincount(selectors, minlength=len(BITS)) * BITS):
        word_indices = np.flatnonzero(selectors == selector)
        packed = words[word_indices]
        value_starts = starts[word_indices]
        for slot in range(SLOTS[selector]):
            packed |= values[slot:][value_starts].astype(np.uint64) << int(
                slot * BITS[selector]
            )
        words[word_indices] = packed
    return words, np.searchsorted(starts, block_offsets)


def _unpack(words: np.ndarray) -> np.ndarray:
    """Unpack words into values, batching words that share a selector."""
    selectors = (words >> 60).astype(np.uint8)
    offsets = lengths_to_offsets(SLOTS[selectors])
    values = np.zeros(offsets[-1], np.uint32)
    for selector in np.flatnonzero(np.bincount(selectors, minlength=len(BITS)) * BITS):
        word_indices = np.flatnonzero(selectors == selector)
        bits = int(BITS[selector])
        packed = words[word_indices]
        value_starts = offsets[word_indices]
        for slot in range(SLOTS[selector]):
            values[slot:][value_starts] = packed & ((1 << bits) - 1)
            packed >>= bits
    return values
