"""64-bit hashes of byte spans and token windows. All arithmetic is modulo 2**64."""

from __future__ import annotations

import numpy as np

from topicloom.llm.kernels.ragged import lengths_to_offsets, concat_ranges

#: Odd multipliers for two independent polynomial hashes.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4D)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which each output bit depends on every input bit."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span. Spans may have any length."""
    windows = sliding_uint64(data)
    lengths = ends - starts
    hashes = mix64(
        windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    num_extra_limbs = (lengths[long_spans] - 1) >> 3
    span_ids = np.repeat(long_spans, num_extra_limbs)
    offsets = 8 * concat_ranges(1, num_extra_limbs)
    limbs = (
        windows[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(mix64(limbs) + offsets.astype(np.uint64)),
        lengths_to_offsets(num_extra_limbs)[:-1],
    )
    return mix64(hashes)


def rabin_karp(
    tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = BASES[0]
) -> np.ndarray:
    """Compute the polynomial rolling hash of each token window in constant time per window.

    Each hash is a difference of two prefix sums, normalised to the window's start with the modular inverse of the base.
    """
    prefix_sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(
        tokens * np.cumprod(np.full(len(tokens), base, np.uint64)), out=prefix_sums[1:]
    )
    inverse_powers = np.cumprod(np.full(len(tokens), pow(base, -1, 1 << 64), np.uint64))
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])
