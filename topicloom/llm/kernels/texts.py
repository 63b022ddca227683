"""Text batches stored as contiguous UTF-8 bytes, and their word spans."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicloom.llm.kernels.hashing import hash_spans
from topicloom.llm.kernels.ragged import lengths_to_offsets, run_offsets

SLICE_BYTES = 1 << 20


def iter_bounded_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``size`` bytes, not counting each slice's last text. Texts are never split."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    return (
        slice(start, end)
        for start, end in pairwise(run_offsets(byte_offsets // size).tolist())
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of ``column`` to bound the memory used by derived arrays."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_bounded_slices(batch[column], size)
    )


class WordSpans(NamedTuple):
    """Byte spans of the words in a batch. ``offsets`` delimits the words of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)


class TextBatch(NamedTuple):
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBatch:
        """Build a batch from an Arrow string or binary array. Nulls are treated as empty texts."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.BinaryArray:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def lowered(self) -> TextBatch:
        """Return a copy with ASCII letters lower-cased and all other bytes unchanged."""
        is_upper = self.data - ord("A") < 26
        return self._replace(data=self.data + is_upper.view(np.uint8) * 32)

    def words(self, word_bytes: np.ndarray | None = None) -> WordSpans:
        """Find runs of bytes allowed by the 256-entry ``word_bytes`` mask. By default, split on ASCII whitespace."""
        in_word = (
            (self.data != 32) & (self.data - 9 > 4)
            if word_bytes is None
            else word_bytes[self.data]
        )
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return WordSpans(self.data, starts, ends, np.searchsorted(starts, self.offsets))

    def without(self, starts: np.ndarray, ends: np.ndarray) -> TextBatch:
        """Return a copy with the byte spans removed. Spans must be sorted, disjoint and each within one text."""
        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        removed_before = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return self._replace(
            data=self.data[keep_mask], offsets=self.offsets - removed_before
        )
