"""Batch tokenization with a word-level cache, to avoid re-encoding repeated words."""

from __future__ import annotations

import os
from itertools import chain, product

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer

from topicloom.llm.kernels.hashing import hash_spans
from topicloom.llm.kernels.ragged import lengths_to_offsets, concat_ranges
from topicloom.llm.kernels.texts import TextBatch

CACHE_SLOTS = 1 << 22
CACHE_IDS = 1 << 24

_WORDS_PER_CALL = 256

# A Unicode noncharacter that delimits words when many are encoded in one call.
_SEPARATOR = "\ufdd0"

# UTF-8 lead bytes of all characters that may be whitespace.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


def _build_byte_mask(members: bytes | list[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


def _build_probe_texts(special_tokens: list[str]) -> list[str]:
    fragments = [
        "word",
        "It's",
        "'s",
        "42",
        "a.b,",
        "é",
        "e\u0301",
        "\u0301",
        "ΟΣ",
        "中",
        "...",
        "",
        *special_tokens,
    ]
    separators = [" ", "  ", "\n", "\n\n", " \n ", "\r\n", "\t", " \u00a0", ". ", ",\n"]
    return [
        f"{left}{separator}{right}"
        for left, separator, right in product(fragments, separators, fragments)
    ]


class Encoder:
    """Caching encoder that produces the same IDs as tokenizing whole texts without adding special tokens.

    Texts are split at word boundaries, and each word's token IDs are looked up by hash in a fixed-size cache.
    Falls back to whole-text encoding if probe texts show that splitting changes the tokenizer's output.
    """

    def __init__(self, definition: str, literal_specials: bool) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._plain = Tokenizer.from_str(definition)
        self._joined = Tokenizer.from_str(definition)
        for tokenizer in (self._plain, self._joined):
            tokenizer.no_padding()
            tokenizer.no_truncation()
            tokenizer.encode_special_tokens = literal_specials
        self._joined.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._separator_id = self._joined.token_to_id(_SEPARATOR)

        added_tokens = [
            token.content for token in self._plain.get_added_tokens_decoder().values()
        ]
        self._opens_word = ~_build_byte_mask(
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in added_tokens)]
        )
        self._slots = np.zeros(
            CACHE_SLOTS,
            [("hash", np.uint64), ("start", np.int32), ("length", np.int32)],
        )
        self._pool = np.empty(CACHE_IDS, np.uint32)
        self._used = 0

        probes = _build_probe_texts(added_tokens[:2])
        self._may_cut = all(
            map(
                np.array_equal,
                self._by_words(TextBatch.of(pa.array(probes))),
                self._one_by_one(probes),
            )
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token IDs and per-text offsets, appending ``end_id`` to each text. Nulls are treated as empty."""
        if self._may_cut:
            ids, offsets = self._by_words(TextBatch.of(texts))
        else:
            ids, offsets = self._one_by_one(texts.fill_null("").to_pylist())
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _borders(self, texts: TextBatch) -> np.ndarray:
        """Return the byte offsets at which to split texts into words.

        Split before a space or around a newline that precedes a word, and before a period or comma that follows one.
        """
        data = texts.data
        is_boundary = np.zeros(len(data) + 1, bool)
        whitespace_offsets = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        is_boundary[texts.offsets] = True
        whitespace_offsets = whitespace_offsets[
            self._opens_word[data[whitespace_offsets + 1]]
            & ~is_boundary[whitespace_offsets + 1]
        ]
        is_boundary[whitespace_offsets] = True
        is_boundary[whitespace_offsets[data[whitespace_offsets] == ord("\n")] + 1] = (
            True
        )
        is_boundary[1:-1] |= (data[:-1] - ord("a") < 26) & (
            (data[1:] == ord(".")) | (data[1:] == ord(","))
        )
        return np.flatnonzero(is_boundary)

    def _by_words(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        boundaries = self._borders(texts)
        hashes = hash_spans(texts.data, boundaries[:-1], boundaries[1:])
        if self._used > CACHE_IDS // 2:
            self._slots["hash"], self._used = 0, 0
        slots = (hashes % CACHE_SLOTS).astype(np.int64)
        entries = self._slots.take(slots)

        cache_misses = np.flatnonzero(entries["hash"] != hashes)
        _, first_indices, inverse_indices = np.unique(
            hashes[cache_misses], return_index=True, return_inverse=True
        )
        unique_misses = cache_misses[first_indices]
        ids, offsets = self._together(
            TextBatch(texts.data, boundaries)
            .to_arrow()
            .take(unique_misses)
            .cast(pa.string())
            .tolist()
        )
        new_entries = np.empty(len(unique_misses), self._slots.dtype)
        new_entries["hash"], new_entries["length"] = hashes[unique_misses], np.diff(
            offsets
        )
        new_entries["start"] = self._keep(ids) + offsets[:-1]
        self._slots[slots[unique_misses]], entries[cache_misses] = (
            new_entries,
            new_entries[inverse_indices],
        )

        lengths = entries["length"].astype(np.int64)
        first_word_indices = np.searchsorted(boundaries, texts.offsets)
        return (
            self._pool[concat_ranges(entries["start"], lengths)],
            lengths_to_offsets(lengths)[first_word_indices],
        )

    def _keep(self, ids: np.ndarray) -> int:
        """Append token IDs to the pool and return their start offset."""
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._pool):
            self._pool = np.resize(self._pool, self._used)
        self._pool[start : self._used] = ids
        return start

    def _together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode many words per tokenizer call, at half the cost of encoding them individually."""
        chunks = (
            _SEPARATOR.join(words[start : start + _WORDS_PER_CALL]) + _SEPARATOR
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        encoded = (
            self._joined.encode_batch_fast([chunk], add_special_tokens=False)[0].ids
            for chunk in chunks
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        separator_positions = np.flatnonzero(ids == self._separator_id)
        if len(separator_positions) != len(words):
            return self._one_by_one(words)
        return np.delete(ids, separator_positions), np.append(
            0, separator_positions - np.arange(len(separator_positions))
        )

    def _one_by_one(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self._plain.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), lengths_to_offsets(
            list(map(len, encoded))
        )
