"""Tests for the cached encoder, Simple-8b token files and sequence packing, with the tokenizer as the reference."""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    create_documents_df,
    sort_rows,
    generate_text,
    rows,
    load_documents,
)
from topicloom.llm import queries, token_files
from topicloom.llm.kernels import encoder, simple8b
from topicloom.llm.kernels.bins import pack_bins
from topicloom.llm.packing import assemble_sequences, pack_documents
from topicloom.llm.tokenizing import Vocabulary

BYTES = Vocabulary.named("byte_bpe_50k.json", end_id=2)
WORDS = Vocabulary.named("word_bpe_49k.json", end_id=0)
FRAGMENTS = [
    *"ab Z9 .,'\n\n\t\r\x1c\x85\xa0\u2003\u3000\u0301éΣİ中😀\ufdd0<",
    "'s",
    "word",
    "  ",
    "<|endoftext|>",
]


@cache
def tokenizer(vocabulary: Vocabulary) -> Tokenizer:
    return Tokenizer.from_file(vocabulary.path)


@cache
def cached_encoder(vocabulary: Vocabulary) -> encoder.Encoder:
    return encoder.Encoder(
        Path(vocabulary.path).read_text(encoding="utf-8"), literal_specials=False
    )


@cache
def ids_of(vocabulary: Vocabulary, text: str | None) -> bytes:
    ids = tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, vocabulary.end_id], "<u4").tobytes()


@pytest.mark.parametrize("vocabulary", [BYTES, WORDS])
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=9,
    )
)
def test_splitting_and_caching_preserve_token_ids(vocabulary, texts):
    ids, offsets = cached_encoder(vocabulary).encode(
        pa.array(texts, pa.string()), vocabulary.end_id
    )
    assert [part.tobytes() for part in np.split(ids, offsets[1:-1])] == [
        ids_of(vocabulary, text) for text in texts
    ]


def test_cache_resets_when_full(monkeypatch):
    monkeypatch.setattr(encoder, "CACHE_SLOTS", 64)
    monkeypatch.setattr(encoder, "CACHE_IDS", 2000)
    small_cache_encoder = cached_encoder.__wrapped__(BYTES)
    for text in (generate_text(seed, 40 * seed, 900) for seed in range(30)):
        assert small_cache_encoder.encode(pa.array([text]), BYTES.end_id)[
            0
        ].tobytes() == ids_of(BYTES, text)


def test_encoder_skips_splitting_for_split_sensitive_tokenizer():
    prefix_tokenizer = Tokenizer.from_file(BYTES.path)
    (
        prefix_tokenizer.pre_tokenizer.add_prefix_space,
        prefix_tokenizer.encode_special_tokens,
    ) = (True, True)
    text = "One line.\nAnother, <|endoftext|>"
    ids, _ = encoder.Encoder(prefix_tokenizer.to_str(), literal_specials=True).encode(
        pa.array([text]), 0
    )
    assert ids.tolist() == [*prefix_tokenizer.encode(text).ids, 0]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 32), st.integers(0, 700), st.booleans()), max_size=6
    )
)
def test_simple8b_round_trips_full_array_and_each_block(runs):
    rng = np.random.default_rng(0)
    parts = [
        np.full(n, 2**bits - 1) if is_constant else rng.integers(0, 2**bits, n)
        for bits, n, is_constant in runs
    ]
    ids = np.concatenate([[], *parts]).astype(np.uint32)
    encoded = simple8b.encode(ids)
    assert simple8b.decode(encoded).tolist() == ids.tolist()
    for block, start in enumerate(range(0, len(ids), simple8b.BLOCK_IDS)):
        assert (
            simple8b.decode(encoded, block, block + 1).tolist()
            == ids[start : start + simple8b.BLOCK_IDS].tolist()
        )


def test_simple8b_escapes_outlier_without_increasing_bit_width():
    encoded = simple8b.encode(np.array([6] * 10 + [50_000] + [6] * 9, np.uint32))
    assert encoded.words.tolist() == [
        4 << 60 | sum(7 << 3 * slot for slot in range(20) if slot != 10)
    ]
    assert encoded.escapes.tolist() == [15 << 60 | 50_000 - simple8b.ESCAPE_THRESHOLD]


@pytest.mark.parametrize(
    "docs", [[], EDGE_CASE_DOCS + [(n, generate_text(n, n)) for n in range(80)]]
)
def test_token_files_contain_all_rows_sorted_by_doc_id(
    spark, configure, monkeypatch, tmp_path, docs
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr(token_files, "FRAME_BYTES", 500)
    token_files.write_token_files(
        create_documents_df(spark, docs), path := f"{tmp_path}/tokens", BYTES
    )
    actual = sorted(
        rows(
            token_files.read_token_files(spark, path),
            "start",
            "n_tokens",
            "doc_id",
            "ids",
        )
    )

    assert sort_rows(row[2:] for row in actual) == sort_rows(
        (doc_id, ids_of(BYTES, text)) for doc_id, text in docs
    )
    assert [row[0] for row in actual] == list(
        accumulate((row[1] for row in actual), initial=0)
    )[:-1]
    files = sorted(Path(path, "frames").glob("*.parquet"))
    written_ids = [
        doc_id
        for file in files
        for frame in pq.read_table(file)["doc_ids"].to_pylist()
        for doc_id in frame
    ]
    assert (
        written_ids
        == [row[2] for row in actual]
        == sorted(written_ids, key=lambda doc_id: (doc_id is None, doc_id or 0))
    )
    with pytest.raises(FileExistsError):
        token_files.write_token_files(create_documents_df(spark, docs), path, BYTES)


def test_token_file_query_matches_tokenizer(spark, medium_data):
    docs = [
        (doc_id, ids_of(BYTES, text))
        for doc_id, text in sorted(load_documents(medium_data))
    ]
    starts = accumulate((len(ids) // 4 for _, ids in docs), initial=0)
    expected = [
        (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        for (doc_id, ids), start in zip(docs, starts)
    ]
    assert rows(queries.token_file_index(spark, medium_data)) == sort_rows(expected)


def split_into_chunks(docs: list[Doc], capacity: int) -> list[tuple]:
    chunks = []
    for doc_id, text in docs:
        ids = ids_of(WORDS, text)
        parts = [
            ids[start : start + 4 * capacity]
            for start in range(0, len(ids), 4 * capacity)
        ]
        chunks += [
            (doc_id, index, index * capacity, len(part) // 4, part)
            for index, part in enumerate(parts)
        ]
    return sort_rows(chunks)


def validate_sequence_lengths(places: list[tuple], capacity: int) -> dict[int, int]:
    """Return sequence lengths from (sequence, offset, length) tuples, asserting no gaps, overlaps or overflow."""
    sequence_lengths = defaultdict(int)
    for sequence, offset, length in sorted(places):
        assert offset == sequence_lengths[sequence] and offset + length <= capacity
        sequence_lengths[sequence] += length
    return sequence_lengths


def test_bin_packing_matches_large_items_and_uses_best_fit_for_small_items():
    lengths = np.array([34, 66, 60, 35, 38, 100, 70, 30, 2, 33, 31])
    bins, offsets = pack_bins(lengths, 100)
    validate_sequence_lengths(list(zip(bins, offsets, lengths)), 100)
    assert [sorted(lengths[bins == bin_id]) for bin_id in range(5)] == [
        [100],
        [30, 70],
        [34, 66],
        [2, 38, 60],
        [31, 33, 35],
    ]


@pytest.mark.parametrize(
    "docs", [[], EDGE_CASE_DOCS + [(n, generate_text(n, n)) for n in range(150)]]
)
def test_each_chunk_is_packed_once_regardless_of_partitioning(spark, docs):
    packed_df, repacked_df = (
        pack_documents(
            create_documents_df(spark, docs, partitions), WORDS, 256, group_size=900
        )
        for partitions in (1, 4)
    )
    actual = rows(
        packed_df, "doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"
    )
    assert rows(packed_df) == rows(repacked_df) and sort_rows(
        row[:5] for row in actual
    ) == split_into_chunks(docs, 256)
    sequence_lengths = validate_sequence_lengths(
        [(*row[5:], row[3]) for row in actual], 256
    )
    sequences = dict(rows(assemble_sequences(packed_df), "sequence_id", "ids"))
    assert {
        sequence: len(ids) // 4 for sequence, ids in sequences.items()
    } == sequence_lengths
    assert all(
        sequences[sequence][4 * offset :].startswith(ids)
        for *_, ids, sequence, offset in actual
    )


def test_packing_query_sequence_count_is_near_optimal(spark, medium_data):
    actual = rows(queries.packed_pieces(spark, medium_data))
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in split_into_chunks(load_documents(medium_data), 2048)
    ]
    sequence_lengths = validate_sequence_lengths(
        [(*row[5:], row[3]) for row in actual], 2048
    )
    assert [row[:5] for row in actual] == expected and len(
        sequence_lengths
    ) <= 1.01 * math.ceil(sum(sequence_lengths.values()) / 2048)
