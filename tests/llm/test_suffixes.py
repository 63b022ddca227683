"""Test suffix ranking against Python's built-in sort, and byte-level deduplication against brute-force window counts."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    create_documents_df,
    sort_rows,
    generate_text,
    rows,
    load_documents,
)
from topicloom.llm import queries, suffixes
from topicloom.llm.kernels.deep_shallow import rank_suffixes

FRAGMENTS = [
    b"a",
    b"\x00",
    b"\xff",
    b"ab" * 9,
    b"a" * 21,
    b"common prefix of some length",
]


def brute_force(docs: list[Doc], window: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in docs]
    counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    results = []
    for (doc_id, _), text in zip(docs, texts):
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                removed_mask[start : start + window] = True
        n_spans = int((np.diff(removed_mask.astype(int), prepend=0) == 1).sum())
        kept_bytes = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        results.append(
            (doc_id, len(text), int(removed_mask.sum()), n_spans, kept_bytes)
        )
    return sort_rows(results)


def run_suffix_dedup(spark, docs: list[Doc], window: int) -> list[tuple]:
    result_df = suffixes.remove_repeated_bytes(
        create_documents_df(spark, docs).withColumn("n_bytes", F.lit("old")), window
    )
    return rows(
        result_df.withColumn("n", F.size("removed_spans")),
        "doc_id",
        "n_bytes",
        "n_removed",
        "n",
        "kept_bytes",
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=40),
    st.integers(1, 50),
    st.sampled_from([0, 8, 16, 64]),
)
def test_suffix_ranks_match_builtin_sort(fragments, depth, shallow_depth):
    text = b"".join(fragments) + b"b" * depth
    starts = np.arange(len(text) - depth + 1)
    keys = [(start % 2, text[start : start + depth]) for start in starts.tolist()]
    sorted_keys = sorted(keys)
    ranks = rank_suffixes(
        np.frombuffer(text, np.uint8), starts, starts % 2, depth, shallow_depth
    )
    assert ranks.tolist() == [bisect_left(sorted_keys, key) for key in keys]


@pytest.mark.parametrize("window", [1, 5, 24])
def test_random_duplicates_across_chunks_match_brute_force(spark, monkeypatch, window):
    monkeypatch.setattr(suffixes, "SUFFIXES_PER_PIECE", 37)
    docs = [
        (n, generate_text(n, n % 60, 3 if window > 5 else 3000)) for n in range(100)
    ] + [(100, "!")]
    assert run_suffix_dedup(spark, docs, window) == brute_force(docs, window)


def test_edge_cases_match_brute_force(spark):
    assert run_suffix_dedup(spark, EDGE_CASE_DOCS, 40) == brute_force(
        EDGE_CASE_DOCS, 40
    )


def test_splitting_skewed_anchors_preserves_matches(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "SUFFIXES_PER_BUCKET", 150)
    docs = [
        (
            n,
            f"{generate_text(n, 9, 3)} {generate_text(0, 4)} {generate_text(n + 500, 9, 3)}",
        )
        for n in range(300)
    ]
    docs += [(n, generate_text(1, 12)) for n in range(300, 500)]
    assert run_suffix_dedup(spark, docs, 40) == brute_force(docs, 40)


def test_respects_document_boundaries_and_replaces_split_utf8_characters(spark):
    docs = [(1, "abc"), (2, "def"), (3, "bcde"), (4, "xyzé"), (5, "xyzè"), (6, None)]
    actual = rows(
        suffixes.remove_repeated_bytes(create_documents_df(spark, docs, 1), 4),
        "doc_id",
        "text",
    )
    assert actual == [*docs[:3], (4, "\ufffd"), (5, "\ufffd"), (6, None)]


def test_empty_input_returns_no_rows(spark):
    assert run_suffix_dedup(spark, [], 200) == []


def test_query_matches_brute_force(spark, small_data):
    expected = [
        (*row[:4], sha256(row[4]).hexdigest())
        for row in brute_force(load_documents(small_data), 200)
    ]
    assert rows(queries.repeated_bytes(spark, small_data)) == expected
