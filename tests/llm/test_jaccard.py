"""Test sketch bounds and check near-duplicate groups against a brute-force all-pairs comparison."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    create_documents_df,
    mutate_text,
    sort_rows,
    lowered,
    generate_text,
    rows,
    load_documents,
    split_words,
)
from topicloom.llm import jaccard, queries
from topicloom.llm.kernels import parity


def build_shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(lowered(text))
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def is_similar(a: set, b: set, threshold_percent: int) -> bool:
    intersection_size = len(a & b)
    return bool(a) and 100 * intersection_size >= threshold_percent * (
        len(a) + len(b) - intersection_size
    )


def brute_force(docs: list[Doc], width: int, threshold_percent: int) -> list[tuple]:
    shingle_sets, labels = [build_shingles(text, width) for _, text in docs], list(
        range(len(docs))
    )
    link_counts = [0] * len(docs)
    for a, b in combinations(range(len(docs)), 2):
        if is_similar(shingle_sets[a], shingle_sets[b], threshold_percent):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            if labels[a] != labels[b]:
                labels = [
                    labels[a] if label == labels[b] else label for label in labels
                ]
    min_id_by_label = {}
    for doc_id, label in sorted(
        (doc[0], label) for doc, label in zip(docs, labels) if doc[0] is not None
    ):
        min_id_by_label.setdefault(label, doc_id)
    return sort_rows(
        (doc[0], len(shingle_sets[n]), min_id_by_label.get(labels[n]), link_counts[n])
        for n, doc in enumerate(docs)
    )


def run_grouping(
    spark, docs: list[Doc], width: int, threshold_percent: int
) -> list[tuple]:
    docs_df = create_documents_df(spark, docs).withColumn("component_id", F.lit("old"))
    result_df = jaccard.group_near_duplicates(docs_df, width, threshold_percent / 100)
    return rows(result_df, "doc_id", "n_shingles", "component_id", "n_links")


def generate_borderline_texts() -> list[str]:
    """Generate mutated and truncated text variants with similarities above and below typical thresholds."""
    texts = [generate_text(seed, 1 + seed % 12, 3) for seed in range(60)]
    for length in (9, 10, 20, 47, 130, 600):
        base_text = generate_text(length, length)
        texts += [
            mutate_text(base_text, seed, 1 + seed * length // 400) for seed in range(12)
        ]
        texts += [
            " ".join(base_text.split()[: length * tenths // 10])
            for tenths in (7, 8, 9, 10)
        ]
    return texts


@pytest.mark.parametrize("percent", [30, 50, 80, 90, 100])
@pytest.mark.parametrize("width", [1, 3])
def test_similar_sets_share_enough_blocks_and_pass_hamming_filter(width, percent):
    texts = generate_borderline_texts()
    threshold = Fraction(percent, 100)
    shingle_sets = parity.build_shingle_sets(pa.array(texts), width)
    reference_sets = [build_shingles(text, width) for text in texts]
    sketches = parity.build_folded_sketches(shingle_sets)
    blocks = parity.build_sketch_blocks(
        shingle_sets, threshold, parity.compute_size_bands(threshold)
    )
    margins = parity.hamming_margins(
        sketches, shingle_sets.sizes(), sketches, shingle_sets.sizes(), threshold
    )
    assert shingle_sets.sizes().tolist() == list(map(len, reference_sets))

    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if is_similar(reference_sets[a], reference_sets[b], percent)
    ]
    for a, b in similar_pairs:
        shared_keys = np.intersect1d(
            blocks.keys[blocks.owner == a], blocks.keys[blocks.owner == b]
        )
        shared_mask = np.isin(blocks.keys, shared_keys) & np.isin(blocks.owner, [a, b])
        band_masks = [
            shared_mask & (blocks.band == band)
            for band in set(blocks.band[shared_mask])
        ]
        assert margins[a, b] >= 0 and any(
            mask.sum() / 2 >= blocks.needed[mask].max() for mask in band_masks
        )
    assert np.triu(margins >= 0, 1).sum() < 1.1 * len(similar_pairs)


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (1, 80)])
def test_borderline_pairs_match_brute_force_with_small_tiles(
    spark, monkeypatch, width, percent
):
    monkeypatch.setattr(jaccard, "TILE", 4)
    monkeypatch.setattr(jaccard, "CLOSEST_FIRST", 1)
    docs = list(
        enumerate(
            generate_borderline_texts()
            + [generate_text(seed, 14, 14) for seed in range(150)]
        )
    )
    assert run_grouping(spark, docs, width, percent) == brute_force(
        docs, width, percent
    )


def test_edge_cases_transitive_chain_and_large_group_match_brute_force(spark):
    words = generate_text(1, 400).split()
    chained_docs = [
        (1000 - step, " ".join(words[8 * step : 8 * step + 100])) for step in range(30)
    ]
    near_duplicates = [
        (2000 + seed, mutate_text(generate_text(2, 150), seed, 1))
        for seed in range(300)
    ]
    docs = [
        *EDGE_CASE_DOCS,
        (3, "ONE"),
        (4, " one\n"),
        (5, generate_text(908, 45).upper().replace("Ñ", "ñ")),
        *chained_docs,
        *near_duplicates,
    ]
    assert run_grouping(spark, docs, 5, 80) == brute_force(docs, 5, 80)


def test_link_counts_include_exact_duplicates(spark):
    first, middle, last = (
        " ".join(f"w{n}" for n in range(start, start + 20)) for start in (0, 2, 4)
    )
    docs = [(1, first), (2, first), (3, middle), (4, last), (5, "alone"), (6, None)]
    expected = [
        (1, 20, 1, 2),
        (2, 20, 1, 2),
        (3, 20, 1, 3),
        (4, 20, 1, 1),
        (5, 1, 5, 0),
        (6, 0, 6, 0),
    ]
    assert run_grouping(spark, docs, 1, 80) == expected


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(0, 200)
    docs = [
        (None, text),
        (7, text),
        *[(5, mutate_text(text, 0, 1))] * 2,
        (8, None),
        (9, None),
        (9, "other"),
    ]
    deduplicated_df = jaccard.drop_near_duplicates(
        docs_df := create_documents_df(spark, docs)
    )
    assert deduplicated_df.columns == docs_df.columns and rows(
        deduplicated_df, "doc_id", "text"
    ) == sort_rows(docs[3:])


def test_empty_input_returns_no_rows(spark):
    assert run_grouping(spark, [], 5, 80) == []


def test_query_matches_brute_force(spark, medium_data):
    assert rows(queries.near_duplicate_groups(spark, medium_data)) == brute_force(
        load_documents(medium_data), 3, 90
    )
