"""Test passage deduplication against a brute-force sliding-window reference implementation."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    create_documents_df,
    sort_rows,
    generate_text,
    rows,
    load_documents,
    split_words,
)
from topicloom.llm import fingerprints, queries
from topicloom.llm.substrings import remove_repeated_passages
from topicloom.operators.layout import BROADCAST_LIMIT_SETTING


def brute_force(docs: list[Doc], window: int) -> list[tuple]:
    seen, results = set(), {}
    for doc in sorted(set(docs), key=lambda doc: (doc[0] is None, doc[0] or 0)):
        words, removed_indices = split_words(doc[1]), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_indices.update(range(start, start + window))
            seen.add(ngram)
        deduplicated_text = " ".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )
        results[doc] = (doc[0], len(words), len(removed_indices), deduplicated_text)
    return sort_rows(results[doc] for doc in docs)


def run_substring_dedup(spark, docs: list[Doc], window: int) -> list[tuple]:
    docs_df = create_documents_df(spark, docs).withColumn("n_words", F.lit("old"))
    results = rows(
        remove_repeated_passages(docs_df, window),
        "doc_id",
        "n_words",
        "n_removed",
        "text",
    )
    return sort_rows((*row[:3], " ".join(split_words(row[3]))) for row in results)


@pytest.mark.parametrize("window", [1, 6])
def test_random_duplicates_and_edge_cases_match_brute_force(spark, window):
    docs = [(n, generate_text(n, n % 40, 3)) for n in range(120)] + [
        (None, generate_text(909, 60)),
        *EDGE_CASE_DOCS,
    ]
    docs = docs if window > 1 else [doc for doc in docs if doc[0] not in (None, 910)]
    assert run_substring_dedup(spark, docs, window) == brute_force(docs, window)


def test_matches_brute_force_with_small_fan_out_and_broadcast_disabled(
    spark, configure, monkeypatch
):
    configure(BROADCAST_LIMIT_SETTING, -1)
    monkeypatch.setattr(fingerprints, "FAN_OUT", 4)
    docs = [
        (n, f"{generate_text(n, 30, 4)} {generate_text(0, 25)}") for n in range(200)
    ] + [(7, generate_text(-7, 9, 99))] * 50
    assert run_substring_dedup(spark, docs, 7) == brute_force(docs, 7)


def test_removed_spans_are_maximal_and_other_whitespace_is_preserved(spark):
    docs = [
        (1, "a b c d"),
        (2, " x\n\na b c d\ty  b c "),
        (3, "a b  c"),
        (4, "q q q q q\nend"),
        (5, None),
    ]
    actual = rows(
        remove_repeated_passages(create_documents_df(spark, docs), 2),
        "doc_id",
        "text",
        "removed_spans",
    )
    assert [
        (text, [tuple(span.values()) for span in spans]) for _, text, spans in actual
    ] == [
        ("a b c d", []),
        (" x\n\ny", [(1, 5), (6, 8)]),
        ("", [(0, 3)]),
        ("q end", [(1, 5)]),
        (None, []),
    ]


def test_deduplicates_passage_across_documents_with_same_id(spark):
    assert sorted(
        row[2]
        for row in run_substring_dedup(spark, [(1, "a b c x"), (1, "a b c y")], 3)
    ) == [0, 3]


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_removes_nothing_from_empty_input_or_null_text(spark, docs):
    assert run_substring_dedup(spark, docs, 20) == brute_force(docs, 20)


def test_query_matches_brute_force(spark, medium_data):
    reference_rows = brute_force(load_documents(medium_data), 20)
    expected = [
        (*row[:3], sha256(row[3].encode()).hexdigest()) for row in reference_rows
    ]
    assert rows(queries.repeated_passages(spark, medium_data)) == expected
