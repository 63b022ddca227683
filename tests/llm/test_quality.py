"""Test quality metrics and boilerplate line rules against a pure-Python reference implementation."""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow.parquet as pq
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
from topicloom.llm import queries
from topicloom.llm.quality import QualityRules, apply_quality_rules
from topicloom.operators.layout import BROADCAST_LIMIT_SETTING

RESULT_COLUMNS = """
    doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed
    n_boilerplate_lines n_boilerplate_words kept
""".split()


def split_nonblank_lines(text: str | None) -> list[str]:
    return [line for line in (text or "").split("\n") if split_words(line)]


def normalise_line(line: str) -> str:
    return "".join(filter(str.isalpha, line)).lower() or line.strip(" ")


def compute_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = split_nonblank_lines(text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def brute_force(docs: list[Doc], hosts: list, rules: QualityRules) -> list[tuple]:
    distinct_texts = defaultdict(set)
    texts_by_long_line = defaultdict(set)
    for (_, text), host in zip(docs, hosts):
        for line in split_nonblank_lines(text):
            distinct_texts[host].add(text)
            distinct_texts[host, normalise_line(line)].add(text)
            if len(split_words(line)) >= rules.long_line_words:
                texts_by_long_line[host, normalise_line(line)].add(text)
    results = []
    for (doc_id, text), host in zip(docs, hosts):
        max_doc_frequency, metrics = max(
            rules.max_line_documents, rules.max_line_share * len(distinct_texts[host])
        ), compute_quality_metrics(text)
        boilerplate_word_counts = [
            len(split_words(line))
            for line in split_nonblank_lines(text)
            if len(distinct_texts[host, normalise_line(line)]) > max_doc_frequency
            or len(texts_by_long_line[host, normalise_line(line)])
            > rules.max_long_line_documents
        ]
        passes_rules = not metrics[-1] and metrics[0] - sum(
            boilerplate_word_counts
        ) >= max(10, rules.min_kept_percent * metrics[0] / 100)
        results.append(
            (
                doc_id,
                *metrics,
                len(boilerplate_word_counts),
                sum(boilerplate_word_counts),
                passes_rules,
            )
        )
    return sort_rows(results)


@pytest.mark.parametrize("broadcast_limit", [1 << 30, -1])
def test_random_duplicates_and_edge_cases_match_brute_force(
    spark, configure, broadcast_limit
):
    configure(BROADCAST_LIMIT_SETTING, broadcast_limit)
    docs = [
        (
            n,
            "\n".join(
                generate_text(n * 9 + line_index, line_index * n % 7, 3)
                for line_index in range(n % 9)
            ),
        )
        for n in range(200)
    ]
    docs += [
        *EDGE_CASE_DOCS,
        *docs[:20],
        (300, "a a a a a"),
        (301, "a a a a a a"),
        (302, "<#> 5% | $ & *\n\n\nx\nx\r\nx"),
    ]
    rules = QualityRules(max_line_documents=3, max_line_share=0.05)
    result_df = apply_quality_rules(
        create_documents_df(spark, docs).withColumn("kept", F.lit("old")), rules=rules
    )
    assert rows(result_df, *RESULT_COLUMNS) == brute_force(
        docs, [None] * len(docs), rules
    )


def test_boilerplate_is_removed_per_host_and_duplicate_documents_count_once(spark):
    footer = "Copyright {} by the Example Shop, all rights are reserved here"
    shop_docs = [
        (
            n,
            f"{generate_text(n, 12)}\n\n{footer.format(2000 + n)}{'!' * n}\nend{'s' * n}",
        )
        for n in range(3)
    ]
    mostly_boilerplate_doc = (3, f"{footer.upper()}\ntoo few words")
    duplicate_docs = [(n, f"{generate_text(9, 12)}\n{footer}") for n in range(10, 15)]
    docs_df = create_documents_df(
        spark, [*shop_docs, mostly_boilerplate_doc, *duplicate_docs]
    ).withColumn("source", F.col("doc_id") < 10)
    actual = rows(
        apply_quality_rules(docs_df, rules=QualityRules(max_line_documents=2)),
        "doc_id",
        "text",
        "kept",
    )
    stripped_rows = [
        (n, f"{generate_text(n, 12)}\n\nend{'s' * n}", True) for n in range(3)
    ]
    assert actual == sort_rows(
        [
            *stripped_rows,
            (3, "too few words", False),
            *((*doc, True) for doc in duplicate_docs),
        ]
    )


def test_large_host_uses_relative_threshold_for_short_lines_and_absolute_for_long(
    spark,
):
    footer = generate_text(9000, 8)
    last_lines = (
        [footer] * 11
        + ["thank you all"] * 11
        + [generate_text(9001, 8)] * 10
        + [""] * 2968
    )
    docs = [
        (n, f"{generate_text(n, 12 if n else 5)}\n{last_line}")
        for n, last_line in enumerate(last_lines)
    ]
    result_df = apply_quality_rules(create_documents_df(spark, docs)).filter(
        "n_boilerplate_lines > 0"
    )
    assert rows(result_df, "doc_id", "n_boilerplate_words", "kept") == sort_rows(
        (n, 8, n > 0) for n in range(11)
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(apply_quality_rules(create_documents_df(spark, []))) == []


def test_query_matches_brute_force(spark, medium_data):
    hosts = pq.read_table(f"{medium_data}/documents.parquet")["source"].to_pylist()
    expected = brute_force(load_documents(medium_data), hosts, QualityRules())
    assert rows(queries.quality_verdicts(spark, medium_data)) == expected
