"""Test detection of verbatim and reparameterised benchmark items in documents. All questions are synthetic."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    create_documents_df,
    sort_rows,
    generate_text,
    rows,
    load_documents,
)
from topicloom.llm import queries
from topicloom.llm.decontamination import flag_contamination
from topicloom.operators.layout import BROADCAST_LIMIT_SETTING

QUESTION_TEMPLATE = "{} walks {} {} to the market and meets {}. How far must {} walk back, if {} has {} baskets of pears?"
SAMPLE_QUESTION = QUESTION_TEMPLATE.format("Ada", 3, "miles", "Bo", "Ada", "Bo", 12)
LONG_TEXT = generate_text(0, 60)

BENCHMARK_ITEMS = [
    (1, SAMPLE_QUESTION),
    (1, SAMPLE_QUESTION),
    (2, LONG_TEXT),
    (3, "Which quokka outruns 7 wombats?"),
    (None, generate_text(1, 20)),
    (4, None),
    (5, ""),
    (6, "1 2 3 4 5 6 7 8 9 10 11 12 13 14"),
]

#: Tuples of (passage, expected item IDs or None if uncontaminated, expected reparameterised flag).
CASES = [
    (SAMPLE_QUESTION, [1], False),
    (SAMPLE_QUESTION.upper(), [1], False),
    (SAMPLE_QUESTION.lower().replace(" ", " \n").replace("?", "!!"), [1], False),
    (
        QUESTION_TEMPLATE.format("Zoë", "1,250.5", "km", "Max", "Zoë", "Max", "seven"),
        [1],
        True,
    ),
    (QUESTION_TEMPLATE.format("Zoë", 8, "km", "Max", "Max", "Zoë", 9), None, False),
    (QUESTION_TEMPLATE.format("Zoë", 8, "km", "Max", "Kim", "Lou", 9), None, False),
    (QUESTION_TEMPLATE.format(1, "Zoë", 2, 3, 1, 3, "km"), None, False),
    (f"{LONG_TEXT} and {SAMPLE_QUESTION}", [1, 2], False),
    (" ".join(LONG_TEXT.split()[20:33]), [2], False),
    (" ".join(LONG_TEXT.split()[20:32]), None, False),
    (
        " ".join([*LONG_TEXT.split()[:9], "changed", *LONG_TEXT.split()[10:19]]),
        [2],
        False,
    ),
    ("which quokka outruns 12 wombats", [3], True),
    ("which quokka outruns 12", None, False),
    (generate_text(1, 20), [], False),
    ("1 2 3 4 5 6 7 8 9 10 11 12 13 14 15", [6], False),
    ("21 22 23 24 25 26 27 28 29 30 31 32 33 34 35", None, False),
]


def create_benchmark_df(spark, items: list[tuple]):
    return create_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("broadcast_limit", [1 << 30, -1])
def test_flags_only_copies_and_consistent_reparameterisations(
    spark, configure, broadcast_limit
):
    configure(BROADCAST_LIMIT_SETTING, broadcast_limit)
    docs = list(EDGE_CASE_DOCS)
    expected = [(doc_id, False, [], False) for doc_id, _ in EDGE_CASE_DOCS]
    for n, (passage, item_ids, is_reparameterised) in enumerate(CASES):
        padded_text = (
            f"{generate_text(100 + n, 30)} {passage} {generate_text(200 + n, 30)}"
        )
        for doc in [(n, padded_text), (n, padded_text), (None, passage)]:
            docs.append(doc)
            expected.append(
                (doc[0], item_ids is not None, item_ids or [], is_reparameterised)
            )
    flagged_df = flag_contamination(
        create_documents_df(spark, docs).withColumn("item_ids", F.lit("old")),
        create_benchmark_df(spark, BENCHMARK_ITEMS),
    )
    assert rows(
        flagged_df, "doc_id", "contaminated", "item_ids", "reparameterised"
    ) == sort_rows(expected)


def test_matching_tolerates_multiword_values_insertions_and_deletions(spark):
    words = generate_text(2, 20).split()
    short_template = "{} lends {} {} plums, so {} has none"
    items = [
        (1, SAMPLE_QUESTION),
        (2, " ".join(words)),
        (3, short_template.format("Ada", "Bo", 5, "Ada")),
        (4, "tick tock " * 10),
    ]
    cases = [
        (
            QUESTION_TEMPLATE.format(
                "Ada", 3, "miles", "Mary Ann", "Ada", "Mary Ann", 12
            ),
            [1],
            True,
        ),
        (
            QUESTION_TEMPLATE.format(
                "Ada", 3, "miles", "Mary Ann", "Ada", "Lou Kim", 12
            ),
            [],
            False,
        ),
        (" ".join([*words[:10], "inserted", *words[10:]]), [2], False),
        (" ".join([*words[:10], *words[11:]]), [2], False),
        (" ".join([*words[:10], generate_text(3, 50), *words[10:]]), [], False),
        (
            short_template.format("Quiz: Mary Ann", "Jo", "twenty five", "Mary Ann"),
            [3],
            True,
        ),
        (f"Weekly Quiz: {SAMPLE_QUESTION}", [1], False),
        ("tick tock " * 4, [], False),
    ]
    docs_df = create_documents_df(spark, [(n, case[0]) for n, case in enumerate(cases)])
    actual = rows(
        flag_contamination(docs_df, create_benchmark_df(spark, items)),
        "doc_id",
        "item_ids",
        "reparameterised",
    )
    assert actual == sort_rows((n, *case[1:]) for n, case in enumerate(cases))


def test_items_with_few_plain_words_match_on_exact_values(spark):
    numbers = [str(number) for number in range(100, 130)]
    items = [
        (1, "What is 17 * 23?"),
        (2, "小明有几个苹果，请回答？"),
        (3, f"{generate_text(4, 10)} {' '.join(numbers)}"),
    ]
    cases = [
        ("so WHAT is 17*23, then", [1]),
        ("What is 18 * 24?", []),
        ("题目：小明有几个苹果，请回答？", [2]),
        ("请回答？", []),
        (" ".join(numbers[10:23]), [3]),
        (" ".join(numbers[10:22]), []),
    ]
    docs_df = create_documents_df(
        spark, [(n, text) for n, (text, _) in enumerate(cases)]
    )
    actual = rows(
        flag_contamination(docs_df, create_benchmark_df(spark, items)),
        "doc_id",
        "item_ids",
        "reparameterised",
    )
    assert actual == sort_rows(
        (n, item_ids, False) for n, (_, item_ids) in enumerate(cases)
    )


@pytest.mark.parametrize(
    ("docs", "items"), [([], BENCHMARK_ITEMS), ([(1, SAMPLE_QUESTION)], [])]
)
def test_empty_corpus_or_benchmark_flags_nothing(spark, docs, items):
    flagged_df = flag_contamination(
        create_documents_df(spark, docs), create_benchmark_df(spark, items)
    )
    assert rows(flagged_df, "contaminated", "matched_tokens") == [(False, 0)] * len(
        docs
    )


def test_query_finds_all_verbatim_items_and_requires_ngram_overlap(spark, medium_data):
    items = pq.read_table(f"{medium_data}/benchmark.parquet").to_pylist()
    item_ids_by_doc = dict(
        rows(queries.benchmark_contamination(spark, medium_data), "doc_id", "item_ids")
    )

    def normalise_text(text: str) -> str:
        return "".join(filter(str.isalpha, text.lower()))

    for doc_id, text in load_documents(medium_data):
        assert {item["item_id"] for item in items if item["text"] in text} <= set(
            item_ids_by_doc[doc_id]
        )
        for words in (
            item["text"].split()
            for item in items
            if item["item_id"] in item_ids_by_doc[doc_id]
        ):
            assert any(
                normalise_text("".join(words[start : start + 6]))
                in normalise_text(text)
                for start in range(len(words) - 5)
            )
    assert any(item_ids_by_doc.values())
