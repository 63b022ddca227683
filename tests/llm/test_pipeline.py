"""Test the pipeline end to end on a synthetic corpus with a case targeting each stage."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    create_documents_df,
    mutate_text,
    sort_rows,
    generate_text,
    rows,
)
from topicloom.sources.scratch import materialize

PASSAGE = generate_text(1000, 60)
ITEM = generate_text(1001, 15)
FOOTER = generate_text(1002, 8)

CLEAN_DOCS = [(n, generate_text(n, 120)) for n in range(20)]
DIRTY_DOCS = [
    (20, "spam " * 50),
    (21, mutate_text(CLEAN_DOCS[0][1], 0, 1)),
    (22, f"{generate_text(22, 50)} {PASSAGE}"),
    (23, f"{generate_text(23, 50)} {PASSAGE}"),
    (24, PASSAGE),
    (25, f"{generate_text(25, 50)} {ITEM}"),
]


def write_tables(spark, data_dir, docs: list[tuple]) -> str:
    conflicting_columns = {
        name: F.lit("mine") for name in ("kept", "n_words", "n_removed", "contaminated")
    }
    docs_df = create_documents_df(spark, docs).withColumns(
        {"n_chars": F.length("text").cast("bigint"), **conflicting_columns}
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame([(0, ITEM)], "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_applies_only_expected_changes(spark, tmp_path):
    data_dir = write_tables(
        spark,
        tmp_path,
        [(n, f"{text}\n{FOOTER}") for n, text in CLEAN_DOCS]
        + DIRTY_DOCS
        + EDGE_CASE_DOCS,
    )
    docs_df = original_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected = CLEAN_DOCS + DIRTY_DOCS + EDGE_CASE_DOCS
    stage_changes = [
        ([DIRTY_DOCS[0], *EDGE_CASE_DOCS[:5], (None, None), EDGE_CASE_DOCS[-1]], []),
        ([DIRTY_DOCS[1], (909, generate_text(909, 60))], []),
        (DIRTY_DOCS[3:5], [(23, generate_text(23, 50))]),
        ([DIRTY_DOCS[5]], []),
    ]
    for (_, stage), (removed_docs, added_docs) in zip(
        corpus_pipeline.STAGES, stage_changes
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        for doc in removed_docs:
            expected.remove(doc)
        expected += added_docs
        assert docs_df.dtypes == original_df.dtypes
        actual = rows(
            docs_df, "doc_id", "text", "n_chars", "kept", "n_removed", "contaminated"
        )
        assert actual == sort_rows(
            (*doc, len(doc[1]), "mine", "mine", "mine") for doc in expected
        )
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert rows(packed_df.filter("piece = 0"), "doc_id") == sort_rows(
        doc[:1] for doc in expected
    )


@pytest.mark.parametrize(
    ("docs", "kept"), [([], []), (CLEAN_DOCS[:2] + DIRTY_DOCS, [0, 1, 22, 23])]
)
def test_run_packs_documents_that_pass_all_stages(spark, tmp_path, docs, kept):
    assert rows(
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, docs)), "doc_id"
    ) == [(n,) for n in kept]
