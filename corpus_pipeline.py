"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve their input columns. See the individual operators for null and
duplicate handling; in this pipeline, duplicate rows are deduplicated by the second stage.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.llm.corpus import read_documents, materialise
from topicloom.llm.decontamination import flag_contamination
from topicloom.llm.jaccard import drop_near_duplicates
from topicloom.llm.packing import pack_documents
from topicloom.llm.quality import apply_quality_rules
from topicloom.llm.substrings import remove_repeated_passages
from topicloom.llm.tokenizing import Vocabulary

_OPERATOR_INPUT_COLUMNS = ("doc_id", "text", "source")


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias passthrough columns by position so that operator output columns cannot overwrite them."""
    return docs.toDF(
        *(
            name if name in _OPERATOR_INPUT_COLUMNS else f"_{index}"
            for index, name in enumerate(docs.columns)
        )
    )


def _restore_input_columns(
    docs: DataFrame, result_df: DataFrame, is_edited: Column
) -> DataFrame:
    """Project an aliased operator result back to the columns of ``docs``, recomputing ``n_chars`` for edited rows."""
    columns = [
        (
            F.when(is_edited, F.length("text")).otherwise(F.col(alias))
            if name == "n_chars"
            else F.col(alias)
        )
        for name, alias in zip(docs.columns, _alias_passthrough_columns(docs).columns)
    ]
    return result_df.select(*columns).toDF(*docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines per source and drop documents that are short, repetitive or have too little text left."""
    evaluated_df = apply_quality_rules(_alias_passthrough_columns(docs), host="source")
    return _restore_input_columns(
        docs, evaluated_df.filter("kept"), F.col("n_boilerplate_lines") > 0
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group (5-word shingles, Jaccard similarity >= 0.8)."""
    return drop_near_duplicates(docs, shingle=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 20 or more words, keeping the first occurrence, and drop documents emptied as a result."""
    deduplicated_df = remove_repeated_passages(
        _alias_passthrough_columns(docs), window=20
    )
    is_edited = F.col("n_removed") > 0
    return _restore_input_columns(
        docs,
        deduplicated_df.filter(~is_edited | (F.col("n_removed") < F.col("n_words"))),
        is_edited,
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    flagged_df = flag_contamination(
        _alias_passthrough_columns(docs),
        spark.read.parquet(f"{sf_dir}/benchmark.parquet"),
    )
    return _restore_input_columns(
        docs, flagged_df.filter(~F.col("contaminated")), F.lit(False)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token IDs and positions in packed sequences of at most 2,048 tokens."""
    return pack_documents(
        docs, Vocabulary.named("word_bpe_49k.json", end_id=0), capacity=2048
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents.parquet``. Each stage's output is written to the shared directory and read back."""
    docs = read_documents(spark, f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialise(spark, partial(stage, spark, docs, sf_dir))
    return docs
