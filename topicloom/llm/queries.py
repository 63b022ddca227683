"""Queries that run each operator with production settings and reduce its output to counts and digests.

``data`` is a directory containing ``documents.parquet`` and, where needed, ``labels.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.llm.class_model import ClassModel
from topicloom.llm.corpus import read_documents, text_or_empty, words
from topicloom.llm.decontamination import flag_contamination
from topicloom.llm.jaccard import group_near_duplicates
from topicloom.llm.packing import pack_documents
from topicloom.llm.quality import apply_quality_rules
from topicloom.llm.sharding import assign_shards
from topicloom.llm.substrings import remove_repeated_passages
from topicloom.llm.suffixes import remove_repeated_bytes
from topicloom.llm.token_files import read_token_files, write_token_files
from topicloom.llm.tokenizing import Vocabulary
from topicloom.llm.toxicity import ToxicityModel
from topicloom.sources.scratch import scratch_path


def _load_documents(spark: SparkSession, data: str, *columns: str) -> DataFrame:
    return read_documents(spark, f"{data}/documents.parquet").select(
        "doc_id", "text", *columns
    )


def _is_held_out(num_folds: int) -> Column:
    """Return true for ids that hash to the held-out fold out of ``num_folds``. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(1)


def shuffled_shards(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's position in 16 shuffled shards of equal row counts, with its size and checksum."""
    return assign_shards(_load_documents(spark, data), shards=16).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, data: str) -> DataFrame:
    """Report the benchmark items found in each document, either verbatim or with substituted values."""
    benchmark = spark.read.parquet(f"{data}/benchmark.parquet")
    return flag_contamination(_load_documents(spark, data), benchmark).drop("text")


def repeated_passages(spark: SparkSession, data: str) -> DataFrame:
    """Deduplicate 20-word windows, keeping first occurrences. Return word counts and a digest of each remaining text."""
    digest = F.sha2(F.concat_ws(" ", words(text_or_empty())), 256)
    deduplicated = remove_repeated_passages(_load_documents(spark, data), window=20)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def repeated_bytes(spark: SparkSession, data: str) -> DataFrame:
    """Remove repeated 200-byte substrings. Return each document's removal counts and a digest of the remaining bytes."""
    return remove_repeated_bytes(_load_documents(spark, data), window=200).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data: str) -> DataFrame:
    """Score each document's toxicity with a network trained with a third of the ids held out.

    ``predicted`` uses a global threshold, while ``flagged`` uses a per-language threshold.
    """
    docs = _load_documents(spark, data, "lang")
    model = ToxicityModel.train(
        docs, spark.read.parquet(f"{data}/labels.parquet").filter(~_is_held_out(3))
    )
    predicted = (F.col("score") >= model.default_threshold).cast("int")
    return model.score(docs).select(
        "doc_id",
        _is_held_out(3).alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "threshold",
        "flagged",
    )


def class_model_scores(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's log probability under a class bigram model trained with a fifth of the ids held out."""
    docs = _load_documents(spark, data)
    model = ClassModel.train(docs.filter(~_is_held_out(5)))
    return model.score(docs).select(
        "doc_id",
        _is_held_out(5).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def near_duplicate_groups(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's near-duplicate group and match count, at Jaccard similarity >= 0.9 on three-word shingles."""
    return group_near_duplicates(
        _load_documents(spark, data), shingle=3, threshold=0.9
    ).drop("text")


def quality_verdicts(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate counts and pass/fail flag, with ``source`` as the host."""
    return apply_quality_rules(
        _load_documents(spark, data, "source"), host="source"
    ).drop("text", "source")


def token_file_index(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write all documents as Simple-8b token files, then read back each document's offset, length and checksum."""
    output = output or scratch_path(spark, "tokens")
    write_token_files(
        _load_documents(spark, data),
        output,
        Vocabulary.named("byte_bpe_50k.json", end_id=2),
    )
    return read_token_files(spark, output).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data: str) -> DataFrame:
    """Return the position of each document chunk in packed sequences of at most 2,048 tokens."""
    return pack_documents(
        _load_documents(spark, data),
        Vocabulary.named("word_bpe_49k.json", end_id=0),
        2048,
    ).drop("ids")
