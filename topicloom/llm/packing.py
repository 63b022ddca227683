"""Bin-pack tokenized documents into training sequences, splitting only documents that exceed the capacity.

Chunks are ranked by length and assigned round-robin to groups of bounded size. Each group thus has
the corpus's length distribution, and packing groups independently wastes about one sequence per group.
Only lengths are sorted and packed; token ids are materialised once and shuffled only if selected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.llm.corpus import Corpus, apply_per_bucket, materialise
from topicloom.llm.kernels.bins import pack_bins
from topicloom.llm.kernels.ragged import parent_indices, concat_ranges
from topicloom.llm.kernels.texts import TextBatch, split_batches_by_bytes
from topicloom.llm.tokenizing import Vocabulary
from topicloom.operators.ranking import number_rows

CHUNKS_PER_GROUP = 50_000


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    group_size: int = CHUNKS_PER_GROUP,
) -> DataFrame:
    """Return one row per document chunk, with its ``sequence_id`` and ``offset`` (contiguous from 0 per sequence).

    A document is its token ids followed by the end token. If it exceeds ``capacity``, it is split into
    full chunks and a remainder. Each chunk has ``doc_id``, ``piece`` (chunk index), ``start`` (offset in
    the document), ``length``, ``ids`` (little-endian uint32 token ids) and their checksum ``ids_crc32``.

    Null text is treated as empty and yields only the end token. Every row is packed, including duplicate
    rows and those with null or duplicate ids; other columns are ignored. The result is independent of
    the input partitioning.
    """
    if capacity < 1 or group_size < 1:
        raise ValueError("the capacity and the group size must be positive")
    corpus = Corpus(docs)
    chunks = materialise(
        corpus.spark, lambda: _tokenize_and_chunk(corpus, vocabulary, capacity)
    )
    num_groups = max(math.ceil(chunks.count() / group_size), 1)

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("rank")
        bins, offsets = pack_bins(group["length"].to_numpy(), capacity)
        sequence_ids = bins * num_groups + group["bucket"].to_numpy()
        return pa.table(
            {"row": group["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    def assign_sequences() -> DataFrame:
        ranked = number_rows(
            chunks.drop("ids"),
            ["length", "doc_id", "piece", "ids_crc32", "row"],
            "rank",
        )
        bucketed = ranked.select(
            "row", "length", "rank", (F.col("rank") % num_groups).alias("bucket")
        )
        return apply_per_bucket(
            bucketed,
            num_groups,
            pack_group,
            "row bigint, sequence_id bigint, offset bigint",
        )

    return chunks.join(materialise(corpus.spark, assign_sequences), "row").drop("row")


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Assemble ``pack_documents`` output into rows of ``sequence_id``, ``length``, ``ids``, ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts.alias("parts")
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _tokenize_and_chunk(
    corpus: Corpus, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    tokenize = vocabulary.for_tasks(corpus.spark)

    def chunk_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            ids, offsets = tokenize(batch["text"])
            chunk_counts = -(-np.diff(offsets) // capacity)
            doc_indices = parent_indices(chunk_counts)
            chunk_indices = concat_ranges(0, chunk_counts)
            chunk_offsets = np.append(
                offsets[doc_indices] + chunk_indices * capacity, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": np.diff(chunk_offsets),
                    "ids": TextBatch(
                        ids.astype("<u4", copy=False).view(np.uint8), 4 * chunk_offsets
                    ).to_arrow(),
                }
            )

    docs = corpus.rows.select(corpus["doc_id"].cast("bigint").alias("doc_id"), "text")
    chunks = docs.mapInArrow(
        chunk_documents,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )
    return chunks.withColumns(
        {"ids_crc32": F.crc32("ids"), "row": F.monotonically_increasing_id()}
    )
