"""Reads and writes a corpus in parallel as a single stream of Simple-8b encoded token ids.

A dataset is a directory with two Parquet tables, so it works on any storage that Spark can write to:

- ``frames``: one row per batch of whole documents, with their ``doc_ids`` and ``lengths``, the
  encoded ``words`` and ``escapes`` (little-endian) and their block offsets. Files and rows are
  in document order. Each frame records its ``part`` and its token offset within that part.
- ``parts``: the global token offset of each part. It is written last and marks the dataset as complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.llm.corpus import KEY_COLUMNS, Corpus
from topicloom.llm.kernels.ragged import lengths_to_offsets
from topicloom.llm.kernels.simple8b import EncodedBlocks, decode, encode
from topicloom.llm.kernels.texts import TextBatch, split_batches_by_bytes
from topicloom.llm.tokenizing import Vocabulary
from topicloom.sources.files import Folder

#: Bytes of input text per frame, excluding the frame's last document.
FRAME_BYTES = 1 << 20

_FRAMES_SCHEMA = """
    part int, ids_before bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>,
    words binary, word_offsets array<bigint>, escapes binary, escape_offsets array<bigint>
"""
_PARTS_SCHEMA = "part int, part_start bigint"

# Frames are large and already encoded, so check the row group size after every row and skip compression.
_FRAME_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(docs: DataFrame, path: str, vocabulary: Vocabulary) -> None:
    """Write each document's token ids and the end token to a new dataset, in ascending ``doc_id`` order.

    Null text is treated as empty and yields only the end token. Null ids sort last, texts with the same id
    are ordered by hash, and duplicate rows are all written. Other columns are ignored. Fails if ``path`` exists.
    """
    corpus, frame_bytes = Corpus(docs), FRAME_BYTES
    if Folder(corpus.spark, path).exists():
        raise FileExistsError(path)
    tokenize = vocabulary.for_tasks(corpus.spark)

    def encode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in split_batches_by_bytes(batches, size=frame_bytes):
            ids, offsets = tokenize(batch["text"])
            encoded = encode(ids)
            yield pa.record_batch(
                {
                    "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "ids_before": [token_offset],
                    "n_ids": [len(ids)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "lengths": [np.diff(offsets)],
                    "words": [encoded.words.astype("<u8").tobytes()],
                    "word_offsets": [encoded.word_offsets],
                    "escapes": [encoded.escapes.astype("<u8").tobytes()],
                    "escape_offsets": [encoded.escape_offsets],
                }
            )
            token_offset += len(ids)

    # Including the source partition id lets range partitioning spread out heavily duplicated rows.
    rows = corpus.rows.select(
        *KEY_COLUMNS,
        F.spark_partition_id().alias("origin"),
        corpus["doc_id"].alias("doc_id"),
        "text",
    )
    ordered = rows.repartitionByRange(*KEY_COLUMNS, "origin").sortWithinPartitions(
        *KEY_COLUMNS
    )
    frames = ordered.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        encode_frames, _FRAMES_SCHEMA
    )
    frames.write.options(**_FRAME_WRITE_OPTIONS).parquet(f"{path}/frames")

    sizes = sorted(
        _read_frames(corpus.spark, path).groupBy("part").sum("n_ids").collect()
    )
    starts = accumulate((size for _, size in sizes), initial=0)
    parts = pa.Table.from_pylist(
        [
            {"part": part, "part_start": start}
            for (part, _), start in zip(sizes, starts)
        ],
        pa.schema({"part": pa.int32(), "part_start": pa.int64()}),
    )
    corpus.spark.createDataFrame(parts).coalesce(1).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers and includes the end token.
    """

    def decode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in (frame for batch in batches for frame in batch.to_struct_array()):
            words, escapes = (
                np.frombuffer(frame[name].as_buffer(), "<u8")
                for name in ("words", "escapes")
            )
            lengths, word_offsets, escape_offsets = (
                frame[name].values.to_numpy()
                for name in ("lengths", "word_offsets", "escape_offsets")
            )
            ids = decode(EncodedBlocks(words, word_offsets, escapes, escape_offsets))
            offsets = lengths_to_offsets(lengths)
            if len(ids) != offsets[-1]:
                raise ValueError(
                    f"a frame of part {frame['part']} has {len(ids)} ids instead of {offsets[-1]}"
                )
            yield pa.record_batch(
                {
                    "doc_id": frame["doc_ids"].values,
                    "start": frame["part_start"].as_py()
                    + frame["ids_before"].as_py()
                    + offsets[:-1],
                    "n_tokens": lengths,
                    "ids": TextBatch(
                        ids.astype("<u4", copy=False).view(np.uint8), 4 * offsets
                    ).to_arrow(),
                }
            )

    # Safe to broadcast: the table has one row per write task.
    parts = F.broadcast(spark.read.schema(_PARTS_SCHEMA).parquet(f"{path}/parts"))
    frames = _read_frames(spark, path).join(parts, "part")
    return frames.mapInArrow(
        decode_frames, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _read_frames(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_FRAMES_SCHEMA).parquet(f"{path}/frames")
