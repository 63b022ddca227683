"""Removes long byte sequences that occur more than once, using a partitioned suffix array.

Suffixes that start with the same window share an anchor, so partitioning by anchor keeps duplicates
together. Adjacent suffixes with the same anchor are shuffled as one text segment, and only if the
anchor also occurs elsewhere. Each partition is ordered by deep-shallow sorting. Hashes are used
only for partitioning; duplicates are detected by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.columns import hash_salt, coalesce_zero
from topicloom.llm.corpus import (
    KEY_COLUMNS,
    SPANS_TYPE,
    Corpus,
    choose_bucket_count,
    apply_per_bucket,
    materialise,
)
from topicloom.llm.kernels.anchors import find_anchor_runs
from topicloom.llm.kernels.deep_shallow import rank_suffixes
from topicloom.llm.kernels.ragged import (
    flatten_lists,
    merge_spans,
    parent_indices,
    concat_ranges,
    span_lists,
)
from topicloom.llm.kernels.texts import (
    TextBatch,
    iter_bounded_slices,
    split_batches_by_bytes,
)
from topicloom.sources.scratch import materialize

#: Target number of suffixes sorted at once. Anchors with more are treated as skewed and split.
SUFFIXES_PER_BUCKET = 250_000

#: Long texts are processed in overlapping chunks of this many suffixes.
SUFFIXES_PER_PIECE = 1 << 16

_CHUNK_KEY = [*KEY_COLUMNS, "start"]


def remove_repeated_bytes(docs: DataFrame, window: int = 200) -> DataFrame:
    """Remove every UTF-8 byte covered by a sequence of ``window`` bytes that also occurs elsewhere.

    All occurrences are removed, even if they overlap or are in the same document; matches never cross
    document boundaries. Returns every row of ``docs`` with ``n_bytes``, ``n_removed``, ``removed_spans``
    (maximal byte ranges, end exclusive) and ``kept_bytes``, overwriting columns of the same names.
    ``text`` is set to the remaining bytes, with U+FFFD replacing partially removed characters.

    Null text stays null and has zero bytes. Ids do not affect the result, so they may be null or
    non-unique, and duplicate rows are treated like any other duplicate text.
    """
    if window < 1:
        raise ValueError("a window needs at least one byte")
    corpus = Corpus(docs)

    def collect_document_spans() -> DataFrame:
        spans = _find_repeated_spans(
            _split_into_chunks(corpus.rows, window), window, max(window // 4, 1)
        )
        return spans.groupBy(*KEY_COLUMNS).agg(
            F.collect_set(F.struct("start", "end")).alias("spans")
        )

    @F.arrow_udf(f"kept binary, spans {SPANS_TYPE}")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_cut(texts[part], spans[part]) for part in iter_bounded_slices(texts)]
        )

    with_spans = corpus.rows.join(
        materialise(corpus.spark, collect_document_spans), KEY_COLUMNS, "left"
    )
    n_bytes = coalesce_zero(F.octet_length("text")).cast("bigint")
    return corpus.restore(
        with_spans.withColumn(
            "cut", remove_spans.asNondeterministic()("text", "spans")
        ),
        text=F.when(
            F.col("text").isNotNull(),
            F.make_valid_utf8(F.col("cut.kept").cast("string")),
        ),
        n_bytes=n_bytes,
        n_removed=n_bytes - F.octet_length("cut.kept"),
        removed_spans=F.col("cut.spans"),
        kept_bytes=F.col("cut.kept"),
    )


def _split_into_chunks(rows: DataFrame, window: int) -> DataFrame:
    """Split texts into chunks of ``bytes`` at offset ``start``, so that each window is in exactly one chunk."""
    texts = rows.filter(F.octet_length("text") >= window).select(
        *KEY_COLUMNS, F.col("text").cast("binary").alias("bytes")
    )
    starts = F.sequence(
        F.lit(0).cast("bigint"), F.length("bytes") - window, F.lit(SUFFIXES_PER_PIECE)
    )
    chunk = F.substring(
        "bytes",
        (F.col("start") + 1).cast("int"),
        F.lit(SUFFIXES_PER_PIECE + window - 1),
    )
    return texts.withColumn("start", F.explode(starts)).withColumn("bytes", chunk)


def _find_repeated_spans(
    chunks: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Return byte ranges (``start``, ``end``) that together cover the repeated windows in the chunks."""
    segments = materialise(
        chunks.sparkSession, lambda: _find_shared_segments(chunks, window, anchor_bytes)
    )
    is_skewed = F.col("load") > SUFFIXES_PER_BUCKET
    suffix_counts = dict(segments.groupBy(is_skewed).sum("suffixes").collect())
    spans = _sort_segments(
        segments.filter(~is_skewed), window, suffix_counts.get(False, 0)
    )
    if True not in suffix_counts:
        return spans

    # For skewed anchors, identical segments are already known duplicates. Recurse on the distinct ones with
    # longer anchors to split them further. This ends once an anchor spans the whole window, if not sooner.
    skewed = segments.filter(is_skewed)
    distinct = materialize(
        skewed.groupBy("bytes").agg(
            F.count("*").alias("n"), F.min(F.struct(*_CHUNK_KEY)).alias("at")
        )
    )
    duplicates = skewed.join(distinct.filter(F.col("n") > 1), "bytes", "left_semi")
    recursive_spans = _find_repeated_spans(
        distinct.select("at.*", "bytes"), window, window - (window - anchor_bytes) // 4
    )
    duplicate_spans = duplicates.select(
        *_CHUNK_KEY, (F.col("start") + F.length("bytes")).alias("end")
    )
    return spans.unionByName(duplicate_spans).unionByName(recursive_spans)


def _find_shared_segments(
    chunks: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Return segments whose anchor occurs more than once, with the anchor's total suffix count as ``load``."""

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "bytes"):
            runs = find_anchor_runs(TextBatch.of(batch["bytes"]), window, anchor_bytes)
            columns = [
                *batch.select(_CHUNK_KEY).take(runs.text).columns,
                runs.first,
                runs.windows,
                runs.anchor,
                runs.hits,
            ]
            yield pa.record_batch(columns, names=names)

    names = [*_CHUNK_KEY, "first", "suffixes", "anchor", "hits"]
    runs = materialize(
        chunks.mapInArrow(find_runs, ", ".join(f"{name} bigint" for name in names))
    )
    anchors = runs.groupBy("anchor").agg(
        F.sum("hits").alias("places"), F.sum("suffixes").alias("load")
    )
    shared_anchors = materialize(anchors.filter(F.col("places") > 1).drop("places"))
    run = F.struct("first", "suffixes", "anchor", "load")
    candidate_runs = materialize(
        runs.join(shared_anchors, "anchor")
        .groupBy(*_CHUNK_KEY)
        .agg(F.collect_set(run).alias("runs"))
    )
    segment = F.substring(
        "bytes",
        (F.col("first") + 1).cast("int"),
        (F.col("suffixes") + window - 1).cast("int"),
    )
    return (
        chunks.join(candidate_runs, _CHUNK_KEY)
        .select(*_CHUNK_KEY, "bytes", F.inline("runs"))
        .withColumns({"start": F.col("start") + F.col("first"), "bytes": segment})
        .drop("first")
    )


def _sort_segments(segments: DataFrame, window: int, n_suffixes: int) -> DataFrame:
    """Sort each anchor's suffixes and return spans for those whose first ``window`` bytes are duplicated."""

    def find_duplicate_spans(bucket: pa.Table) -> pa.Table:
        texts = TextBatch.of(bucket["bytes"].combine_chunks())
        counts = np.diff(texts.offsets) - window + 1
        segment_idx = parent_indices(counts)
        starts = concat_ranges(texts.offsets[:-1], counts)
        anchors = np.unique(bucket["anchor"].to_numpy(), return_inverse=True)[1]
        ranks = rank_suffixes(texts.data, starts, anchors[segment_idx], window)

        is_duplicate = np.bincount(ranks)[ranks] > 1
        segment_idx = segment_idx[is_duplicate]
        starts = (
            starts[is_duplicate]
            + (bucket["start"].to_numpy() - texts.offsets[:-1])[segment_idx]
        )
        segment_idx, starts, ends = merge_spans(segment_idx, starts, starts + window)
        return pa.table(
            [*bucket.select(KEY_COLUMNS).take(segment_idx).columns, starts, ends],
            names=[*_CHUNK_KEY, "end"],
        )

    n_buckets = choose_bucket_count(
        segments.sparkSession, n_suffixes, SUFFIXES_PER_BUCKET
    )
    bucketed = segments.select(
        *_CHUNK_KEY, "anchor", "bytes", hash_salt("anchor", n_buckets).alias("bucket")
    )
    return apply_per_bucket(
        bucketed,
        n_buckets,
        find_duplicate_spans,
        "id bigint, variant bigint, start bigint, end bigint",
    )


def _cut(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    batch = TextBatch.of(texts)
    doc_idx, spans = flatten_lists(spans)
    doc_idx, starts, ends = merge_spans(
        doc_idx, spans.field("start").to_numpy(), spans.field("end").to_numpy()
    )
    remaining = batch.without(
        batch.offsets[doc_idx] + starts, batch.offsets[doc_idx] + ends
    )
    return pa.StructArray.from_arrays(
        [remaining.to_arrow(), span_lists(len(texts), doc_idx, starts, ends)],
        ["kept", "spans"],
    )
