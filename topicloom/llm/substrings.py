"""Removes passages that already occur in an earlier document or earlier in the same document.

Each sliding window of words gets a Rabin-Karp hash, and the hashes are counted across the corpus.
Occurrences after the first are merged into maximal intervals, which are then removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.llm.corpus import KEY_COLUMNS, SPANS_TYPE, Corpus, materialise, total
from topicloom.llm.fingerprints import Occurrences, find_duplicate_fingerprints
from topicloom.llm.kernels.hashing import BASES, rabin_karp
from topicloom.llm.kernels.ragged import (
    flatten_lists,
    merge_spans,
    concat_ranges,
    span_lists,
)
from topicloom.llm.kernels.texts import TextBatch, iter_bounded_slices
from topicloom.operators.layout import Lookup

_BYTES_PER_WORD = 5


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a smaller offset in the same one.
    Duplicates are detected on the original input. Returns every row of ``docs`` with the remaining
    ``text`` plus ``n_words``, ``n_removed`` and ``removed_spans`` (word positions, end exclusive),
    overwriting columns of the same names. Whitespace between remaining words is preserved.

    Null text stays null and has zero words; text shorter than a window is unchanged. Null ids sort
    last, different texts with the same id are ordered by hash, and duplicate rows count as one
    document, so they get the same result. Windows are compared by hash: the false positive
    probability is about 2^-44 per window, regardless of corpus size.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    corpus = Corpus(docs)
    rows = _zero_unique_id_variants(corpus.rows)
    duplicates = materialise(
        corpus.spark,
        lambda: _find_repeated_windows(rows.select(*KEY_COLUMNS, "text"), window),
    )

    @F.arrow_udf(f"text string, n_words bigint, n_removed bigint, spans {SPANS_TYPE}")
    def remove_windows(texts: pa.Array, starts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _cut(texts[chunk], starts[chunk], window)
                for chunk in iter_bounded_slices(texts)
            ]
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate it into downstream filters.
    result = rows.join(duplicates, KEY_COLUMNS, "left").withColumn(
        "cut", remove_windows.asNondeterministic()("text", "starts")
    )
    return corpus.restore(
        result,
        text=F.when(F.col("text").isNotNull(), F.col("cut.text")),
        n_words=F.col("cut.n_words"),
        n_removed=F.col("cut.n_removed"),
        removed_spans=F.col("cut.spans"),
    )


def _zero_unique_id_variants(rows: DataFrame) -> DataFrame:
    """Set ``variant`` to zero where the id is already unique, since the key is shuffled with every window."""
    duplicate_ids = Lookup.of(rows.groupBy("id").count().filter(F.col("count") > 1))
    variant = F.when(F.col("count").isNull(), 0).otherwise(F.col("variant"))
    return (
        rows.join(duplicate_ids.side, "id", "left")
        .withColumn("variant", variant)
        .drop("count")
    )


def _find_repeated_windows(rows: DataFrame, window: int) -> DataFrame:
    """Return the ``starts`` of windows that also occur earlier, with one row per affected document."""

    def hash_windows(batch: pa.RecordBatch) -> Occurrences:
        words = TextBatch.of(batch["text"]).words()
        counts = np.maximum(words.counts() - window + 1, 0)
        tokens = words.hashes()
        starts = concat_ranges(words.offsets[:-1], counts)
        fingerprints, routing_hashes = (
            rabin_karp(tokens, starts, starts + window, base) for base in BASES
        )
        keys = [np.repeat(batch[name].to_numpy(), counts) for name in KEY_COLUMNS]
        return Occurrences(
            fingerprints, routing_hashes, [*keys, concat_ranges(0, counts)]
        )

    estimated_windows = total(rows, F.octet_length("text")) // _BYTES_PER_WORD
    duplicates = find_duplicate_fingerprints(
        rows,
        hash_windows,
        {"id": "bigint", "variant": "bigint", "start": "int"},
        estimated_windows,
    )
    # A document's windows are spread across all buckets, so map-side aggregation would not help.
    later_occurrences = duplicates.filter(~F.col("is_first")).repartition(*KEY_COLUMNS)
    return later_occurrences.groupBy(*KEY_COLUMNS).agg(
        F.collect_set("start").alias("starts")
    )


def _cut(texts: pa.Array, window_starts: pa.ListArray, window: int) -> pa.StructArray:
    batch = TextBatch.of(texts)
    words = batch.words()
    doc_idx, starts = flatten_lists(window_starts)
    doc_idx, starts, ends = merge_spans(
        doc_idx, starts.to_numpy(), starts.to_numpy() + window
    )

    # Remove each span with its trailing whitespace, or with its leading whitespace if it ends the text.
    first_word = words.offsets[doc_idx] + starts
    next_word = words.offsets[doc_idx] + ends
    is_at_end = next_word == words.offsets[doc_idx + 1]
    whitespace_start = np.where(
        starts > 0, words.ends[first_word - 1], batch.offsets[doc_idx]
    )
    remaining = batch.without(
        np.where(is_at_end, whitespace_start, words.starts[first_word]),
        np.where(
            is_at_end, batch.offsets[doc_idx + 1], np.append(words.starts, 0)[next_word]
        ),
    )
    n_removed = np.bincount(doc_idx, ends - starts, len(texts)).astype(np.int64)
    return pa.StructArray.from_arrays(
        [
            remaining.to_arrow().cast(pa.string()),
            words.counts(),
            n_removed,
            span_lists(len(texts), doc_idx, starts, ends),
        ],
        ["text", "n_words", "n_removed", "spans"],
    )
