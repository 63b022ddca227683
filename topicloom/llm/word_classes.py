"""Clusters all words in a corpus with the exchange algorithm, using full bigram counts.

Words are partitioned into buckets, and each bigram is stored with both of its words. Any two buckets
store their shared bigrams in the same order, so class updates are sent as plain arrays without keys.
Tasks evaluate moves against the class transition matrix, the only data collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.llm.corpus import apply_per_bucket
from topicloom.llm.kernels.exchange import best_classes, log_likelihood
from topicloom.llm.kernels.hashing import mix64
from topicloom.llm.kernels.ragged import factorize, run_offsets, segment_sums
from topicloom.operators.layout import partitions_for
from topicloom.sources.scratch import IterationCheckpointer, materialize

TOKENS_PER_BUCKET = 750_000

# A packet's origin is the bucket that sent a class update, or a negative tag for the bucket's own data.
_PACKET_SCHEMA = "bucket bigint, origin bigint, data binary"
_PAIRS, _WORDS, _LINKS, _BORDERS, _CLASSES = range(-5, 0)

TokenRuns = Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]
Packet = tuple[int, int, bytes]


def cluster_words(
    texts: DataFrame,
    tokenize: TokenRuns,
    n_tokens: int,
    init_classes: Callable[[np.ndarray], np.ndarray],
    size: int,
    max_passes: int,
) -> tuple[DataFrame, np.ndarray]:
    """Return every ``token`` with its ``count`` and ``word_class``, and the class transition counts.

    ``tokenize`` yields the tokens of whole texts, about ``n_tokens`` in total, and ``init_classes``
    assigns their initial classes. Each pass finds the best class for every word. Moves that improve
    the likelihood individually can reduce it when combined; the pass is then retried with half of
    them, resampled on each pass, so the likelihood never decreases.
    """
    spark = texts.sparkSession
    dtype = np.min_scalar_type(size - 1)
    n_buckets = partitions_for(spark, n_tokens, TOKENS_PER_BUCKET)

    def partition_bigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tokens in tokenize(batches):
            yield from _packets_to_table(
                _partition_bigram_counts(tokens, n_buckets)
            ).to_batches()

    def build_state(packets: pa.Table) -> pa.Table:
        return _packets_to_table(
            _initialize_bucket(
                packets, n_buckets, lambda words: init_classes(words).astype(dtype)
            )
        )

    state = materialize(
        apply_per_bucket(
            texts.mapInArrow(partition_bigrams, _PACKET_SCHEMA),
            n_buckets,
            build_state,
            _PACKET_SCHEMA,
        )
    )
    graph, classes = state.filter(F.col("origin") < _CLASSES), state.filter(
        F.col("origin") >= _CLASSES
    )

    def map_buckets(
        classes: DataFrame, func: Callable[[_Bucket], pa.Table], schema: str
    ) -> DataFrame:
        return apply_per_bucket(
            graph.unionByName(classes),
            n_buckets,
            lambda rows: func(_Bucket(rows, size, dtype)),
            schema,
        )

    def count_transitions(classes: DataFrame) -> np.ndarray:
        cells = (
            map_buckets(classes, _Bucket.transitions, "cell bigint, count double")
            .groupBy("cell")
            .sum("count")
            .toArrow()
        )
        return (
            np.bincount(cells[0].to_numpy(), cells[1].to_numpy(), size * size)
            .astype(float)
            .reshape(size, size)
        )

    transitions = count_transitions(classes)
    checkpointer = IterationCheckpointer(spark)
    one_in = 1
    for pass_idx in range(max_passes):
        with checkpointer.step():
            while True:
                reassign = partial(
                    _Bucket.moved, transitions=transitions, one_in=one_in, seed=pass_idx
                )
                new_classes = materialize(
                    map_buckets(classes, reassign, _PACKET_SCHEMA)
                )
                new_transitions = count_transitions(new_classes)
                if np.array_equal(new_transitions, transitions) or log_likelihood(
                    new_transitions
                ) > log_likelihood(transitions):
                    break
                one_in *= 2
        has_converged = one_in == 1 and np.array_equal(new_transitions, transitions)
        classes, transitions = new_classes, new_transitions
        if has_converged:
            break
    return (
        map_buckets(
            classes, _Bucket.vocabulary, "token bigint, count bigint, word_class int"
        ),
        transitions,
    )


def _serialize_columns(**columns: np.ndarray) -> bytes:
    batch = pa.record_batch(columns)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_columns(data: bytes) -> list[np.ndarray]:
    batch = pa.ipc.open_stream(
        data, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
    return [column.to_numpy(zero_copy_only=False) for column in batch.columns]


def _packets_to_table(packets: Iterator[Packet]) -> pa.Table:
    return pa.table(list(map(list, zip(*packets))), names=["bucket", "origin", "data"])


def _assign_buckets(tokens: np.ndarray, n_buckets: int) -> np.ndarray:
    """Range-partition tokens into buckets, preserving their sort order."""
    return ((tokens >> 32) + (1 << 31)) * n_buckets >> 32


def _partition_bigram_counts(tokens: np.ndarray, n_buckets: int) -> Iterator[Packet]:
    """Count bigrams and emit each to the buckets of both its words. A text's first word follows an end token."""
    words, codes = factorize(tokens)
    bigrams, counts = np.unique(
        np.roll(codes, 1) * len(words) + codes, return_counts=True
    )
    first, second = np.divmod(bigrams, len(words))
    for precedes, word_idx, neighbour_idx in (
        (False, first, second),
        (True, second, first),
    ):
        order = (
            np.sort(word_idx << 32 | np.arange(len(word_idx))) & 0xFFFFFFFF
            if precedes
            else np.arange(len(word_idx))
        )
        bucket = _assign_buckets(words, n_buckets)[word_idx[order]]
        for start, end in pairwise(run_offsets(bucket)):
            rows = order[start:end]
            direction = np.full(end - start, precedes)
            data = _serialize_columns(
                word=words[word_idx[rows]],
                neighbour=words[neighbour_idx[rows]],
                precedes=direction,
                count=counts[rows],
            )
            yield int(bucket[start]), _PAIRS, data


def _initialize_bucket(
    packets: pa.Table, n_buckets: int, init_classes: Callable[[np.ndarray], np.ndarray]
) -> Iterator[Packet]:
    """Emit a bucket's words, its aggregated bigram counts sorted by neighbour bucket, and its initial classes."""
    bucket = packets["bucket"][0].as_py()
    word, neighbour, precedes, count = map(
        np.concatenate, zip(*map(_deserialize_columns, packets["data"].to_pylist()))
    )
    vocab, codes = factorize(np.concatenate([word, neighbour]))
    word_idx, neighbour_idx = np.split(codes, 2)
    bigram_key = (
        np.where(
            precedes,
            neighbour_idx * len(vocab) + word_idx,
            word_idx * len(vocab) + neighbour_idx,
        )
        * 2
        + precedes
    )
    peer_bucket = _assign_buckets(neighbour, n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(bigram_key)
    order = order[np.argsort(peer_bucket[order], kind="stable")]
    offsets = run_offsets(bigram_key[order])
    count, unique_idx = segment_sums(count[order], offsets), order[offsets[:-1]]
    is_self_loop, precedes, peer_bucket = (
        (word == neighbour)[unique_idx],
        precedes[unique_idx],
        peer_bucket[unique_idx],
    )
    tokens, word = factorize(word[unique_idx])

    def sum_by_word(mask: np.ndarray) -> np.ndarray:
        return np.bincount(word[mask], count[mask], len(tokens)).astype(np.int64)

    yield bucket, _WORDS, _serialize_columns(
        token=tokens,
        count=sum_by_word(precedes),
        doubled=sum_by_word(precedes & is_self_loop),
    )
    word, precedes, count, peer_bucket = (
        column[~is_self_loop] for column in (word, precedes, count, peer_bucket)
    )
    word, count = (
        column.astype(np.min_scalar_type(column.max(initial=0)))
        for column in (word, count)
    )
    yield bucket, _LINKS, _serialize_columns(word=word, precedes=precedes, count=count)
    peers, starts = np.unique(peer_bucket, return_index=True)
    yield bucket, _BORDERS, _serialize_columns(other=peers, start=starts)
    yield from _emit_class_updates(bucket, init_classes(tokens), word, peers, starts)


def _emit_class_updates(
    bucket: int,
    classes: np.ndarray,
    word: np.ndarray,
    peers: np.ndarray,
    starts: np.ndarray,
) -> Iterator[Packet]:
    """Emit a bucket's class assignments: per word to itself, and per bigram to each bucket holding neighbours."""
    yield bucket, _CLASSES, classes.tobytes()
    for peer, update in zip(peers.tolist(), np.split(classes[word], starts[1:])):
        # When both words are in the same bucket, the bigram's two entries are adjacent, so swap them.
        yield peer, bucket, (
            update.reshape(-1, 2)[:, ::-1] if peer == bucket else update
        ).tobytes()


class _Bucket:
    """One partition of the vocabulary, with all its bigrams and the classes of both words in each."""

    def __init__(self, packets: pa.Table, size: int, dtype: np.dtype) -> None:
        payloads = dict(
            sorted(zip(packets["origin"].to_pylist(), packets["data"].to_pylist()))
        )
        self.number = packets["bucket"][0].as_py()
        self.size = size
        self.tokens, self.totals, self.doubled = _deserialize_columns(
            payloads.pop(_WORDS)
        )
        self.word, self.precedes, self.count = _deserialize_columns(
            payloads.pop(_LINKS)
        )
        self.borders = _deserialize_columns(payloads.pop(_BORDERS))
        self.classes = np.frombuffer(payloads.pop(_CLASSES), dtype)
        self.neighbours = np.frombuffer(b"".join(payloads.values()), dtype)

    def transitions(self) -> pa.Table:
        classes = self.classes.astype(np.int64)
        n_cells = self.size * self.size
        counts = np.bincount(classes * (self.size + 1), self.doubled, n_cells)
        counts += np.bincount(
            (classes * self.size)[self.word] + self.neighbours,
            self.count * ~self.precedes,
            n_cells,
        )
        return pa.table({"cell": np.flatnonzero(counts), "count": counts[counts > 0]})

    def moved(self, transitions: np.ndarray, one_in: int, seed: int) -> pa.Table:
        context = self.precedes * self.size + self.neighbours
        best = best_classes(
            transitions, self.classes, self.doubled, self.word, context, self.count
        )
        classes = np.where(mix64(self.tokens + seed) % one_in == 0, best, self.classes)
        return _packets_to_table(
            _emit_class_updates(self.number, classes, self.word, *self.borders)
        )

    def vocabulary(self) -> pa.Table:
        return pa.table(
            {
                "token": self.tokens,
                "count": self.totals,
                "word_class": self.classes.astype(np.int32),
            }
        )
