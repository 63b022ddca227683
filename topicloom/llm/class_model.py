"""Scores texts with a class-based bigram model: P(word | previous) = P(class | previous class) P(word | class).

Tokens are ASCII-lowercased words plus one end token per text. Every word in the training texts is
counted and assigned a class based on its own context; counts and classes are stored in a table.
The exchange algorithm is initialised from a clustering of *units*: each frequent word is a unit, and
the rest are bucketed by suffix. Only out-of-vocabulary words fall back to their suffix bucket's class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.functions.columns import coalesce_zero
from topicloom.llm.corpus import KEY_COLUMNS, Corpus, materialise
from topicloom.llm.kernels.exchange import count_class_bigrams, cluster
from topicloom.llm.kernels.hashing import mix64
from topicloom.llm.kernels.ragged import (
    flatten_lists,
    list_array,
    lengths_to_offsets,
    run_offsets,
    segment_sums,
)
from topicloom.llm.kernels.texts import TextBatch, split_batches_by_bytes
from topicloom.llm.word_classes import cluster_words
from topicloom.sources.scratch import materialize

#: Additive smoothing constant, added to every word count and used as the count of an unknown word.
PSEUDO_COUNT = 0.5

# A token is the word's hash, with a hash of its last two bytes in the low bits. The end token is zero.
_SUFFIX_BUCKETS = 256
_END_TOKEN = 0

_TOKEN_COUNT_BATCH_SIZE = 4_000_000
_BIGRAM_BATCH_SIZE = 1_500_000


@dataclass(frozen=True)
class ClassSettings:
    classes: int = 64
    passes: int = 8
    #: Maximum number of most frequent words whose initial class is chosen individually rather than by suffix.
    clustered_words: int = 2048
    #: Maximum number of words to broadcast; the rest are looked up with a join. Does not affect scores.
    broadcast_words: int = 500_000


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened tokens of all texts and the offset of each text."""
    words = TextBatch.of(texts).lowered().words()
    suffixes = (
        words.data[np.maximum(words.ends - 2, words.starts)].astype(np.int64) << 8
        | words.data[words.ends - 1]
    )
    tokens = (
        words.hashes() // _SUFFIX_BUCKETS * _SUFFIX_BUCKETS
        + mix64(suffixes) % _SUFFIX_BUCKETS
    ).view(np.int64)
    return np.insert(tokens, words.offsets[1:], _END_TOKEN), words.offsets + np.arange(
        len(words.offsets)
    )


def _map_tokens_to_units(tokens: np.ndarray, clustered_tokens: pd.Index) -> np.ndarray:
    indices = clustered_tokens.get_indexer(tokens)
    return np.where(
        indices >= 0, indices, len(clustered_tokens) + (tokens & (_SUFFIX_BUCKETS - 1))
    )


class _ScoringTables(NamedTuple):
    """Lookup tables broadcast for scoring. Their size is bounded by the settings."""

    clustered: pd.Index
    #: Initial class of each unit, also used for unknown words.
    classes: np.ndarray
    #: log10(P(class | previous class) / smoothed class count).
    steps: np.ndarray
    common: pd.Index
    #: log10 of each common word's smoothed count. The last entry is for unknown words.
    weights: np.ndarray
    common_classes: np.ndarray

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's index in ``common`` and its class. Missing tokens get -1 and their suffix's class."""
        indices = self.common.get_indexer(tokens)
        classes = self.classes[len(self.clustered) + (tokens & (_SUFFIX_BUCKETS - 1))]
        classes[indices >= 0] = self.common_classes[indices[indices >= 0]]
        return indices, classes


@dataclass(frozen=True)
class ClassModel:
    """A trained model. ``rare_counts`` holds ``token``, ``count`` and ``word_class`` for non-broadcast words."""

    train_tokens: int
    distinct_tokens: int
    rare_counts: DataFrame
    tables: _ScoringTables

    @classmethod
    def train(
        cls, docs: DataFrame, settings: ClassSettings = ClassSettings()
    ) -> ClassModel:
        """Train on the ``text`` column. Null text is treated as empty; with no rows, all texts are scored alike."""
        if settings.classes < 2:
            raise ValueError("the end of a text and the words need a class each")
        texts = docs.select(F.col("text").cast("string"))
        token_counts = materialise(docs.sparkSession, lambda: _count_tokens(texts))
        # Safe to collect: the number of distinct counts grows with the square root of the corpus size.
        count_histogram = sorted(
            token_counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
        )

        def is_in_top_k(k: int) -> Column:
            ranks = np.cumsum([num_words for _, num_words in count_histogram])
            return F.col("count") > next(
                (count for (count, _), rank in zip(count_histogram, ranks) if rank > k),
                0,
            )

        is_clustered = is_in_top_k(settings.clustered_words) | (
            F.col("token") == _END_TOKEN
        )
        frequent_tokens = np.sort(
            token_counts.where(is_clustered).toArrow()["token"].to_numpy()
        )
        clustered_tokens = pd.Index(
            np.append(_END_TOKEN, frequent_tokens[frequent_tokens != _END_TOKEN])
        )
        unit_classes = cluster(
            _count_bigrams(texts, clustered_tokens), settings.classes, settings.passes
        )
        train_tokens = sum(count * num_words for count, num_words in count_histogram)
        vocabulary, transitions = _assign_word_classes(
            texts, train_tokens, clustered_tokens, unit_classes, settings
        )

        # Each suffix bucket also counts as one unknown word.
        class_sizes = np.bincount(
            unit_classes[len(clustered_tokens) :], minlength=settings.classes
        )
        for word_class, num_known in vocabulary.groupBy("word_class").count().collect():
            class_sizes[word_class] += num_known
        transition_scores = _smooth_transitions(transitions, class_sizes)

        is_common = is_in_top_k(settings.broadcast_words)
        common_words = vocabulary.where(is_common).toArrow()
        common_tokens = pd.Index(common_words["token"].to_numpy())
        weights = np.log10(
            np.append(common_words["count"].to_numpy(), 0) + PSEUDO_COUNT
        )
        return cls(
            train_tokens=train_tokens,
            distinct_tokens=sum(num_words for _, num_words in count_histogram),
            rare_counts=vocabulary.where(~is_common),
            tables=_ScoringTables(
                clustered_tokens,
                unit_classes,
                transition_scores,
                common_tokens,
                weights,
                common_words["word_class"].to_numpy(),
            ),
        )

    def classes_of(self, text: str) -> list[int]:
        """Return the class of each word in ``text``."""
        tokens = _tokenize(pa.array([text]))[0][:-1]
        indices, classes = self.tables.look_up(tokens)
        unmatched_tokens, rare_classes = tokens[indices < 0].tolist(), {}
        if unmatched_tokens and self.distinct_tokens > len(self.tables.common):
            rare_classes = dict(
                self.rare_counts.where(F.col("token").isin(unmatched_tokens))
                .select("token", "word_class")
                .collect()
            )
        return [
            rare_classes.get(token, default_class)
            for token, default_class in zip(tokens.tolist(), classes.tolist())
        ]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return every row of ``docs`` with these columns added, replacing any with the same names:

        - ``n_tokens``, and ``n_known``, the number of those tokens seen in training;
        - ``score``, the log10 probability of the text, and per-token ``perplexity``;
        - ``base_score``, the log10 probability under a smoothed unigram model.

        Null text has only the end token. IDs may be null or duplicated, and identical texts get the same scores.
        """
        corpus = Corpus(docs)
        scores = materialise(
            corpus.spark, lambda: self._sums(corpus.rows.select(*KEY_COLUMNS, "text"))
        )
        log_total_count = np.log10(
            self.train_tokens + PSEUDO_COUNT * (self.distinct_tokens + 1)
        )
        score = F.col("weight") + F.col("steps")
        return corpus.restore(
            corpus.rows.join(scores, KEY_COLUMNS),
            n_tokens=F.col("n_tokens"),
            n_known=F.col("n_known"),
            base_score=F.col("weight") - F.col("n_tokens") * float(log_total_count),
            score=score,
            perplexity=F.pow(10, -score / F.col("n_tokens")),
        )

    def _sums(self, docs: DataFrame) -> DataFrame:
        """Sum score terms per document. Non-broadcast words start as unknown; a join then corrects the rare ones."""
        broadcast_tables = docs.sparkSession.sparkContext.broadcast(tuple(self.tables))
        transition_scores = self.tables.steps
        dtype = np.min_scalar_type(len(self.tables.steps) - 1)

        def sum_common_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tables = _ScoringTables(*broadcast_tables.value)
            for batch in split_batches_by_bytes(batches):
                tokens, offsets = _tokenize(batch["text"])
                indices, classes = tables.look_up(tokens)
                unmatched_indices = np.flatnonzero(indices < 0)
                unmatched_offsets = np.searchsorted(unmatched_indices, offsets)
                doc_positions = (
                    unmatched_indices
                    - np.repeat(offsets[:-1], np.diff(unmatched_offsets))
                ).astype(np.int32)
                yield pa.record_batch(
                    {
                        **{name: batch[name] for name in KEY_COLUMNS},
                        "n_tokens": np.diff(offsets),
                        "classes": [
                            doc_classes.tobytes()
                            for doc_classes in np.split(
                                classes.astype(dtype), offsets[1:-1]
                            )
                        ],
                        "weight": segment_sums(tables.weights[indices], offsets),
                        "token": list_array(
                            unmatched_offsets, tokens[unmatched_indices]
                        ),
                        "place": list_array(unmatched_offsets, doc_positions),
                    }
                )

        def sum_transition_scores(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_bytes(batches, "classes"):
                classes = np.frombuffer(
                    bytearray().join(batch["classes"].to_pylist()), dtype
                )
                offsets = lengths_to_offsets(batch["n_tokens"].to_numpy())
                row_indices, rare_words = flatten_lists(batch["rare"])
                classes[offsets[row_indices] + rare_words.field("place").to_numpy()] = (
                    rare_words.field("word_class").to_numpy()
                )
                totals = segment_sums(
                    transition_scores[np.roll(classes, 1), classes], offsets
                )
                yield batch.drop_columns(["classes", "rare"]).append_column(
                    "steps", pa.array(totals)
                )

        base_schema = "id bigint, variant bigint, n_tokens bigint"
        schema = f"{base_schema}, classes binary, weight double, token array<bigint>, place array<int>"
        partial_scores = materialize(
            docs.mapInArrow(sum_common_weights, schema).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        rare_corrections = (
            partial_scores.select("row", F.inline(F.arrays_zip("token", "place")))
            .join(self.rare_counts, "token")
            .groupBy("row")
            .agg(
                F.collect_list(F.struct("place", "word_class")).alias("rare"),
                F.sum(F.log10(F.col("count") / PSEUDO_COUNT + 1)).alias("credit"),
            )
        )
        with_corrections = partial_scores.withColumn(
            "common", F.col("n_tokens") - F.size("place")
        ).join(rare_corrections, "row", "left")
        corrected_scores = with_corrections.select(
            *KEY_COLUMNS,
            "n_tokens",
            (F.col("common") + coalesce_zero(F.array_size("rare"))).alias("n_known"),
            (F.col("weight") + coalesce_zero("credit")).alias("weight"),
            "classes",
            "rare",
        )
        return corrected_scores.mapInArrow(
            sum_transition_scores,
            f"{base_schema}, n_known bigint, weight double, steps double",
        ).dropDuplicates(KEY_COLUMNS)


def _iter_token_batches(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[np.ndarray]:
    """Yield arrays of roughly ``length`` tokens without splitting a text across arrays."""
    buffer = []
    for batch in split_batches_by_bytes(batches):
        buffer.append(_tokenize(batch["text"])[0])
        if sum(map(len, buffer)) >= length:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _assign_word_classes(
    texts: DataFrame,
    num_tokens: int,
    clustered_tokens: pd.Index,
    unit_classes: np.ndarray,
    settings: ClassSettings,
) -> tuple[DataFrame, np.ndarray]:
    """Run exchange clustering from the unit classes and return the materialised vocabulary and class transitions."""
    iter_batches, transitions = (
        partial(_iter_token_batches, length=_BIGRAM_BATCH_SIZE),
        None,
    )

    def build_vocabulary() -> DataFrame:
        nonlocal transitions
        words, transitions = cluster_words(
            texts,
            iter_batches,
            num_tokens,
            lambda tokens: unit_classes[_map_tokens_to_units(tokens, clustered_tokens)],
            settings.classes,
            settings.passes,
        )
        return words

    vocabulary = materialise(texts.sparkSession, build_vocabulary)
    return vocabulary, transitions


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in map(
            np.sort, _iter_token_batches(batches, _TOKEN_COUNT_BATCH_SIZE)
        ):
            offsets = run_offsets(tokens)
            yield pa.record_batch(
                {"token": tokens[offsets[:-1]], "count": np.diff(offsets)}
            )

    return (
        texts.mapInArrow(count_partition, "token bigint, count bigint")
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
    )


def _count_bigrams(texts: DataFrame, clustered_tokens: pd.Index) -> np.ndarray:
    """Return the matrix of unit bigram counts. The first word of a text is counted as following the end token."""
    num_units = len(clustered_tokens) + _SUFFIX_BUCKETS

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_units * num_units, np.int64)
        for batch in split_batches_by_bytes(batches):
            units = _map_tokens_to_units(_tokenize(batch["text"])[0], clustered_tokens)
            np.add.at(counts, np.roll(units, 1) * num_units + units, 1)
        pairs = np.flatnonzero(counts)
        yield pa.record_batch({"pair": pairs, "count": counts[pairs]})

    pair_counts = (
        texts.mapInArrow(count_partition, "pair bigint, count bigint")
        .groupBy("pair")
        .sum("count")
        .toArrow()
    )
    bigrams = np.zeros(num_units * num_units)
    bigrams[pair_counts[0].to_numpy()] = pair_counts[1].to_numpy()
    return bigrams.reshape(num_units, num_units)


def _smooth_transitions(transitions: np.ndarray, class_sizes: np.ndarray) -> np.ndarray:
    """Return log10(transition probability / smoothed class count), Witten-Bell interpolated with class frequencies."""
    class_counts = transitions.sum(axis=0) + PSEUDO_COUNT * class_sizes
    distinct_successors = np.maximum(np.count_nonzero(transitions, axis=1), 1)[:, None]
    probs = (transitions + distinct_successors * class_counts / class_counts.sum()) / (
        transitions.sum(axis=1, keepdims=True) + distinct_successors
    )
    # Empty classes can be skipped because no token maps to them.
    return np.log10(
        np.divide(probs, class_counts, out=np.ones_like(probs), where=class_counts > 0)
    )
