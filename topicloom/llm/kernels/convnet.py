"""A convolutional text classifier (Kim, 2014) on hashed word embeddings."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from topicloom.llm.kernels.hashing import hash_spans
from topicloom.llm.kernels.ragged import lengths_to_offsets, concat_ranges
from topicloom.llm.kernels.texts import TextBatch

_WORD_BYTES = ~np.isin(
    np.arange(256), list((string.whitespace + string.punctuation).encode())
)
_STEM_BYTES = 4
_PADDING = 0

_BATCH_TEXTS = 32
_MIN_STEPS = 400
_LEARNING_RATE = 0.01
_EMBEDDING_RATE = 0.5
_WEIGHT_DECAY = 1e-3


class Features(NamedTuple):
    """Embedding indices, as one column of three per word, and the column offset of each text."""

    rows: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, num_buckets: int, padding: int) -> Features:
        """Hash each word to three indices: two from the full word, to tolerate a collision, and one from its prefix.

        Case and ASCII punctuation are ignored. Padding after each text keeps filters from crossing into the next.
        """
        words = TextBatch.of(texts).lowered().words(_WORD_BYTES)
        word_hashes = words.hashes()
        stem_hashes = hash_spans(
            words.data, words.starts, np.minimum(words.ends, words.starts + _STEM_BYTES)
        )
        offsets = lengths_to_offsets(words.counts() + padding)
        rows = np.full((3, offsets[-1]), _PADDING, np.int32)
        positions = concat_ranges(offsets[:-1], words.counts())
        for row, hashes in zip(
            rows,
            (
                word_hashes >> 32,
                word_hashes & 0xFFFFFFFF,
                stem_hashes >> 16 & 0xFFFFFFFF,
            ),
        ):
            row[positions] = 1 + (hashes * (num_buckets - 1) >> 32)
        return cls(rows, offsets)

    @classmethod
    def joined(cls, batches: Sequence[Features]) -> Features:
        lengths = np.concatenate([np.diff(batch.offsets) for batch in batches])
        return cls(
            np.hstack([batch.rows for batch in batches]), lengths_to_offsets(lengths)
        )

    def take(self, text_indices: np.ndarray) -> Features:
        lengths = np.diff(self.offsets)[text_indices]
        return self._replace(
            rows=self.rows[:, concat_ranges(self.offsets[text_indices], lengths)],
            offsets=lengths_to_offsets(lengths),
        )


class Network(NamedTuple):
    """Model parameters. ``filters`` has shape (offset, filter, dimension); ``reach`` masks each filter to its width."""

    embeddings: np.ndarray
    filters: np.ndarray
    reach: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def features(self, texts: pa.Array) -> Features:
        return Features.of(texts, len(self.embeddings), len(self.filters))

    def _convolve(self, features: Features) -> tuple[np.ndarray, np.ndarray]:
        """Return the word vectors and each filter's output for the window starting at each word."""
        vectors = sum(self.embeddings.take(row, axis=0) for row in features.rows)
        feature_maps = self.filters[0] @ vectors.T
        for offset in range(1, len(self.filters)):
            feature_maps[:, :-offset] += self.filters[offset] @ vectors[offset:].T
        # Mask all but the first window starting in the padding, since the rest cross the text boundary.
        for offset_from_end in range(1, len(self.filters)):
            feature_maps[:, features.offsets[1:] - offset_from_end] = -np.inf
        return vectors, feature_maps

    def _decide(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled.T + self.filter_bias, 0)
        return hidden, 0.5 + 0.5 * np.tanh(
            (hidden.astype(np.float64) @ self.weights + self.bias) / 2
        )

    def predict(self, features: Features) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        _, feature_maps = self._convolve(features)
        return self._decide(
            np.maximum.reduceat(feature_maps, features.offsets[:-1], axis=1)
        )[1]

    def gradients(
        self, features: Features, labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Compute gradients of the mean log loss.

        Return the dense parameter gradients, the word positions selected by max pooling, and the
        word vector gradients at those positions.
        """
        vectors, feature_maps = self._convolve(features)
        text_maps = np.split(feature_maps, features.offsets[1:-1], axis=1)
        argmax_positions = features.offsets[:-1, None] + np.array(
            [text_map.argmax(axis=1) for text_map in text_maps]
        )
        hidden, probabilities = self._decide(
            np.take_along_axis(feature_maps, argmax_positions.T, axis=1)
        )

        grad_logits = ((probabilities - labels) / len(labels)).astype(np.float32)
        grad_pooled = grad_logits[:, None] * self.weights * (hidden > 0)
        positions = argmax_positions + np.arange(len(self.filters))[:, None, None]
        grad_filters = (
            np.einsum("tf,otfd->ofd", grad_pooled, vectors[positions]) * self.reach
        )
        grad_vectors = grad_pooled[None, :, :, None] * self.filters[:, None]
        dense_grads = [
            grad_filters,
            grad_pooled.sum(axis=0),
            grad_logits @ hidden,
            grad_logits.sum(keepdims=True),
        ]
        return dense_grads, positions.ravel(), grad_vectors.reshape(positions.size, -1)


def _compute_log_count_ratios(
    features: Features, labels: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Return each hash bucket's log-count ratio for label 1, minus a standard error penalty and clipped at zero."""
    counts = np.zeros((2, num_buckets))
    for text_index, label in enumerate(labels):
        counts[
            label,
            features.rows[
                :, features.offsets[text_index] : features.offsets[text_index + 1]
            ].ravel(),
        ] += 1
    counts[:, _PADDING] = 0
    class_fractions = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    rates = (counts + class_fractions) / class_fractions
    return np.maximum(np.log(rates[1] / rates[0]) - 3 / np.sqrt(counts[1] + 0.5), 0)


def init_network(
    num_buckets: int,
    embedding_dim: int,
    widths: Sequence[int],
    filters_per_width: int,
    seed: int,
) -> Network:
    """Initialize zero embeddings and small random filters, half of which are biased toward the first dimension."""
    rng = np.random.default_rng(seed)
    filter_widths = np.repeat(widths, filters_per_width)
    filter_mask = (np.arange(max(widths))[:, None] < filter_widths)[:, :, None].astype(
        np.float32
    )
    filters = rng.normal(
        0, 0.1, (max(widths), len(filter_widths), embedding_dim)
    ).astype(np.float32)
    filters[:, ::2, 0] += 0.5
    weights = np.where(np.arange(len(filter_widths)) % 2 == 0, 0.1, 0).astype(
        np.float32
    )
    embeddings = np.zeros((num_buckets, embedding_dim), np.float32)
    return Network(
        embeddings,
        filters * filter_mask,
        filter_mask,
        np.zeros_like(weights),
        weights,
        np.zeros(1, np.float32),
    )


def train(
    network: Network, features: Features, labels: np.ndarray, epochs: int, seed: int
) -> None:
    """Fit the network in place, using Adam for the dense parameters and SGD for the embeddings.

    Max pooling propagates gradients to only a few words per text, so rare predictive words are
    learned slowly. To compensate, the first embedding dimension is initialized to each bucket's
    log-count ratio for label 1. Batches use class-balanced sampling.
    """
    rng = np.random.default_rng(seed)
    network.embeddings[:, 0] = _compute_log_count_ratios(
        features, labels, len(network.embeddings)
    )
    dense_params = [network.filters, network.filter_bias, network.weights, network.bias]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in dense_params] for _ in range(2)
    )
    sample_weights = 1 / np.bincount(labels)[labels]
    num_steps = max(epochs * len(labels) // _BATCH_TEXTS, _MIN_STEPS)
    for step, text_indices in enumerate(
        rng.choice(
            len(labels),
            (num_steps, _BATCH_TEXTS),
            p=sample_weights / sample_weights.sum(),
        ),
        1,
    ):
        batch = features.take(text_indices)
        dense_grads, positions, grad_vectors = network.gradients(
            batch, labels[text_indices]
        )
        for param, grad, first_moment, second_moment in zip(
            dense_params, dense_grads, first_moments, second_moments
        ):
            grad = grad + _WEIGHT_DECAY * param
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= (
                _LEARNING_RATE
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
        for embedding_indices in batch.rows[:, positions]:
            np.subtract.at(
                network.embeddings, embedding_indices, _EMBEDDING_RATE * grad_vectors
            )
        network.embeddings[_PADDING] = 0
