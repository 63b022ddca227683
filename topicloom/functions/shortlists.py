"""Running top-k selection for a batch of queries. The module is pickled by value."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class TopKCollector:
    """Collects each query's top ``k`` of ``size`` items that meet its score threshold. Lower item indices win ties.

    Scores are rounded half up to ``digits`` decimals. ``barred`` encodes excluded pairs as ``query * size + item``.
    Each query buffers ``2 * k`` items; a full buffer is pruned to its top ``k`` and the threshold is raised.
    """

    def __init__(
        self, thresholds: np.ndarray, barred: np.ndarray, k: int, size: int, digits: int
    ) -> None:
        self.k = k
        self.size = size
        self.scale = 10.0**digits
        self.floors = thresholds.astype(np.float64)
        self._last = np.full(len(thresholds), size)
        self._barred = np.sort(barred).astype(np.int64)
        self._scores = np.full((len(thresholds), 2 * k), -np.inf)
        self._items = np.zeros((len(thresholds), 2 * k), np.int32)
        self._filled = np.zeros(len(thresholds), np.int64)

    def rounded(self, products: np.ndarray) -> np.ndarray:
        return np.floor(products * self.scale + 0.5) / self.scale

    def least(self, query: np.ndarray) -> np.ndarray:
        """Return a lower bound on the products that can meet each query's threshold after rounding."""
        return self.floors[query] * (1 - 1e-9) - 1 / self.scale

    def is_barred(self, query: np.ndarray, item: np.ndarray) -> np.ndarray:
        pair_keys = query * self.size + item
        if not len(self._barred):
            return np.zeros(pair_keys.shape, bool)
        return (
            self._barred.take(np.searchsorted(self._barred, pair_keys), mode="clip")
            == pair_keys
        )

    def offer(self, query: np.ndarray, item: np.ndarray, products: np.ndarray) -> None:
        """Add candidate pairs. Each pair may be offered only once, and a query's pairs must be contiguous."""
        score = self.rounded(products)
        capacity = 2 * self.k
        pending = ~self.is_barred(query, item)
        while pending.any():
            threshold = self.floors[query]
            eligible = np.flatnonzero(
                pending
                & (
                    (score > threshold)
                    | ((score == threshold) & (item < self._last[query]))
                )
            )
            query = query[eligible]
            item = item[eligible]
            score = score[eligible]
            starts = np.flatnonzero(np.diff(query, prepend=-1))
            unique_queries = query[starts]
            counts = np.diff(starts, append=len(query))
            position = np.arange(len(query)) + np.repeat(
                self._filled[unique_queries] - starts, counts
            )
            fits = position < capacity
            pending = position >= capacity
            slots = (query * capacity + position)[fits]
            self._scores.put(slots, score[fits])
            self._items.put(slots, item[fits])
            self._filled[unique_queries] += counts
            if len(
                full_queries := unique_queries[self._filled[unique_queries] >= capacity]
            ):
                self._cut(full_queries)

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, item indices and scores, sorted by query and then by descending score."""
        self._cut(np.arange(len(self.floors)))
        query, position = np.nonzero(np.arange(self.k) < self._filled[:, None])
        return query, self._items[query, position], self._scores[query, position]

    def _cut(self, query: np.ndarray) -> None:
        order = np.argsort(-self._scores[query], axis=1) + query[:, None] * 2 * self.k
        scores = self._scores.take(order)
        dense_ranks = np.zeros(order.shape, np.int64)
        np.cumsum(scores[:, 1:] != scores[:, :-1], axis=1, out=dense_ranks[:, 1:])
        self._items[query, : self.k] = (
            np.sort(dense_ranks << 32 | self._items.take(order), axis=1)[:, : self.k]
            & 0xFFFFFFFF
        )
        scores[:, self.k :] = -np.inf
        self._scores[query], self._filled[query] = scores, np.minimum(
            self._filled[query], self.k
        )
        at_limit = query[self._filled[query] == self.k]
        self.floors[at_limit], self._last[at_limit] = (
            self._scores[at_limit, self.k - 1],
            self._items[at_limit, self.k - 1],
        )
