"""A tree index for maximum inner product search over non-negative item vectors, with per-query pruning.

Each node stores a bounding vector, the element-wise maximum of its items, which gives an upper bound on their scores.
Factor vectors are sparse, so this bound is much tighter than a bounding ball or cone.
The module is pickled by value.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
from pyspark import cloudpickle

from topicloom.functions.shortlists import TopKCollector

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Maximum number of items per leaf and children per internal node.
FAN_OUT = 16


def score_upper_bounds(products: np.ndarray, digits: int) -> np.ndarray:
    """Pad dot products with bounding vectors so they remain upper bounds on scores despite rounding."""
    return products * (1 + 1e-9) + 10.0**-digits


def _order_by_similarity(vectors: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Order items so similar ones share a node, by recursively splitting on the direction of greatest variance."""
    subtree_size = 1
    while subtree_size * FAN_OUT < len(items):
        subtree_size *= FAN_OUT
    if subtree_size == 1:
        return items
    centred = vectors[items] - vectors[items].mean(axis=0)
    axis = centred[np.einsum("ij,ij->i", centred, centred).argmax()]
    for _ in range(3):
        axis = centred.T @ (centred @ axis)
    order = np.argsort(projections := centred @ axis, kind="stable")
    splits = np.arange(subtree_size, len(items), subtree_size)
    split = splits[
        np.argmax(
            np.cumsum(projections[order])[splits - 1] ** 2
            / (splits * (len(items) - splits))
        )
    ]
    return np.concatenate(
        [
            _order_by_similarity(vectors, items[part])
            for part in (order[:split], order[split:])
        ]
    )


class ItemTree:
    """Branch-and-bound index for top-k search. Scores are rounded half up to ``digits`` decimals before comparison."""

    def __init__(self, vectors: np.ndarray, digits: int = 12) -> None:
        self.size, self.digits = len(vectors), digits
        self.order = _order_by_similarity(vectors, np.arange(self.size))
        #: Item vectors in tree order, followed by the bounding vectors of each higher level.
        self.levels = [vectors[self.order]]
        while len(self.levels[-1]) > FAN_OUT:
            self.levels.append(
                np.maximum.reduceat(
                    self.levels[-1], np.arange(0, len(self.levels[-1]), FAN_OUT)
                )
            )
        #: Item indices of each leaf. The last leaf is zero-padded.
        self.leaves = np.pad(self.order, (0, -self.size % FAN_OUT)).reshape(-1, FAN_OUT)
        #: Number of dot products computed so far, with both items and bounding vectors.
        self.products = 0

    def best(
        self,
        queries: np.ndarray,
        thresholds: np.ndarray,
        excluded: np.ndarray,
        k: int,
        tolerance: float,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield query indices, item indices and scores for each query's top ``k`` at or above its threshold, in order.

        ``excluded`` holds pairs encoded as ``query * size + item``. A beam search first raises each query's
        threshold, and only nodes that can reach ``1 + tolerance`` times that value are expanded. No leaf is scored
        twice. Thresholds keep rising as matches are found, and only products that meet them are rounded and ranked.
        """
        collector = TopKCollector(thresholds, excluded, k, self.size, self.digits)
        beam_width = 2 * k // FAN_OUT + 4
        query, leaf = self._promising_leaves(queries, beam_width)
        products = self._open(self.levels[0], queries, query, leaf)
        products[collector.is_barred(query[:, None], self.leaves[leaf])] = -np.inf
        kth_scores = np.partition(products.reshape(len(queries), -1), -k, axis=1)[:, -k]
        collector.floors = np.maximum(thresholds, collector.rounded(kth_scores))
        prune_thresholds = np.maximum(collector.floors * (1 + tolerance), 0)
        scored_leaves = leaf.reshape(len(queries), -1)
        self._offer(collector, query, leaf, products)

        def search_subtree(height: int, node: int, query: np.ndarray) -> None:
            bounds = self.levels[height][node * FAN_OUT : (node + 1) * FAN_OUT]
            query_vectors = queries.take(query, axis=0)
            self.products += len(query) * len(bounds)
            should_visit = score_upper_bounds(
                bounds @ query_vectors.T, self.digits
            ) >= np.maximum(prune_thresholds[query], collector.floors[query])
            if height > 1:
                for child in np.flatnonzero(should_visit.any(axis=1)).tolist():
                    search_subtree(
                        height - 1, node * FAN_OUT + child, query[should_visit[child]]
                    )
                return
            scored_offsets = scored_leaves.take(query, axis=0).ravel() - node * FAN_OUT
            in_node_idx = np.flatnonzero(
                (scored_offsets >= 0) & (scored_offsets < FAN_OUT)
            )
            should_visit[
                scored_offsets[in_node_idx], in_node_idx // scored_leaves.shape[1]
            ] = False
            child, row = np.divmod(np.flatnonzero(should_visit), len(query))
            leaf = node * FAN_OUT + child
            self._offer(
                collector,
                query[row],
                leaf,
                self._open_in_order(self.levels[0], query_vectors, row, leaf),
            )

        if len(self.levels) > 1:
            search_subtree(len(self.levels) - 1, 0, np.arange(len(queries)))
        yield collector.best()

    def _offer(
        self,
        collector: TopKCollector,
        query: np.ndarray,
        leaf: np.ndarray,
        products: np.ndarray,
    ) -> None:
        min_scores = np.maximum(collector.least(query), 0)
        pair, child = np.divmod(
            np.flatnonzero(products >= min_scores[:, None]), FAN_OUT
        )
        order = np.argsort(query[pair], kind="stable")
        pair, child = pair[order], child[order]
        collector.offer(
            query[pair], self.leaves[leaf[pair], child], products[pair, child]
        )

    def _open(
        self,
        level: np.ndarray,
        queries: np.ndarray,
        query: np.ndarray,
        node: np.ndarray,
    ) -> np.ndarray:
        """Return dot products with the node's children for each (query, node) pair, or -inf for missing children."""
        products = np.empty((len(query), FAN_OUT))
        order = np.argsort(node)
        products[order] = self._open_in_order(level, queries, query[order], node[order])
        return products

    def _open_in_order(
        self,
        level: np.ndarray,
        queries: np.ndarray,
        query: np.ndarray,
        node: np.ndarray,
    ) -> np.ndarray:
        products = np.full((len(query), FAN_OUT), -np.inf)
        starts = np.flatnonzero(np.diff(node, prepend=-1))
        for parent, (start, end) in zip(
            node[starts].tolist(), pairwise([*starts.tolist(), len(node)])
        ):
            children = level[parent * FAN_OUT : (parent + 1) * FAN_OUT]
            np.matmul(
                queries.take(query[start:end], axis=0),
                children.T,
                out=products[start:end, : len(children)],
            )
            self.products += (end - start) * len(children)
        return products

    def _promising_leaves(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find candidate leaves by beam search, keeping each query's top ``beam_width`` nodes at every level."""
        query = np.arange(len(queries))
        node = np.zeros(len(queries), np.int64)
        for level in self.levels[:0:-1]:
            products = self._open(level, queries, query, node).reshape(len(queries), -1)
            width = min(beam_width, len(level))
            top_idx = np.argpartition(products, -width, axis=1)[:, -width:]
            parents = np.take_along_axis(
                node.reshape(len(queries), -1), top_idx // FAN_OUT, axis=1
            )
            query = np.repeat(np.arange(len(queries)), width)
            node = (parents * FAN_OUT + top_idx % FAN_OUT).ravel()
        return query, node
