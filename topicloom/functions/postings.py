"""Maximum inner product search over sparse item vectors, using one posting list per axis.

Each (query, item) pair is matched on the shared axis with the highest query weight. The item's other axes
then have lower query weights, which bounds its score and lets a query skip most of its posting lists.
The module is pickled by value.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from topicloom.functions.shortlists import TopKCollector

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ITEMS_PER_PAGE = 1024
_SMALL_VALUE_COUNT = 16
_VALUES_PER_BATCH = 1 << 19
_CANDIDATES_PER_BATCH = 1 << 14
# Search each query's highest-weight axis first, then its next two, to raise the pruning threshold for the rest.
_SEARCH_PASS_BOUNDS = (0, 1, 3, np.inf)

_ScoredPairs = tuple[np.ndarray, np.ndarray, np.ndarray]


class _SparseVectors:
    """Sparse vectors stored as flat ``axis`` and ``weight`` arrays."""

    def __init__(self, lists: pa.ListArray) -> None:
        self.owner = lists.value_parent_indices().to_numpy()
        self.sizes = lists.value_lengths().to_numpy()
        self.axis, self.weight = (
            lists.flatten().field(name).to_numpy() for name in ("axis", "weight")
        )
        self.ends = np.cumsum(self.sizes)

    def columns(self, indices: np.ndarray, dimensions: int) -> np.ndarray:
        """Return the vectors at ``indices`` as the columns of a dense matrix."""
        sizes = self.sizes[indices]
        matrix = np.zeros((dimensions, len(indices)))
        entries = np.repeat(self.ends[indices] - np.cumsum(sizes), sizes) + np.arange(
            sizes.sum()
        )
        matrix[self.axis[entries], np.repeat(np.arange(len(indices)), sizes)] = (
            self.weight[entries]
        )
        return matrix


def _split_runs(values: np.ndarray, max_length: int) -> Iterator[slice]:
    """Split runs of equal values into slices of at most ``max_length`` elements."""
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(values, prepend=-1)).tolist(), len(values)]
    ):
        yield from (
            slice(*bounds) for bounds in pairwise([*range(start, end, max_length), end])
        )


def _batch_by_query(
    chunks: Iterator[_ScoredPairs], num_queries: int
) -> Iterator[_ScoredPairs]:
    """Coalesce small chunks of query indices, item indices and scores into larger batches, each sorted by query."""
    for first in chunks:
        buffer, count = [first], len(first[0])
        while count < _CANDIDATES_PER_BATCH and (chunk := next(chunks, None)):
            buffer.append(chunk)
            count += len(chunk[0])
        query, item, score = map(np.concatenate, zip(*buffer))
        order = np.argsort(query.astype(np.min_scalar_type(num_queries)), kind="stable")
        yield query[order], item[order], score[order]


class InvertedIndex:
    """Sparse counterpart of ``ItemTree``. Vectors are lists of ``axis`` and positive ``weight``, sorted by axis.

    Items that share no axis with a query are never returned for it.
    """

    def __init__(self, vectors: pa.ListArray, digits: int = 12) -> None:
        items = _SparseVectors(vectors)
        self.size = len(vectors)
        self.digits = digits
        self.dimensions = items.axis.max(initial=0) + 1
        #: Posting list per axis, in pages of items with similar non-zero counts: (item indices, axes, weights).
        self.pages = defaultdict(list)
        #: Per-page maxima used to bound scores: non-zero count, weight on the axis, L2 norm excluding the axis,
        #: and full L2 norm.
        self.limits = defaultdict(list)
        #: Number of dot products computed so far.
        self.products = 0
        sizes = items.sizes[items.owner]
        squared_norms = np.bincount(items.owner, items.weight**2)
        order = np.lexsort((items.weight, sizes, items.axis))
        groups = items.axis.astype(np.int64) * 32 + np.ceil(
            np.log2(np.maximum(sizes, _SMALL_VALUE_COUNT))
        ).astype(np.int64)
        for entries in (
            order[run] for run in _split_runs(groups[order], _ITEMS_PER_PAGE)
        ):
            page_items = items.owner[entries]
            axis = items.axis[entries[0]]
            max_nnz = sizes[entries[-1]]
            last = items.ends[page_items, None] - 1
            offsets = last - sizes[entries, None] + 1 + np.arange(max_nnz)
            # Pad shorter items by repeating their last axis with zero weight.
            axes = items.axis[np.minimum(offsets, last)]
            weights = items.weight[np.minimum(offsets, last)] * (offsets <= last)
            max_residual = np.sqrt(
                max((squared_norms[page_items] - items.weight[entries] ** 2).max(), 0)
                + 1e-12
            )
            self.pages[axis].append((page_items, axes, weights))
            self.limits[axis].append(
                (
                    max_nnz,
                    items.weight[entries].max(),
                    max_residual,
                    np.sqrt(squared_norms[page_items].max()),
                )
            )

    def best(
        self,
        vectors: pa.ListArray,
        thresholds: np.ndarray,
        excluded: np.ndarray,
        k: int,
        tolerance: float,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        queries = _SparseVectors(vectors)
        collector = TopKCollector(thresholds, excluded, k, self.size, self.digits)
        dimensions = max(self.dimensions, queries.axis.max(initial=0) + 1)
        order = np.lexsort(
            (-queries.weight, queries.owner.astype(np.min_scalar_type(len(vectors))))
        )
        axis = queries.axis[order]
        weight = queries.weight[order]
        rank = np.arange(len(order)) - (queries.ends - queries.sizes)[queries.owner]
        cum_squares = np.cumsum(weight**2)

        def search(pass_entries: np.ndarray) -> Iterator[_ScoredPairs]:
            for run in _split_runs(
                axis[pass_entries], max(_VALUES_PER_BATCH // dimensions, 1)
            ):
                entries = pass_entries[run]
                query = queries.owner[entries]
                current_axis = axis[entries[0]]
                max_nnz, max_weight, max_residual, max_norm = np.array(
                    self.limits[current_axis]
                ).T[:, :, None]
                last_entry = (
                    np.minimum(entries + max_nnz.astype(np.int64), queries.ends[query])
                    - 1
                )
                tail_norm = np.sqrt(
                    cum_squares[last_entry] * (1 + 1e-12) - cum_squares[entries]
                )
                bounds = np.minimum(
                    weight[entries] * max_weight + tail_norm * max_residual,
                    np.hypot(weight[entries], tail_norm) * max_norm,
                )
                bounds /= 1 + tolerance
                if (is_active := (bounds >= collector.least(query)).any(axis=0)).any():
                    query = query[is_active]
                    yield from self._scored(
                        collector,
                        current_axis,
                        query,
                        queries.columns(query, dimensions),
                        bounds[:, is_active],
                    )

        is_indexed = np.isin(axis, list(self.pages))
        for start_rank, end_rank in pairwise(_SEARCH_PASS_BOUNDS):
            pass_entries = np.flatnonzero(
                (rank >= start_rank) & (rank < end_rank) & is_indexed
            )
            axis_order = np.argsort(
                axis[pass_entries].astype(np.min_scalar_type(dimensions)), kind="stable"
            )
            for pairs in _batch_by_query(
                search(pass_entries[axis_order]), len(vectors)
            ):
                collector.offer(*pairs)
        yield collector.best()

    def _scored(
        self,
        collector: TopKCollector,
        axis: int,
        query: np.ndarray,
        query_matrix: np.ndarray,
        bounds: np.ndarray,
    ) -> Iterator[_ScoredPairs]:
        """Yield the pairs on an axis that meet their thresholds, prefiltering in float32 and rescoring in float64."""
        query_matrix32 = query_matrix.astype(np.float32)
        for page in np.argsort(-bounds.sum(axis=1)).tolist():
            items, axes, weights = self.pages[axis][page]
            active_idx, batch_size = np.flatnonzero(
                bounds[page] >= collector.least(query)
            ), max(_VALUES_PER_BATCH // axes.size, 1)
            margin = 1 - (axes.shape[1] + 4) * 2.0**-23
            for batch in (
                active_idx[start : start + batch_size]
                for start in range(0, len(active_idx), batch_size)
            ):
                products = np.vecmat(
                    weights.astype(np.float32),
                    query_matrix32.take(batch, axis=1).take(axes, axis=0),
                )
                self.products += products.size
                min_scores = (collector.least(query[batch]) * margin).astype(np.float32)
                row, column = np.divmod(
                    np.flatnonzero(products >= min_scores), len(batch)
                )
                item_axes = axes.take(row, axis=0)
                column = batch[column]
                query_weights = query_matrix.take(
                    item_axes * len(query) + column[:, None]
                )
                is_top_axis = (
                    item_axes[np.arange(len(row)), query_weights.argmax(axis=1)] == axis
                )
                scores = np.einsum("ij,ij->i", query_weights, weights.take(row, axis=0))
                yield query[column[is_top_axis]], items[row[is_top_axis]], scores[
                    is_top_axis
                ]
