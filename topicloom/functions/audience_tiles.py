"""Audience overlap between the titles of one tile, computed over large accounts only with a single matrix product.

Both sides of a tile have ``title_id``, ``viewers`` and the list column ``large``. The module is pickled by value.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _compute_overlaps(
    left: pa.Table, right: pa.Table, min_shared: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each title pair's count of shared large accounts and its Jaccard overlap based on that count.

    The overlap is -1 for self-pairs and for pairs with fewer than ``min_shared`` shared accounts.
    """
    accounts = np.intersect1d(
        *(pc.list_flatten(side["large"]).to_numpy() for side in (left, right))
    )

    def build_incidence_matrix(side: pa.Table) -> np.ndarray:
        side_accounts = pc.list_flatten(side["large"]).to_numpy()
        title_idx = pc.list_parent_indices(side["large"]).to_numpy()
        is_common = np.isin(side_accounts, accounts)
        matrix = np.zeros((len(side), len(accounts)), np.float32)
        matrix[
            title_idx[is_common], np.searchsorted(accounts, side_accounts[is_common])
        ] = 1
        return matrix

    shared = (build_incidence_matrix(left) @ build_incidence_matrix(right).T).astype(
        np.int64
    )
    overlap = shared / (
        left["viewers"].to_numpy()[:, None] + right["viewers"].to_numpy() - shared
    )
    self_idx = (
        pc.index_in(left["title_id"], right["title_id"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    overlap[(shared < min_shared) | (self_idx[:, None] == np.arange(len(right)))] = -1
    return shared, overlap


def find_top_k_neighbours(
    left: pa.Table, right: pa.Table, min_shared: int, k: int
) -> pa.Table:
    """Return the top ``k`` right titles for each left title, ranked by overlap, then shared viewers, then id."""
    right = right.sort_by("title_id")
    shared, overlap = _compute_overlaps(left, right, min_shared)
    threshold = np.partition(overlap, -k, axis=1)[:, -k, None] if len(right) > k else 0
    row, column = np.nonzero(overlap >= np.maximum(threshold, 0))
    column = column[
        np.lexsort((column, -shared[row, column], -overlap[row, column], row))
    ]
    is_top_k = np.arange(len(row)) - np.searchsorted(row, row) < k
    row, column = row[is_top_k], column[is_top_k]
    return pa.table(
        [
            left["title_id"].take(row),
            right["title_id"].take(column),
            shared[row, column],
            overlap[row, column],
        ],
        names=["title_id", "neighbor_id", "shared_viewers", "overlap"],
    )


def find_spanning_edges(
    left: pa.Table, right: pa.Table, min_shared: int, min_overlap: float
) -> pa.Table:
    """Reduce the qualifying pairs to at most one edge per title on each side, preserving connected components."""
    row, column = np.nonzero(
        _compute_overlaps(left, right, min_shared)[1] >= min_overlap
    )
    endpoints = row, column + len(left)
    titles = pa.concat_arrays(
        [side["title_id"].combine_chunks() for side in (left, right)]
    )
    component = np.arange(len(titles))
    while (component[endpoints[0]] != component[endpoints[1]]).any():
        for src, dst in (endpoints, endpoints[::-1]):
            np.minimum.at(component, src, component[dst])
        component = component[component]
    non_roots = np.flatnonzero(component != np.arange(len(titles)))
    return pa.table(
        {
            "title_id": titles.take(non_roots),
            "neighbor_id": titles.take(component[non_roots]),
        }
    )
