"""Dense linear algebra on Arrow batches, for the factor model.

Spark assigns vectors to tasks and bounds the batch size. The module is pickled by value
with the task, so workers need NumPy and PyArrow but do not need this library installed.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from topicloom.functions.item_tree import ItemTree, score_upper_bounds
from topicloom.functions.postings import InvertedIndex

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Maximum number of matrix elements held in memory by one step over a batch.
BATCH_VALUES = 1 << 20
#: Maximum number of result entries (queries times k) per batch when searching a tile.
SEARCH_BATCH_ENTRIES = 1 << 20
SPARSE_BATCH_ENTRIES = 1 << 22

_WARM_START_SWEEPS = 4
_MATCHES_SCHEMA = pa.schema(
    {
        "query": pa.string(),
        "matches": pa.list_(pa.struct({"item": pa.string(), "score": "double"})),
    }
)


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(lists), -1)


def _to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.cumsum([0, *lengths], dtype=np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return _to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def split_batches(
    batches: Iterable[pa.RecordBatch], values_per_row: int
) -> Iterator[pa.RecordBatch]:
    max_rows = max(BATCH_VALUES // values_per_row, 1)
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield batch.slice(start, max_rows)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch],
    target_size: int,
    size_fn: Callable[[pa.RecordBatch], int] = len,
) -> Iterator[pa.Table]:
    """Concatenate batches into tables, flushing whenever the buffered size reaches ``target_size``."""
    buffer, size = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        size += size_fn(batch)
        if size >= target_size:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, size = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def find_top_k_items(
    queries: pa.Table,
    items: pa.Table,
    k: int,
    tolerance: float,
    digits: int,
    is_sparse: bool,
) -> pa.Table:
    """Return each ``query`` with its ``matches`` in one tile: the top ``k`` items by dot product.

    Ties go to the smaller item id. Items in a query's ``barred`` list and scores below its ``floor``
    are excluded. Any item the search misses scores less than ``1 + tolerance`` times the last match.
    """
    if not queries.num_rows:
        return _MATCHES_SCHEMA.empty_table()
    items = items.sort_by("item")
    item_ids = items["item"].combine_chunks()
    k = min(k, items.num_rows)
    vectors = items["item_features"].combine_chunks()
    results = []
    index = (
        InvertedIndex(vectors, digits)
        if is_sparse
        else ItemTree(as_matrix(vectors), digits)
    )
    batch_size = max(
        (SPARSE_BATCH_ENTRIES if is_sparse else SEARCH_BATCH_ENTRIES) // k, 1
    )
    for batch in queries.sort_by("query").combine_chunks().to_batches(batch_size):
        item_idx = (
            pc.index_in(batch["barred"].flatten(), item_ids).fill_null(-1).to_numpy()
        )
        excluded = (
            batch["barred"].value_parent_indices().to_numpy() * index.size + item_idx
        )[item_idx >= 0]
        features = batch["features"] if is_sparse else as_matrix(batch["features"])
        top_k = index.best(features, batch["floor"].to_numpy(), excluded, k, tolerance)
        query, item, score = map(np.concatenate, zip(*top_k))
        matches = pa.StructArray.from_arrays(
            [item_ids.take(item), pa.array(score)], ["item", "score"]
        )
        match_lists = _to_list_array(matches, np.bincount(query, minlength=len(batch)))
        results.append(pa.table({"query": batch["query"], "matches": match_lists}))
    return pa.concat_tables(results)


def keep_top_k_matches(
    batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Keep each query's top ``k`` ``matches``, sorted by descending score and then ascending item id."""
    for batch in split_batches(batches, 16 * k):
        matches = batch["matches"].flatten()
        query_idx = batch["matches"].value_parent_indices().to_numpy()
        keys = pa.record_batch(
            {
                "owner": query_idx,
                "score": matches.field("score"),
                "item": matches.field("item"),
            }
        )
        order = pc.sort_indices(
            keys,
            [("owner", "ascending"), ("score", "descending"), ("item", "ascending")],
        )
        sizes = np.bincount(query_idx, minlength=len(batch))
        top_k = order.filter(
            np.arange(len(query_idx)) - np.repeat(np.cumsum(sizes) - sizes, sizes) < k
        )
        yield pa.record_batch(
            {
                "query": batch["query"],
                "matches": _to_list_array(matches.take(top_k), np.minimum(sizes, k)),
            }
        )


def route_queries(
    batches: Iterable[pa.RecordBatch],
    cells: tuple[np.ndarray, np.ndarray],
    to_primary: bool,
    tolerance: float,
    digits: int,
) -> Iterator[pa.RecordBatch]:
    """Add a ``cell`` column. With ``to_primary``, route each query to the cell with the highest mean item score;
    otherwise emit one row for every other cell whose upper bound reaches ``floor * (1 + tolerance)``.
    """
    bounds, centroids = cells
    for batch in split_batches(batches, len(bounds)):
        queries = as_matrix(batch["features"])
        row = np.arange(batch.num_rows)
        cell = (queries @ centroids.T).argmax(axis=1)
        if not to_primary:
            thresholds = batch["floor"].to_numpy()[:, None] * (1 + tolerance)
            should_visit = score_upper_bounds(queries @ bounds.T, digits) >= thresholds
            should_visit[row, cell] = False
            row, cell = np.nonzero(should_visit)
        yield batch.take(row).append_column("cell", pa.array(cell, pa.int32()))


def gram_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the Gram matrix of each batch's ``features`` as one flattened ``gram`` row."""
    for batch in filter(len, batches):
        vectors = as_matrix(batch["features"])
        yield pa.record_batch(
            {"gram": matrix_to_list_array((vectors.T @ vectors).reshape(1, -1))}
        )


def allocate_systems(count: int, size: int) -> np.ndarray:
    """Allocate a stack of square matrices with same-index rows contiguous, matching the solver's access pattern."""
    return np.empty((size, count, size)).swapaxes(0, 1)


def _solve_free_variables(
    lhs: np.ndarray, rhs: np.ndarray, is_free: np.ndarray
) -> np.ndarray:
    """Solve each system for its free variables with the rest fixed at 0, batching systems by free-variable count."""
    solution, sizes, (count, width) = np.zeros_like(rhs), is_free.sum(axis=1), rhs.shape
    flat_lhs = lhs.swapaxes(0, 1).ravel()
    for size in np.unique(sizes[sizes > 0]):
        systems = np.flatnonzero(sizes == size)[:, None]
        free_idx = np.nonzero(is_free[systems[:, 0]])[1].reshape(-1, size)
        reduced_lhs = flat_lhs.take(
            ((free_idx * count + systems) * width)[:, :, None] + free_idx[:, None, :]
        )
        solution[systems, free_idx] = np.linalg.solve(
            reduced_lhs, rhs[systems, free_idx][:, :, None]
        )[:, :, 0]
    return solution


def _estimate_free_variables(lhs: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Return a mask of the positive variables after a few coordinate descent sweeps, which cost less than one solve."""
    x = np.zeros_like(rhs)
    diagonal = np.einsum("nii->in", lhs)
    inv_diagonal = np.ascontiguousarray(1 / diagonal)
    for coord in list(range(rhs.shape[1])) * _WARM_START_SWEEPS:
        step = (rhs[:, coord] - np.vecdot(lhs[:, coord], x)) * inv_diagonal[coord]
        x[:, coord] = np.maximum(x[:, coord] + step, 0)
    return x > 0


def solve_nnls(lhs: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Minimise ``x'Ax / 2 - b'x`` over ``x >= 0`` for a stack of positive definite systems.

    Uses block principal pivoting (Judice and Pires, 1994): solve for the free variables and swap all
    that violate the optimality conditions; after three swaps without progress, swap only the last.
    ``lhs`` can have any memory layout, but the one from ``allocate_systems`` is faster.
    """
    num_systems, size = rhs.shape
    solution = np.zeros_like(rhs)
    lhs_by_row = lhs.swapaxes(0, 1)
    is_free = _estimate_free_variables(lhs, rhs)
    min_infeasible = np.full(num_systems, size + 1)
    retries_left = np.full(num_systems, 3)
    pending = np.arange(num_systems)
    while pending.size:
        a = (
            lhs_by_row
            if pending.size == num_systems
            else lhs_by_row.take(pending, axis=1)
        ).swapaxes(0, 1)
        b = rhs[pending]
        solution[pending] = x = _solve_free_variables(a, b, is_free[pending])
        gradient = (a @ x[:, :, None])[:, :, 0] - b
        tolerance = 1e-10 * np.abs(b).max(axis=1, keepdims=True)
        is_infeasible = (
            np.where(is_free[pending], x * np.einsum("nii->ni", a), gradient)
            < -tolerance
        )

        num_infeasible = is_infeasible.sum(axis=1)
        retries_left[pending] = np.where(
            num_infeasible < min_infeasible[pending], 3, retries_left[pending] - 1
        )
        min_infeasible[pending] = np.minimum(num_infeasible, min_infeasible[pending])
        is_last = np.arange(size) == size - 1 - is_infeasible[:, ::-1].argmax(
            axis=1, keepdims=True
        )
        is_free[pending] ^= is_infeasible & (
            is_last | (retries_left[pending] >= 0)[:, None]
        )
        pending = pending[num_infeasible > 0]
    return np.maximum(solution, 0)
