"""Operations on blocks of users or titles for alternating least squares (ALS). The module is pickled by value.

Any two blocks store their shared ids in the same order, so vectors are sent between them in a single
packet without ids, and a link is stored as just an index (``places``) into the vectors its block receives.
Block ``n`` is solved by task ``n % tasks``. Blocks in the same task share packets: each vector appears
once per packet, with a bitmask of the blocks that need it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from topicloom.functions.kernels import (
    as_matrix,
    matrix_to_list_array,
    allocate_systems,
    solve_nnls,
    coalesce_batches,
    split_batches,
)
from topicloom.functions.packets import (
    shuffle_bytes,
    encode_ids,
    decode_id_indices,
    unshuffle_bytes,
    pack,
    unpack,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Maximum number of matrix elements in one batch of linear systems.
SOLVE_BATCH_VALUES = 1 << 20
#: Approximate number of linked vector elements multiplied per batch, sized to fit in a core's cache.
GATHER_BATCH_VALUES = 1 << 15
#: Link count at which NumPy's symmetric matrix product becomes faster than the general one.
SYMMETRIC_LINK_THRESHOLD = 64
#: Approximate number of links partitioned into blocks per batch.
DEALT_LINKS = 1 << 20

#: Maximum number of blocks per task, so that the block bitmask fits in one byte.
BLOCKS_PER_TASK = 8

#: Sentinel origin for packets of hot ids. Other packets use their source block as the origin.
HOT = -1

#: Link columns, three per endpoint.
LINK_COLUMNS = ["id", "block", "is_hot", "other", "other_block", "other_is_hot"]

_SOLVED_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "members": pa.binary(),
        "vectors": pa.binary(),
        "gram": pa.list_(pa.float64()),
        "id": pa.string(),
        "moments": pa.list_(pa.float64()),
    }
)
_PACKET_SCHEMA = pa.schema(
    {"block": pa.int32(), "origin": pa.int32(), "data": pa.binary()}
)


def _to_sparse(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    is_nonzero = vectors != 0
    return np.packbits(is_nonzero, axis=1).ravel(), vectors.ravel().take(
        np.flatnonzero(is_nonzero)
    )


def _to_dense(
    bitmap: np.ndarray, values: np.ndarray, rows: int, factors: int
) -> np.ndarray:
    vectors = np.zeros(rows * factors, np.float32)
    vectors[
        np.flatnonzero(
            np.unpackbits(bitmap.reshape(rows, -1), axis=1, count=factors).view(bool)
        )
    ] = values
    return vectors.reshape(rows, factors)


def _pack_vectors(vectors: np.ndarray, *extra_arrays: np.ndarray) -> bytes:
    bitmap, values = _to_sparse(vectors)
    return pack(
        bitmap,
        *np.split(shuffle_bytes(values), values.itemsize),
        *extra_arrays,
        compression="zstd",
    )


def _unpack_vectors(data: pa.BinaryScalar) -> list[np.ndarray]:
    """Losslessly decode the vectors' bitmap and non-zero values, followed by any extra arrays packed with them."""
    bitmap, *rest = unpack(data)
    return [bitmap, unshuffle_bytes(np.concatenate(rest[:4]), np.float32), *rest[4:]]


def _merge_id_dictionaries(
    ids: Sequence[pa.Array], codes: Sequence[np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted distinct ids of several packets and each row's index into them."""
    merged = pa.concat_arrays(ids).dictionary_encode()
    offsets = accumulate(map(len, ids), initial=0)
    order = pc.sort_indices(merged.dictionary).to_numpy()
    rows = np.concatenate(
        [
            offset + decode_id_indices(packet_codes)
            for offset, packet_codes in zip(offsets, codes)
        ]
    )
    return (
        merged.dictionary.take(order),
        np.argsort(order)[merged.indices.to_numpy()][rows],
    )


def _iter_run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    return pairwise(
        [*np.flatnonzero(np.diff(values, prepend=-1)).tolist(), len(values)]
    )


def partition_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partition links by ``block`` into compressed ``data`` packets with dictionary-encoded ids."""
    for rows in coalesce_batches(batches, DEALT_LINKS):
        blocks = rows["block"].to_numpy()
        order = np.argsort(blocks, kind="stable")
        for start, end in _iter_run_bounds(blocks[order]):
            links = rows.take(order[start:end])
            endpoints = (
                part
                for name in ("id", "other")
                for part in encode_ids(links[name].combine_chunks())
            )
            other_block = links["other_block"].to_numpy().astype(np.int32)
            metadata = (
                other_block << 2
                | links["other_is_hot"].to_numpy().astype(np.int32) << 1
                | links["is_hot"].to_numpy()
            )
            data = pack(*endpoints, shuffle_bytes(metadata), compression="zstd")
            yield pa.record_batch({"block": blocks[order[[start]]], "data": [data]})


def partition_links_bidirectional(
    batches: Iterable[pa.RecordBatch], num_blocks: int
) -> Iterator[pa.RecordBatch]:
    """Send each link to the block of ``id``, and its reverse to the block of ``other`` offset by ``num_blocks``."""
    for rows in coalesce_batches(batches, DEALT_LINKS):
        yield from partition_links(rows.to_batches())
        for packet in partition_links(
            rows.select(LINK_COLUMNS[3:] + LINK_COLUMNS[:3])
            .rename_columns(LINK_COLUMNS)
            .to_batches()
        ):
            yield packet.set_column(
                0, "block", pc.add(packet["block"], pa.scalar(num_blocks, pa.int32()))
            )


def build_block_layout(packets: pa.Table) -> pa.Table:
    """Build one row with a block's ``ids``, outgoing routes (``members``) and incoming vector indices (``links``)."""
    ids, id_codes, other_ids, other_codes, metadata = zip(*map(unpack, packets["data"]))
    (ids, id_codes), (other_ids, other_codes) = _merge_id_dictionaries(
        ids, id_codes
    ), _merge_id_dictionaries(other_ids, other_codes)
    metadata = np.concatenate(
        [unshuffle_bytes(part, np.int32) for part in metadata], dtype=np.int64
    )
    is_hot = metadata & 1 > 0
    other_block = metadata >> 2
    origin = np.where(metadata & 2, HOT, other_block)
    vector_keys, places = np.unique(
        origin * len(other_ids) + other_codes, return_inverse=True
    )
    places = places[np.argsort(id_codes * len(other_ids) + other_codes)].astype(
        np.int32
    )
    origin_counts = np.bincount(vector_keys // len(other_ids) - HOT)
    links = pack(
        places,
        origin_counts,
        other_ids.take(vector_keys[vector_keys < 0] % len(other_ids)),
        compression="zstd",
    )

    routes = np.sort((other_block * len(ids) + id_codes)[~is_hot])
    deltas = np.diff(routes, prepend=-1)
    members = pack(
        ids,
        np.bincount(id_codes),
        np.bincount(id_codes, is_hot) > 0,
        deltas[deltas > 0],
        compression="zstd",
    )
    id_list = pa.ListArray.from_arrays([0, len(ids)], ids)
    return pa.table(
        {
            "block": packets["block"][:1],
            "ids": id_list,
            "members": [members],
            "links": [links],
        }
    )


def build_fixed_factor_block(block: pa.Table, fixed_factors: pa.Table) -> pa.Table:
    """Build a block's row from the ``features`` supplied for each of its ids instead of solving for them."""
    indices = pc.index_in(
        unpack(block["members"][0])[0], fixed_factors["id"].combine_chunks()
    )
    vectors = as_matrix(fixed_factors["features"].take(indices)).astype(np.float32)
    return block.select(["block", "members"]).append_column(
        "vectors", pa.array([_pack_vectors(vectors)])
    )


def _unpack_blocks(batches: Iterable[pa.RecordBatch], factors: int) -> Iterator[tuple]:
    for batch in batches:
        for members, vectors in zip(
            map(unpack, batch["members"]), map(_unpack_vectors, batch["vectors"])
        ):
            yield *members, _to_dense(*vectors, len(members[0]), factors)


def blocks_to_vector_rows(
    batches: Iterable[pa.RecordBatch], factors: int
) -> Iterator[pa.RecordBatch]:
    """Yield each member's ``id``, ``interactions`` and ``features``, excluding hot ids, which span multiple blocks."""
    for ids, counts, is_hot, _, vectors in _unpack_blocks(batches, factors):
        yield pa.record_batch(
            {
                "id": ids,
                "interactions": counts,
                "features": matrix_to_list_array(vectors),
            }
        ).filter(~is_hot)


def route_factors(
    batches: Iterable[pa.RecordBatch], factors: int, tasks: int
) -> Iterator[pa.RecordBatch]:
    """Yield a packet from each block to each linked task on the other side, keyed by the task's first ``block``."""
    for batch in batches:
        for origin, (ids, _, _, deltas, vectors) in zip(
            batch["block"].to_pylist(), _unpack_blocks([batch], factors)
        ):
            target_block, row = np.divmod(np.cumsum(deltas) - 1, len(ids))
            slot, task = np.divmod(target_block, tasks)
            routes, slot = np.divmod(
                np.sort(
                    (task * len(ids) + row) * BLOCKS_PER_TASK + slot, kind="stable"
                ),
                BLOCKS_PER_TASK,
            )
            run_starts = np.flatnonzero(np.diff(routes, prepend=-1))
            block_masks = np.bitwise_or.reduceat(1 << slot, run_starts).astype(np.uint8)
            task, row = np.divmod(routes[run_starts], len(ids))
            for start, end in _iter_run_bounds(task):
                data = _pack_vectors(
                    vectors.take(row[start:end], axis=0), block_masks[start:end]
                )
                yield pa.record_batch(
                    [[int(task[start])], [origin], [data]], schema=_PACKET_SCHEMA
                )


def replicate_hot_factors(
    batches: Iterable[pa.RecordBatch], tasks: int
) -> Iterator[pa.RecordBatch]:
    """Replicate each hot ``id`` and its ``features`` to every task on the other side."""
    for batch in filter(len, batches):
        data = pack(
            batch["id"], as_matrix(batch["features"]).astype(np.float32).ravel()
        )
        for task in range(tasks):
            yield pa.record_batch([[task], [HOT], [data]], schema=_PACKET_SCHEMA)


class _ReceivedFactors:
    """Factor vectors a task received from the other side. Sparse vectors are densified one block at a time."""

    def __init__(self, packets: pa.Table, factors: int) -> None:
        self.factors = factors
        self.hot = []
        self.ordinary = {}
        for origin, data in zip(packets["origin"].to_pylist(), packets["data"]):
            if origin == HOT:
                self.hot.append(unpack(data))
            else:
                bitmap, values, block_masks = _unpack_vectors(data)
                bitmap = bitmap.reshape(len(block_masks), -1)
                self.ordinary[origin] = (
                    bitmap,
                    values,
                    block_masks,
                    np.bitwise_count(bitmap).sum(axis=1, dtype=np.int32),
                )

    def for_block(
        self, slot: int, origin_counts: np.ndarray, hot_ids: pa.Array
    ) -> np.ndarray:
        """Return the dense vectors needed by the task's block at index ``slot``, in the order its links index them."""
        vectors = np.zeros((origin_counts.sum(), self.factors), np.float32)
        ends = np.cumsum(origin_counts)
        for origin, (bitmap, values, block_masks, nnz) in self.ordinary.items():
            if (is_needed := block_masks & (1 << slot) != 0).any():
                end = ends[origin - HOT]
                size = origin_counts[origin - HOT]
                selected = (
                    (bitmap, values)
                    if is_needed.all()
                    else (bitmap[is_needed], values[np.repeat(is_needed, nnz)])
                )
                vectors[end - size : end] = _to_dense(*selected, size, self.factors)
        for ids, values in self.hot:
            indices = pc.index_in(ids, hot_ids).fill_null(-1).to_numpy()
            vectors[indices[indices >= 0]] = values.reshape(-1, self.factors)[
                indices >= 0
            ]
        return vectors


def _compute_moments(
    vectors: np.ndarray, places: np.ndarray, offsets: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    """Compute the Gram matrix, sum and count of each id's linked vectors, batching runs of equal counts."""
    factors = vectors.shape[1]
    grams = allocate_systems(len(counts), factors)
    sums = np.empty((len(counts), factors))
    for run_start, run_end in _iter_run_bounds(counts):
        count = counts[run_start]
        for start, end in pairwise(
            [
                *range(
                    run_start, run_end, max(GATHER_BATCH_VALUES // (count * factors), 1)
                ),
                run_end,
            ]
        ):
            linked = vectors.take(
                places[offsets[start:end, None] + np.arange(count)], axis=0
            )
            linked64 = linked.astype(np.float64)
            # Passing a copy makes NumPy use the general matrix product instead of the symmetric one.
            np.matmul(
                linked64.transpose(0, 2, 1),
                linked64.copy() if count < SYMMETRIC_LINK_THRESHOLD else linked64,
                out=grams[start:end],
            )
            sums[start:end] = np.ones(count) @ linked64
    return [grams, sums, counts]


def _solve_factors(
    lhs: np.ndarray, sums: np.ndarray, counts: np.ndarray, loss_params: tuple
) -> np.ndarray:
    """Solve for the non-negative vectors that minimise implicit-feedback loss for these moments. Overwrites ``lhs``."""
    gram, alpha, regularisation = loss_params
    lhs *= alpha
    lhs += gram
    np.einsum("nii->ni", lhs)[:] += regularisation * counts[:, None]
    return solve_nnls(lhs, (1 + alpha) * sums).astype(np.float32)


def _compute_gram_matrix(vectors: np.ndarray) -> np.ndarray:
    vectors64 = vectors.astype(np.float64)
    return (vectors64.T @ vectors64).ravel()


def solve_blocks(
    blocks: pa.Table, packets: pa.Table, tasks: int, *loss_params: np.ndarray | float
) -> pa.Table:
    """Return a row of ``vectors`` and their ``gram`` matrix per block, plus a row of ``moments`` per hot ``id``.

    Moments are additive across an id's chunks. ``loss_params`` holds the Gram matrix of all vectors on the
    fixed side (linked or not), alpha and the regularisation strength, in that order.
    """
    received = _ReceivedFactors(packets, len(loss_params[0]))
    results = []
    for block, members, links in zip(
        blocks["block"].to_pylist(), blocks["members"], blocks["links"]
    ):
        places, *input_layout = unpack(links)
        results += _solve_block(
            block,
            members,
            places,
            received.for_block(block // tasks, *input_layout),
            loss_params,
        )
    return pa.Table.from_pylist(results, _SOLVED_SCHEMA)


def _solve_block(
    block: int,
    members: pa.Scalar,
    places: np.ndarray,
    fixed_factors: np.ndarray,
    loss_params: tuple,
) -> list[dict]:
    (ids, counts, is_hot, _), factors = unpack(members), fixed_factors.shape[1]
    vectors = np.zeros((len(ids), factors), np.float32)
    offsets = np.cumsum(counts) - counts

    order = np.argsort(counts, kind="stable")
    batch_size = max(SOLVE_BATCH_VALUES // factors**2, 1)
    non_hot_rows = order[~is_hot[order]]
    for rows in (
        non_hot_rows[start : start + batch_size]
        for start in range(0, len(non_hot_rows), batch_size)
    ):
        vectors[rows] = _solve_factors(
            *_compute_moments(fixed_factors, places, offsets[rows], counts[rows]),
            loss_params,
        )
    results = [
        {
            "block": block,
            "members": members.as_py(),
            "vectors": _pack_vectors(vectors),
            "gram": _compute_gram_matrix(vectors),
        }
    ]
    for row in np.flatnonzero(is_hot):
        moments = _compute_moments(fixed_factors, places, offsets[[row]], counts[[row]])
        results.append(
            {"id": ids[row].as_py(), "moments": np.concatenate(moments, axis=None)}
        )
    return results


def solve_moments(
    batches: Iterable[pa.RecordBatch], *loss_params: np.ndarray | float
) -> Iterator[pa.RecordBatch]:
    """Solve each ``id`` from its chunks' summed ``moments``. Each batch's ``gram`` matrix is stored in its first row."""
    factors = len(loss_params[0])
    for batch in split_batches(batches, factors**2):
        grams, sums, counts = np.split(
            as_matrix(batch["moments"]), [factors**2, -1], axis=1
        )
        vectors = _solve_factors(
            grams.reshape(-1, factors, factors), sums, counts[:, 0], loss_params
        )
        gram = pa.array(
            [_compute_gram_matrix(vectors), *[None] * (len(batch) - 1)],
            pa.list_(pa.float64()),
        )
        columns = {
            "interactions": counts[:, 0].astype(np.int64),
            "features": matrix_to_list_array(vectors),
            "gram": gram,
        }
        yield pa.record_batch({"id": batch["id"], **columns})
