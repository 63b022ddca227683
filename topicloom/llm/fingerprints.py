"""Finds duplicate fingerprints at a scale of roughly one fingerprint per word in the corpus.

One row per fingerprint would be several times the size of the corpus, so they are shuffled as compressed
columnar packets, one per batch and bucket. Each batch resolves its own duplicates first and routes each
fingerprint to its bucket only once, so even a passage in a third of all documents causes no bucket skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from topicloom.llm.corpus import choose_bucket_count, apply_per_bucket
from topicloom.llm.kernels.hashing import mix64
from topicloom.llm.kernels.ragged import lengths_to_offsets, run_offsets
from topicloom.llm.kernels.texts import split_batches_by_bytes

OCCURRENCES_PER_BUCKET = 1_000_000

#: Maximum number of packets per batch. Higher bucket counts require additional shuffle stages.
FAN_OUT = 16_384

_BATCH_BYTES = 3 << 20
_NUMPY_TYPES = {"bigint": np.int64, "int": np.int32}

# Occurrence states: no duplicate found yet, has later duplicates, or duplicates an earlier occurrence.
_OPEN, _FIRST, _LATER = range(3)


class Occurrences(NamedTuple):
    """Fingerprints and their position columns, which form the sort key that determines the first occurrence.

    ``routes`` is a second hash of the same content. It selects the bucket but is not shuffled, so the
    effective hash width grows with the number of buckets at no extra cost.
    """

    fingerprints: np.ndarray
    routes: np.ndarray
    places: Sequence[np.ndarray]


def _update_duplicate_states(
    fingerprints: np.ndarray, states: np.ndarray, places: Sequence[np.ndarray]
) -> np.ndarray:
    """Promote the ``states`` of duplicates in place. Return a mask that keeps one row per fingerprint and position."""
    order = np.argsort(fingerprints)
    group_sizes = np.diff(run_offsets(fingerprints[order]))
    duplicate_indices, group_sizes = (
        order[np.repeat(group_sizes > 1, group_sizes)],
        group_sizes[group_sizes > 1],
    )
    duplicate_indices = duplicate_indices[
        np.lexsort(
            [column[duplicate_indices] for column in (*reversed(places), fingerprints)]
        )
    ]
    new_states = np.full(len(duplicate_indices), _LATER, np.uint8)
    new_states[lengths_to_offsets(group_sizes)[:-1]] = _FIRST
    states[duplicate_indices] = np.maximum(states[duplicate_indices], new_states)
    keep_mask = np.ones(len(fingerprints), bool)
    keep_mask[duplicate_indices] = False
    keep_mask[
        duplicate_indices[
            run_offsets(
                *(column[duplicate_indices] for column in (fingerprints, *places))
            )[:-1]
        ]
    ] = True
    return keep_mask


def _pack(columns: Sequence[np.ndarray], bucket_span: int) -> pa.Table:
    """Compress rows into one packet per range of ``bucket_span`` buckets, keyed by a bucket in that range.

    ``columns`` must start with bucket and fingerprint. Byte-stream splitting lets unused high bytes compress well.
    """
    order = (
        np.sort(
            (columns[0] // bucket_span).astype(np.int64) << 32
            | np.arange(len(columns[0]))
        )
        & 0xFFFFFFFF
    )
    columns = [column[order] for column in columns]
    offsets = run_offsets(columns[0] // bucket_span)
    byte_planes = np.empty(
        (sum(column.itemsize for column in columns), len(order)), np.uint8
    )
    np.concatenate(
        [column.view(np.uint8).reshape(-1, column.itemsize).T for column in columns],
        out=byte_planes,
    )
    codec = pa.Codec("zstd", 1)
    packets = [
        codec.compress(byte_planes[:, start:end].tobytes(), asbytes=True)
        for start, end in pairwise(offsets)
    ]
    salts = (np.add.reduceat(columns[1], offsets[:-1]) % bucket_span).astype(np.int64)
    return pa.table(
        {
            "bucket": columns[0][offsets[:-1]] // bucket_span * bucket_span + salts,
            "rows": np.diff(offsets),
            "packet": pa.array(packets, pa.binary()),
        }
    )


def _unpack(packets: pa.Table, dtypes: Sequence[type]) -> list[np.ndarray]:
    byte_offsets = lengths_to_offsets([np.dtype(dtype).itemsize for dtype in dtypes])
    codec = pa.Codec("zstd")
    row_bytes = int(byte_offsets[-1])
    byte_planes = np.hstack(
        [
            np.frombuffer(
                codec.decompress(packet, num_rows * row_bytes, asbytes=True), np.uint8
            ).reshape(row_bytes, num_rows)
            for num_rows, packet in zip(
                packets["rows"].to_pylist(), packets["packet"].to_pylist()
            )
        ]
    )
    return [
        byte_planes[start:end].T.copy().view(dtype).ravel()
        for (start, end), dtype in zip(pairwise(byte_offsets), dtypes)
    ]


def find_duplicate_fingerprints(
    rows: DataFrame,
    extract_occurrences: Callable[[pa.RecordBatch], Occurrences],
    place: Mapping[str, str],
    estimated_count: int,
) -> DataFrame:
    """Return every occurrence of each duplicate fingerprint as ``fingerprint``, position columns and ``is_first``.

    ``extract_occurrences`` processes a batch of ``rows``, which must have a ``text`` column. ``place`` maps position
    column names to SQL types. ``estimated_count``, the approximate number of occurrences, sets the bucket count.
    """
    num_buckets = choose_bucket_count(
        rows.sparkSession, estimated_count, OCCURRENCES_PER_BUCKET
    )
    dtypes = [
        np.uint32,
        np.uint64,
        np.uint8,
        *(_NUMPY_TYPES[sql_type] for sql_type in place.values()),
    ]
    bucket_spans = [1]
    while bucket_spans[0] * FAN_OUT < num_buckets:
        bucket_spans.insert(0, bucket_spans[0] * FAN_OUT)

    def build_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, size=_BATCH_BYTES):
            fingerprints, routing_hashes, positions = extract_occurrences(batch)
            states = np.full(len(fingerprints), _OPEN, np.uint8)
            keep_mask = _update_duplicate_states(fingerprints, states, positions)
            # Resolved duplicates need not be co-located with the other occurrences, so salt them by position.
            resolved_indices = np.flatnonzero(states == _LATER)
            for column in positions:
                routing_hashes[resolved_indices] = mix64(
                    routing_hashes[resolved_indices]
                    + column[resolved_indices].astype(np.uint64)
                )
            columns = [
                (routing_hashes % num_buckets).astype(np.uint32),
                fingerprints,
                states,
                *positions,
            ]
            columns = [
                column[keep_mask].astype(dtype, copy=False)
                for column, dtype in zip(columns, dtypes)
            ]
            yield from _pack(columns, bucket_spans[0]).to_batches()

    def find_bucket_duplicates(packets: pa.Table) -> pa.Table:
        _, fingerprints, states, *positions = _unpack(packets, dtypes)
        unresolved_indices = np.flatnonzero(states != _LATER)
        new_states = states[unresolved_indices]
        keep_mask = _update_duplicate_states(
            fingerprints[unresolved_indices],
            new_states,
            [column[unresolved_indices] for column in positions],
        )
        states[unresolved_indices] = np.where(keep_mask, new_states, _OPEN)
        duplicate_indices = np.flatnonzero(states != _OPEN)
        columns = [fingerprints.view(np.int64), *positions, states == _FIRST]
        return pa.table(
            [column[duplicate_indices] for column in columns],
            names=["fingerprint", *place, "is_first"],
        )

    packet_schema = "bucket bigint, rows bigint, packet binary"
    # Sort so that a retried task produces the same batches, and therefore the same packets.
    sort_columns = [name for name in rows.columns if name != "text"]
    packets = rows.sortWithinPartitions(*sort_columns).mapInArrow(
        build_packets, packet_schema
    )
    for span in bucket_spans[1:]:
        packets = apply_per_bucket(
            packets,
            num_buckets,
            lambda table, span=span: _pack(_unpack(table, dtypes), span),
            packet_schema,
        )
    position_schema = ", ".join(
        f"{name} {sql_type}" for name, sql_type in place.items()
    )
    return apply_per_bucket(
        packets,
        num_buckets,
        find_bucket_duplicates,
        f"fingerprint bigint, {position_schema}, is_first boolean",
    )
