"""Serialise arrays to one binary value, which is much cheaper to shuffle than rows. The module is pickled by value."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_REPEATED, _NEW, _KNOWN = range(3)


def pack(*arrays: np.ndarray | pa.Array, compression: str | None = None) -> bytes:
    columns = {
        str(i): pa.LargeListArray.from_arrays([0, len(values)], values)
        for i, values in enumerate(arrays)
    }
    batch = pa.record_batch(columns)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(data: pa.BinaryScalar) -> list[np.ndarray | pa.Array]:
    batch = pa.ipc.open_stream(
        data.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
    arrays = (column.values for column in batch.columns)
    return [
        (
            array.to_numpy(zero_copy_only=False)
            if pa.types.is_primitive(array.type)
            else array
        )
        for array in arrays
    ]


def shuffle_bytes(values: np.ndarray) -> np.ndarray:
    """Group bytes by their position within each value. High-order bytes are similar, so this improves compression."""
    return (
        np.ascontiguousarray(values)
        .view(np.uint8)
        .reshape(-1, values.itemsize)
        .T.ravel()
    )


def unshuffle_bytes(data: np.ndarray, dtype: type) -> np.ndarray:
    """Restore the original values from the output of ``shuffle_bytes``."""
    return (
        np.stack(np.split(data, np.dtype(dtype).itemsize), axis=1).view(dtype).ravel()
    )


def encode_ids(ids: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ids, returning the distinct ids and byte-shuffled row codes.

    Each code denotes a repeat of the previous row's id, the next new id, or the index of an id seen earlier.
    """
    encoded = ids.dictionary_encode()
    indices = encoded.indices.to_numpy()
    is_new = np.diff(np.maximum.accumulate(indices), prepend=-1) > 0
    codes = np.select(
        [np.diff(indices, prepend=-1) == 0, is_new], [_REPEATED, _NEW], indices + _KNOWN
    )
    return encoded.dictionary, shuffle_bytes(codes.astype(np.int32))


def decode_id_indices(data: np.ndarray) -> np.ndarray:
    """Decode the bytes from ``encode_ids`` into each row's dictionary index."""
    codes = unshuffle_bytes(data, np.int32)
    indices = np.where(codes == _NEW, np.cumsum(codes == _NEW) - 1, codes - _KNOWN)
    is_run_start = codes != _REPEATED
    return indices[is_run_start][np.cumsum(is_run_start) - 1]
