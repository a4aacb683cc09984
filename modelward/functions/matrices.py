"""Conversions between Arrow columns and NumPy matrices, for use on executors."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

# Input size limit per vectorized step. Intermediate arrays are many times larger than the input.
MAX_SLICE_BYTES = 4 << 20


def list_column_to_matrix(column: pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def matrix_to_list_column(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def binary_column_to_matrix(column: pa.Array, dtype: type) -> np.ndarray:
    """Decode a non-empty column produced by ``matrix_to_binary_column`` into a matrix."""
    rows = column.cast(pa.binary(len(column[0].as_py())))
    byte_width = rows.type.byte_width
    data = rows.buffers()[1].slice(rows.offset * byte_width, len(rows) * byte_width)
    return np.frombuffer(data, dtype).reshape(len(rows), -1)


def column_to_matrix(column: pa.Array) -> np.ndarray:
    """Convert a list column, or a binary column of float32 rows, to a matrix."""
    is_list = pa.types.is_nested(column.type)
    return (
        list_column_to_matrix(column)
        if is_list
        else binary_column_to_matrix(column, np.float32)
    )


def matrix_to_binary_column(matrix: np.ndarray) -> pa.Array:
    """Encode matrix rows as a binary column, which avoids per-element work in the JVM."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(matrix))
    return pa.Array.from_buffers(row_type, len(matrix), [None, data]).cast(pa.binary())


def split_batch(
    batch: pa.RecordBatch, max_bytes: int = MAX_SLICE_BYTES
) -> list[pa.RecordBatch]:
    """Split a batch into non-empty, zero-copy slices of up to roughly ``max_bytes``."""
    slice_rows = max(1, batch.num_rows * max_bytes // max(batch.nbytes, 1))
    return [
        batch.slice(start, slice_rows) for start in range(0, batch.num_rows, slice_rows)
    ]


def blocks_of(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch a partition into non-empty batches of up to roughly ``max_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for chunk in split_batch(batch, max_bytes):
            if buffer and buffered_bytes + chunk.nbytes > max_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(chunk)
            buffered_bytes += chunk.nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def sorted_groups(
    batches: Iterable[pa.RecordBatch],
    keys_of: Callable[[pa.RecordBatch], pa.Array | np.ndarray],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group key-sorted rows into ``(key, batch iterator)`` pairs, without buffering."""

    def split_by_key() -> Iterator[tuple[int, pa.RecordBatch]]:
        last_key = -np.inf
        for batch in filter(len, batches):
            keys = np.asarray(keys_of(batch))
            if keys[0] < last_key or np.any(keys[1:] < keys[:-1]):
                raise ValueError(
                    "the rows of a task are not in the order of their keys"
                )
            last_key = keys[-1]
            yield from ((key, batch.slice(idx[0], len(idx))) for key, idx in runs(keys))

    return (
        (key, map(itemgetter(1), group))
        for key, group in groupby(split_by_key(), itemgetter(0))
    )


def runs(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with the indices at which it occurs, in ascending order."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(order, starts[1:]))


def chunk_indices(indices: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Split an index array into consecutive chunks of up to ``size`` entries (minimum 1)."""
    size = max(size, 1)
    return (indices[start : start + size] for start in range(0, len(indices), size))
