"""Element-wise sums of dense vectors by key: the shuffle step of the iterative model fits.

Tasks emit ``VECTOR_SCHEMA`` rows that are pre-aggregated by key, so a hot key contributes one row
per task or block, regardless of how many input rows it has.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from modelward.functions.matrices import (
    binary_column_to_matrix,
    matrix_to_binary_column,
)
from modelward.workspace import broadcast_bytes

VECTOR_SCHEMA = "key bigint, vector binary"

Finalizer = Callable[[np.ndarray, np.ndarray], pa.RecordBatch]


def vector_rows(keys: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
    """Convert keys and a matrix of vectors to a ``VECTOR_SCHEMA`` record batch."""
    return pa.record_batch(
        {"key": pa.array(keys, pa.int64()), "vector": matrix_to_binary_column(vectors)}
    )


def sum_by_key(keys: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the double-precision sum of each key's vectors."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts, sizes = np.unique(
        keys[order], return_index=True, return_counts=True
    )
    sums = np.empty((len(unique_keys), vectors.shape[1]))
    for size in np.unique(sizes):
        row_indices = order[starts[sizes == size, None] + np.arange(size)]
        sums[sizes == size] = vectors[row_indices].sum(axis=1, dtype=np.float64)
    return unique_keys, sums


def sum_sorted_vectors(
    partials: DataFrame, dtype: type, finalize: Finalizer, schema: str
) -> DataFrame:
    """Sum ``VECTOR_SCHEMA`` rows by key, one batch at a time. Partitions must be sorted by key.

    ``finalize`` converts a batch of keys and their final sums to rows of ``schema``.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_key = pending_sum = None
        for batch in filter(len, batches):
            keys, sums = sum_by_key(
                batch["key"].to_numpy(), binary_column_to_matrix(batch["vector"], dtype)
            )
            if pending_key is not None and pending_key[0] == keys[0]:
                sums[:1] += pending_sum
            elif pending_key is not None:
                yield finalize(pending_key, pending_sum)
            if len(keys) > 1:
                yield finalize(keys[:-1], sums[:-1])
            pending_key, pending_sum = keys[-1:], sums[-1:]
        if pending_key is not None:
            yield finalize(pending_key, pending_sum)

    return partials.mapInArrow(sum_partition, schema)


def sum_vectors(
    partials: DataFrame, finalize: Finalizer = vector_rows, schema: str = VECTOR_SCHEMA
) -> DataFrame:
    """Shuffle and sum double-precision vectors into one row per key; see ``sum_sorted_vectors``."""
    sorted_partials = partials.repartition("key").sortWithinPartitions("key")
    return sum_sorted_vectors(sorted_partials, np.float64, finalize, schema)


def collect_sums(
    partials: DataFrame, partial_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sums of double-precision vectors to the driver, for a known, small set of keys.

    ``partial_bytes`` is an upper bound on the total size of the partial sums. Within the broadcast
    limit they are collected directly, which avoids a shuffle; above it Spark aggregates them first.
    """
    if partial_bytes > broadcast_bytes(partials.sparkSession):
        partials = sum_vectors(partials)
    batch = pa.concat_batches(partials.toArrow().to_batches())
    return sum_by_key(
        batch["key"].to_numpy(), binary_column_to_matrix(batch["vector"], np.float64)
    )
