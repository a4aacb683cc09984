"""Distributed sum of one fixed-size array per partition, such as hashed counts."""

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from modelward.functions.matrices import binary_column_to_matrix
from modelward.operators.vector_sums import VECTOR_SCHEMA, sum_vectors, vector_rows

_SLICE_SIZE = 4096
_TASKS_PER_LANE = 1024


def sum_partition_arrays(
    df: DataFrame,
    aggregate_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    length: int,
) -> np.ndarray:
    """Apply ``aggregate_fn`` to each partition's batches and sum the resulting arrays.

    The arrays are split into slices and summed with a two-level tree aggregation. The first shuffle
    sums within groups of partitions (lanes), so neither a reducer nor the driver receives one array
    per partition.
    """
    n_slices = -(-length // _SLICE_SIZE)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        non_empty_batches = filter(len, batches)
        if (first_batch := next(non_empty_batches, None)) is None:
            return
        slices = np.zeros((n_slices, _SLICE_SIZE))
        slices.ravel()[:length] = aggregate_fn(chain([first_batch], non_empty_batches))
        group_id = TaskContext.get().partitionId() // _TASKS_PER_LANE
        yield vector_rows(group_id * n_slices + np.arange(n_slices), slices)

    partial_sums = sum_vectors(df.mapInArrow(aggregate_partition, VECTOR_SCHEMA))
    final_sums = sum_vectors(
        partial_sums.selectExpr(f"key % {n_slices} AS key", "vector")
    )
    total = np.zeros((n_slices, _SLICE_SIZE))
    for batch in filter(len, final_sums.toArrow().to_batches()):
        total[batch["key"].to_numpy()] = binary_column_to_matrix(
            batch["vector"], np.float64
        )
    return total.ravel()[:length]
