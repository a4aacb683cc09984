"""A Bloom filter over 64-bit hashes, built on the executors and capped at the broadcast limit."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelward.llm.tokens import mix64
from modelward.workspace import broadcast_bytes

# This many hashes per 64-bit block gives a false positive rate of about 1%.
_HASHES_PER_BLOCK = 4
# Each block is collected to the driver together with its index.
_BYTES_PER_BLOCK = 16


def build_bloom_filter(
    df: DataFrame, hash_fn: Callable[[pa.RecordBatch], np.ndarray], n_hashes: int
) -> np.ndarray:
    """Build a Bloom filter of the ``n_hashes`` hashes that ``hash_fn`` extracts from ``df``.

    The false positive rate rises the further the ideal filter size exceeds the broadcast limit.
    """
    max_cells = broadcast_bytes(df.sparkSession) // _BYTES_PER_BLOCK
    n_cells = min(n_hashes // _HASHES_PER_BLOCK, max_cells) + 1

    def compute_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.record_batch(
                list(_bloom_positions(hash_fn(batch), n_cells)), ["cell", "bits"]
            )

    masks_df = df.mapInArrow(compute_masks, "cell bigint, bits bigint")
    indices, masks = masks_df.groupBy("cell").agg(F.bit_or("bits")).toArrow().columns
    bloom_filter = np.zeros(n_cells, np.int64)
    bloom_filter[indices.to_numpy()] = masks.to_numpy()
    return bloom_filter


def passes(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the hashes that may be in the Bloom filter."""
    indices, masks = _bloom_positions(hashes, len(bloom_filter))
    return bloom_filter[indices] & masks == masks


def _bloom_positions(hashes: np.ndarray, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's block index and the mask of its three bits within that block."""
    mixed = mix64(hashes)
    masks = np.bitwise_or.reduce(
        [np.uint64(1) << (mixed >> shift & 63) for shift in (0, 6, 12)]
    )
    return (hashes % n_cells).view(np.int64), masks.view(np.int64)
