"""Shared utilities for exact integer inner-product search: sharding, arithmetic and top-k lists.

A vector is an array of integers; shorter vectors are treated as zero-padded. Scores are exact,
except that those outside the bigint range are clamped to plus or minus ``MAX_SCORE``.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelward.functions.similarity import top_k_per_group
from modelward.functions.sql import named, quoted
from modelward.functions.vectors import all_finite
from modelward.llm.columns import column
from modelward.operators.joins import checkpoint_with_size

MAX_SCORE = np.iinfo(np.int64).max

# Each task starts with a small shard and grows from there, so the pruning thresholds rise early.
_FIRST_SHARD_ROWS, _SHARD_ROWS = 64, 4096
_PANEL_CELLS = 1 << 20

# Parallel arrays of top-k list indices, row ids and scores.
SearchHits = tuple[np.ndarray, np.ndarray, np.ndarray]


def quantize(vector: str, scale: int) -> Column:
    """Map each component x to floor(scale * x). Return NULL if any is NULL, NaN or infinite."""
    quantized = F.transform(column(vector), lambda x: F.floor(scale * x.cast("double")))
    return F.when(all_finite(quoted(vector)), quantized)


def select_valid_vectors(
    df: DataFrame, id_col: str, vector: str, **extra_cols: str
) -> DataFrame:
    """Select ``id, vector`` and ``extra_cols``, dropping rows with a NULL value or component."""
    columns = {"id": column(id_col).cast("bigint")} | {
        name: column(extra_cols[name]) for name in extra_cols
    }
    # array_contains on an absent value returns NULL exactly when the array has a NULL element.
    # Checking this in a generator rather than a row filter stops Spark computing the vector twice.
    valid_vectors = F.filter(
        F.array(column(vector).cast("array<bigint>")),
        lambda values: F.array_contains(F.array_remove(values, 0), 0).isNotNull(),
    )
    return df.select(*named(**columns, vector=F.explode(valid_vectors))).dropna(
        subset=list(columns)
    )


def assign_probe_ids(queries: DataFrame) -> DataFrame:
    """Add a unique ``probe`` id to each query row, to distinguish rows that share an id."""
    return checkpoint_with_size(
        queries.select(F.monotonically_increasing_id().alias("probe"), "*")
    )


def to_padded_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Stack vectors into a matrix, zero-padded or truncated to ``width`` (default: the longest)."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), width or 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


class Shard(NamedTuple):
    """A batch of corpus ``rows`` sorted by id, with one row of ``postings`` per vector component.

    ``reach`` is an upper bound on the magnitude of any score. ``postings`` uses the fastest dtype
    in which sums up to that bound are exact.
    """

    rows: pa.RecordBatch
    ids: np.ndarray
    postings: np.ndarray
    reach: int

    def take(self, indices: np.ndarray) -> "Shard":
        """Return a shard with only the rows at ``indices``, which must be ascending."""
        return Shard(
            self.rows.take(indices),
            self.ids[indices],
            self.postings[:, indices],
            self.reach,
        )

    def panels(self, probes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield probe indices and vectors in batches small enough to score at once."""
        batch_size = max(_PANEL_CELLS // max(self.postings.shape), 1)
        for start in range(0, len(probes), batch_size):
            batch = probes[start : start + batch_size]
            yield start + np.arange(len(batch)), batch.astype(self.postings.dtype)

    def comparable(self, thresholds: np.ndarray) -> np.ndarray:
        """Cast score thresholds to the dtype of ``postings`` without changing which scores pass."""
        if self.reach < MAX_SCORE:
            return thresholds.clip(-self.reach, self.reach).astype(self.postings.dtype)
        signed_bounds = np.sign(thresholds).astype(object) * self.reach
        return np.where(
            np.abs(thresholds) == MAX_SCORE, signed_bounds, thresholds.astype(object)
        )


def shards(blocks: Iterable[pa.RecordBatch], probes: np.ndarray) -> Iterator[Shard]:
    """Split a task's corpus blocks into shards that can be scored against ``probes``."""
    max_l1_norm = max(np.abs(probes.astype(float)).sum(axis=1).max(), 1)
    shard_size = _FIRST_SHARD_ROWS
    for block in blocks:
        block = block.sort_by("id")
        while len(block):
            rows = block[:shard_size]
            block = block[shard_size:]
            shard_size = min(2 * shard_size, _SHARD_ROWS)
            vectors = to_padded_matrix(rows["vector"], probes.shape[1])
            # Double the bound to cover the difference of two scores and this estimate's error.
            score_bound = (
                2 * int(max_l1_norm) * max(int(vectors.max()), -int(vectors.min()), 1)
            )
            dtype = (
                np.float32
                if score_bound < 2**23
                else np.float64 if score_bound < 2**52 else object
            )
            yield Shard(
                rows,
                rows["id"].to_numpy(),
                vectors.T.astype(dtype, order="C"),
                score_bound,
            )


class TopKAccumulator:
    """Tracks the top ``k`` scores for each of ``n_lists`` lists, breaking ties by lower id."""

    def __init__(self, n_lists: int, k: int) -> None:
        self.n_lists, self.k = n_lists, k
        self.lists, self.ids, self.scores = np.empty((3, 0), np.int64)

    def floors(self, shard: Shard) -> np.ndarray:
        """Return the minimum score a row of the shard needs to enter each list's top ``k``."""
        ranks = np.arange(len(self.lists)) - self.lists.searchsorted(self.lists)
        kth_indices = np.flatnonzero(ranks == self.k - 1)
        loses_ties = (shard.ids[0] > self.ids[kth_indices]) & (
            self.scores[kth_indices] < MAX_SCORE
        )
        min_scores = np.full(self.n_lists, -MAX_SCORE)
        min_scores[self.lists[kth_indices]] = np.minimum(
            self.scores[kth_indices] + loses_ties, MAX_SCORE - 1
        )
        return min_scores

    def add(self, hit_batches: Iterable[SearchHits]) -> None:
        """Merge in a shard's hits, pruning each batch to the top ``k`` per list as it arrives."""
        candidates = [
            (self.lists, self.ids, self.scores),
            *map(self._leading, hit_batches),
        ]
        self.lists, self.ids, self.scores = self._leading(
            map(np.concatenate, zip(*candidates))
        )

    def _leading(self, hits: Iterable[np.ndarray]) -> SearchHits:
        list_indices, ids, scores = hits
        scores = np.int64(scores.clip(-MAX_SCORE, MAX_SCORE))
        top_indices = top_k_per_group(list_indices, ids, scores, self.k)
        return list_indices[top_indices], ids[top_indices], scores[top_indices]
