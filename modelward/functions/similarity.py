"""Dot products between two blocks of vectors, for use on executors.

Matrix multiplication is fast, but its rounding depends on a vector's position in the block, which
would break ties between identical vectors arbitrarily. It is therefore only used as a prefilter:
the few remaining candidate pairs are rescored by sequential summation in double precision.
"""

from collections.abc import Iterable

import numpy as np

from modelward.functions.matrices import chunk_indices

PANEL_CELLS = 1 << 21
# Bounds cannot separate near-duplicates, so candidates are rescored once this many are buffered.
_MAX_PENDING = 1 << 16

Panel = tuple[np.ndarray, np.ndarray]


class DotProductFilter:
    """Computes cheap, guaranteed bounds and exact values for query-document dot products."""

    def __init__(self, queries: np.ndarray, docs: np.ndarray) -> None:
        self.queries, self.docs = queries, docs
        query_norms = row_norms(queries)
        doc_norms = row_norms(docs)
        norms = np.concatenate([query_norms, doc_norms])
        fits_float32 = np.all((norms == 0) | (norms > 1e-15) & (norms < 1e15))
        dtype = np.float32 if fits_float32 else np.float64
        # An extra dimension adds the worst-case rounding error, making the product an upper bound.
        error_bound = (docs.shape[1] + 8) * np.finfo(dtype).eps
        n_dims = np.flatnonzero(docs.any(axis=0)).max(initial=0) + 1
        self.left = np.hstack(
            [queries[:, :n_dims], error_bound * query_norms[:, None]], dtype=dtype
        )
        self.right = np.hstack([docs[:, :n_dims], doc_norms[:, None]], dtype=dtype)

    def panels(
        self, rows: np.ndarray | None = None, columns: np.ndarray | None = None
    ) -> list[Panel]:
        """Tile the given queries and documents (all by default) into panels of bounded size."""
        rows = np.arange(len(self.queries)) if rows is None else rows
        columns = np.arange(len(self.docs)) if columns is None else columns
        return [
            (row_chunk, column_chunk)
            for column_chunk in chunk_indices(columns, 4096)
            for row_chunk in chunk_indices(rows, PANEL_CELLS // len(column_chunk))
        ]

    def upper(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return a matrix of upper bounds on the panel's exact scores."""
        return self.left[rows] @ self.right[columns].T

    def slack(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return the maximum gap between each pair's upper bound and its exact score."""
        return 2 * self.left[rows, -1] * self.right[columns, -1]

    def exact(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Compute each pair's exact score, bit-identical to ``functions.vectors.dot``."""
        scores = np.zeros(len(rows))
        # Slack is zero only for pairs with a zero vector, whose score is already 0.
        for idx in chunk_indices(np.flatnonzero(self.slack(rows, columns)), 256):
            products = np.multiply(
                self.queries[rows[idx]], self.docs[columns[idx]], dtype=np.float64
            )
            scores[idx] += products.cumsum(axis=1)[:, -1]
        return scores

    def best(
        self,
        k: int,
        panels: Iterable[Panel] | None = None,
        min_scores: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rows, columns and scores of each query's top ``k`` pairs.

        Ties go to the lower column index. Pairs whose upper bound is below their query's entry in
        ``min_scores`` are pruned.
        """
        top_k_bounds = np.full((len(self.queries), k), -np.inf, self.left.dtype)
        candidates = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        n_pending = 0

        def rescore_candidates() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            rows, columns, upper = map(np.concatenate, zip(*candidates))
            thresholds = (
                top_k_bounds[:, 0]
                if min_scores is None
                else np.maximum(top_k_bounds[:, 0], min_scores)
            )
            rows, columns = (idx[upper >= thresholds[rows]] for idx in (rows, columns))
            scores = self.exact(rows, columns)
            top_idx = top_k_per_group(rows, columns, scores, k)
            return rows[top_idx], columns[top_idx], scores[top_idx]

        for rows, columns in self.panels() if panels is None else panels:
            upper = self.upper(rows, columns)
            top_cols = approx_top_k_columns(upper, k)
            lower = np.take_along_axis(upper, top_cols, 1) - self.slack(
                rows[:, None], columns[top_cols]
            )
            top_k_bounds[rows] = np.sort(np.hstack([top_k_bounds[rows], lower]))[:, -k:]
            is_candidate = upper >= top_k_bounds[rows, :1]
            # All documents tie for a zero-vector query, so only the first k can be in its top k.
            is_candidate[self.left[rows, -1] == 0, k:] = False
            for chunk in chunk_indices(np.flatnonzero(is_candidate), _MAX_PENDING):
                row, column = np.divmod(chunk, len(columns))
                candidates.append((rows[row], columns[column], upper[row, column]))
                if (
                    n_pending := n_pending + len(chunk)
                ) > _MAX_PENDING + top_k_bounds.size:
                    candidates, n_pending = [rescore_candidates()], 0
        return rescore_candidates()


def row_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute the L2 norm of each row in double precision."""
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64))


def unit_rows(vectors: np.ndarray, negligible: float = 0.0) -> np.ndarray:
    """L2-normalize each row in double precision; rows with norm <= ``negligible`` become zero."""
    norms = row_norms(vectors)[:, None]
    return vectors / np.where(norms > negligible, norms, np.inf) + 0.0


def approx_top_k_columns(scores: np.ndarray, k: int) -> np.ndarray:
    """Approximate each row's top ``k`` without sorting, via the argmax of ``4 * k`` segments."""
    n_segments = min(4 * k, scores.shape[1])
    segment_size = scores.shape[1] // n_segments
    segments = scores[:, : n_segments * segment_size].reshape(
        len(scores), n_segments, segment_size
    )
    return segments.argmax(axis=2) + segment_size * np.arange(n_segments)


def top_k_per_group(
    groups: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each group's ``k`` highest scores, breaking ties by lowest id."""
    order = np.lexsort((ids, -scores, groups))
    sorted_group_ids = groups[order]
    return order[
        np.arange(len(order)) - np.searchsorted(sorted_group_ids, sorted_group_ids) < k
    ]


def kth_score_per_group(
    groups: np.ndarray, scores: np.ndarray, n_groups: int, k: int
) -> np.ndarray:
    """Return each group's lowest score among its ``top_k_per_group`` rows; -inf if under ``k``."""
    kth_scores = np.where(np.bincount(groups, minlength=n_groups) == k, np.inf, -np.inf)
    np.minimum.at(kth_scores, groups, scores)
    return kth_scores


def first_occurrence_indices(vectors: np.ndarray) -> np.ndarray:
    """Return, for each row, the index of the first row identical to it."""
    first_seen: dict[bytes, int] = {}
    return np.array(
        [first_seen.setdefault(row.tobytes(), i) for i, row in enumerate(vectors)]
    )
