"""Exact search over a block of sparse vectors with non-negative weights, for use on executors.

Each posting list is sorted by descending weight, and a term's maximum weight bounds its score
contribution (MaxScore; Turtle and Flood, 1995). Given a score threshold, only a prefix of each rare
term's posting list has to be scanned, and common terms can usually be skipped entirely.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from modelward.functions.matrices import MAX_SLICE_BYTES

# Each lookup uses eight bytes in each of several intermediate arrays.
_LOOKUPS_PER_STEP = MAX_SLICE_BYTES // 8

ScoredPairs = tuple[np.ndarray, np.ndarray, np.ndarray]


class SparseEntries(NamedTuple):
    """Non-zero entries of sparse vectors in coordinate (COO) format, sorted by ``rows``."""

    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


class InvertedIndex:
    """Inverted index over a document block. Searches return query rows, doc rows and scores."""

    def __init__(self, docs: SparseEntries, n_terms: int) -> None:
        self._n_docs = int(docs.rows.max(initial=0)) + 1
        self._n_terms = n_terms
        # Weights are at most 1, so a single key sorts postings by term, then by descending weight.
        sort_keys = 2.0 * docs.terms - docs.weights
        order = np.argsort(sort_keys, kind="stable")
        self._ranks = sort_keys[order]
        self._holders = docs.rows[order]
        self._lengths = np.bincount(docs.terms, minlength=n_terms)
        self._starts = self._lengths.cumsum() - self._lengths
        self._peaks = np.zeros(n_terms)
        np.maximum.at(self._peaks, docs.terms, docs.weights)

        doc_term_keys = docs.rows * n_terms + docs.terms
        order = np.argsort(doc_term_keys)
        self._cells = np.append(doc_term_keys[order], self._n_docs * n_terms)
        self._weights = np.append(docs.weights[order], 0)

    def heads(self, queries: SparseEntries, k: int) -> ScoredPairs:
        """Score the ``k`` highest-weighted documents per query term, as a cheap lower bound."""
        batches = list(
            self._score_prefixes(queries, np.minimum(self._lengths[queries.terms], k))
        )
        return tuple(map(np.concatenate, zip(*batches)))

    def reaching(
        self, queries: SparseEntries, min_scores: np.ndarray
    ) -> Iterator[ScoredPairs]:
        """Yield all pairs that share a term and meet the query's minimum score, in query batches."""
        order = np.lexsort((-self._lengths[queries.terms], queries.rows))
        rows, terms, weights = (column[order] for column in queries)

        def sum_more_frequent_terms(values: np.ndarray) -> np.ndarray:
            prefix_sums = values.cumsum() - values
            return (prefix_sums - prefix_sums[np.searchsorted(rows, rows)]).clip(
                0
            ) + 1e-9

        # A document is retrieved via its rarest shared term, which must cover the gap between the
        # minimum score and the upper bound on the more frequent terms' contribution. The second
        # bound holds because documents have unit norm.
        upper_bounds = (
            sum_more_frequent_terms(weights * self._peaks[terms]),
            sum_more_frequent_terms(weights**2) ** 0.5,
        )
        min_weights = ((min_scores[rows] - np.minimum(*upper_bounds)) / weights).clip(
            0, 1.5
        )
        prefix_ends = np.empty_like(order)
        prefix_ends[order] = np.searchsorted(
            self._ranks, 2.0 * terms - min_weights, "right"
        )
        for scored in self._score_prefixes(
            queries, prefix_ends - self._starts[queries.terms]
        ):
            yield tuple(column[scored[2] >= min_scores[scored[0]]] for column in scored)

    def _score_prefixes(
        self, queries: SparseEntries, prefix_lengths: np.ndarray
    ) -> Iterator[ScoredPairs]:
        """Compute full scores for the first ``prefix_lengths`` postings of each query term."""
        query_sizes = np.bincount(queries.rows)
        query_starts = query_sizes.cumsum() - query_sizes
        batch_ids = (
            np.bincount(queries.rows, prefix_lengths) * query_sizes
        ).cumsum() // _LOOKUPS_PER_STEP
        for batch in np.split(
            np.arange(len(prefix_lengths)), query_starts[1:][np.diff(batch_ids) > 0]
        ):
            range_ids, postings = _expand_ranges(
                self._starts[queries.terms[batch]], prefix_lengths[batch]
            )
            pair_keys = np.sort(
                queries.rows[batch][range_ids] * self._n_docs + self._holders[postings]
            )
            rows, docs = np.divmod(
                pair_keys[np.diff(pair_keys, prepend=-1) > 0], self._n_docs
            )
            pair_ids, entries = _expand_ranges(query_starts[rows], query_sizes[rows])
            doc_term_keys = docs[pair_ids] * self._n_terms + queries.terms[entries]
            idx = np.searchsorted(self._cells, doc_term_keys)
            doc_weights = np.where(
                self._cells[idx] == doc_term_keys, self._weights[idx], 0
            )
            yield rows, docs, np.bincount(
                pair_ids, doc_weights * queries.weights[entries], len(rows)
            )


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays of range ids and the indices those ranges cover."""
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts + lengths - lengths.cumsum())[range_ids],
    )
