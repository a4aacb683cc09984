"""Test sparse search with upper-bound pruning against a dense matrix product."""

import numpy as np
import pytest

from modelward.functions import postings
from modelward.functions.postings import SparseEntries, InvertedIndex
from modelward.functions.similarity import unit_rows

N_TERMS = 400


def make_random_vectors(
    seed: int, n_rows: int, n_words: int
) -> tuple[np.ndarray, SparseEntries]:
    """Return dense and sparse unit vectors in which higher term ids are rarer and weighted more."""
    terms = (N_TERMS ** np.random.default_rng(seed).random((n_rows, n_words))).astype(
        int
    )
    dense = np.zeros((n_rows, N_TERMS))
    dense[np.arange(n_rows)[:, None], terms] = np.log1p(terms)
    dense = unit_rows(dense)
    return dense, SparseEntries(*dense.nonzero(), dense[dense > 0])


@pytest.mark.parametrize("rank", [3, 2000])
def test_returns_exactly_the_pairs_meeting_threshold(monkeypatch, rank):
    (docs, doc_entries), (queries, query_entries) = make_random_vectors(
        0, 2000, 25
    ), make_random_vectors(1, 50, 6)
    scores = queries @ docs.T
    thresholds = np.sort(scores)[:, -rank] - 1e-9
    monkeypatch.setattr(postings, "_LOOKUPS_PER_STEP", 5000)
    actual = np.zeros_like(scores)
    for query_ids, doc_ids, pair_scores in InvertedIndex(doc_entries, N_TERMS).reaching(
        query_entries, thresholds
    ):
        actual[query_ids, doc_ids] += pair_scores
    np.testing.assert_allclose(
        actual, np.where(scores >= thresholds[:, None], scores, 0)
    )


def test_high_threshold_prunes_most_pairs_sharing_a_term(monkeypatch):
    (docs, doc_entries), (queries, query_entries) = make_random_vectors(
        0, 2000, 25
    ), make_random_vectors(1, 50, 6)
    scores = queries @ docs.T
    index = InvertedIndex(doc_entries, N_TERMS)
    scan_depths = []
    monkeypatch.setattr(
        index, "_score_prefixes", lambda _, depths: scan_depths.extend(depths) or ()
    )
    list(index.reaching(query_entries, np.sort(scores)[:, -3]))
    assert sum(scan_depths) < 0.25 * np.count_nonzero(scores)
