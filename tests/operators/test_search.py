"""Test exact search and its evaluation metrics on synthetic vectors."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from modelward.functions.similarity import DotProductFilter
from modelward.operators import judgements, search
from modelward.operators.tfidf import fit_corpus, sparse_top_k, tfidf


def vectors(spark, id_col: str, matrix):
    rows = list(enumerate(np.array(matrix, float).tolist(), start=1))
    return spark.createDataFrame(rows[::-1], f"{id_col} long, embedding array<float>")


@settings(deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 12), st.sampled_from([0, 1, 30]))
def test_dot_product_filter_preserves_exact_top_k(seed, k, max_exponent):
    rng = np.random.default_rng(seed)
    duplicates = rng.normal(size=(3, 24))[rng.integers(3, size=90)]
    near_duplicates = duplicates + rng.normal(size=(90, 24)) / 1e7
    matrix = np.float32(
        near_duplicates
        * 10.0 ** rng.integers(-max_exponent, max_exponent + 1, size=(90, 1))
    )
    matrix[::17] = 0
    queries = matrix[:10]
    docs = matrix[10 : 11 + seed % 80]
    rows, columns, _ = DotProductFilter(queries, docs).best(k)
    scores = (np.float64(queries)[:, None] * docs).cumsum(axis=2)[:, :, -1]
    expected = np.argsort(-scores, kind="stable")[:, :k]
    np.testing.assert_array_equal(columns.reshape(10, -1), expected)


def test_ties_are_broken_by_lowest_doc_id(session):
    docs = vectors(session, "doc_id", [[0, 1]] + [[0.6, 0.8]] * 3000)
    hits = search.neighbour_table(vectors(session, "q_id", [[1, 0], [0, 0]]), docs, k=3)
    assert sorted(hits.collect()) == [(1, "2 3 4"), (2, "1 2 3")]


def test_results_match_full_sort_across_blocks_and_panels(spark):
    matrix = np.float32(np.random.default_rng(1).integers(-9, 10, size=(9040, 4)))
    queries, docs = vectors(spark, "q_id", matrix[:40]), vectors(
        spark, "doc_id", matrix[40:]
    )
    docs, scores = docs.coalesce(1), matrix[:40] @ matrix[40:].T
    ranking = np.argsort(-scores, kind="stable") + 1

    ranked_rows = sorted(
        search.ranked_lists(search.search_top_k(queries, docs, 7)).collect()
    )
    assert [row.doc_ids for row in ranked_rows] == ranking[:, :7].tolist()
    assert search.similarity_join(queries, docs, 150).count() == (scores >= 150).sum()

    id_pairs = [(q + 1, int(ranking[q, q * 200])) for q in range(40)]
    scored_pairs = search.score_pairs(
        spark.createDataFrame(id_pairs, ["q_id", "doc_id"]), queries, docs
    )
    ranks = [
        row.doc_rank
        for row in sorted(search.rank_pairs_in_corpus(scored_pairs, docs).collect())
    ]
    assert ranks == [q * 200 + 1 for q in range(40)]


def test_vector_norm_affects_dot_product_but_not_cosine(spark):
    queries = vectors(spark, "q_id", [[2, 0]])
    docs = vectors(spark, "doc_id", [[3, 4], [1, 0]])
    assert search.search_top_k(queries, docs, 1).collect() == [(1, 1, 1, 6)]
    assert search.search_top_k(queries, docs, 1, cosine=True).collect() == [
        (1, 1, 2, 1)
    ]


def test_parse_id_list_deduplicates_and_drops_invalid_tokens(spark):
    rows = [(" 7  27 7 ",), ("",), (None,), ("3\u00a002\n-1 1.0 x4",)]
    parsed_df = judgements.parse_id_list(
        spark.createDataFrame(rows, "ids string"), "ids"
    )
    assert [row.gt_ids for row in parsed_df.collect()] == [[7, 27], [], [], [2, 3]]


@pytest.mark.parametrize(
    ("truth", "recall", "exact"),
    [
        ([(1, [1, 2, 3])], 1, 1),
        ([(1, [1])], 1, 0),
        ([(1, [1, 2, 3, 9])], 0.75, 0),
        ([(1, [1, 2, 3]), (2, [1]), (3, [])], 0.5, 0.5),
        ([(1, [])], None, None),
    ],
)
def test_recall_divides_by_ground_truth_size(spark, truth, recall, exact):
    ranked_df = spark.createDataFrame(
        [(1, [3, 2, 1]), (4, [1])], "q_id long, doc_ids array<long>"
    )
    ground_truth_df = spark.createDataFrame(truth, "q_id long, gt_ids array<long>")
    assert judgements.recall_at_k(ranked_df, ground_truth_df).head() == (recall,)
    assert judgements.exact_match(ranked_df, ground_truth_df).head() == (exact,)


def test_sparse_search_is_exact_for_term_in_every_document(session):
    texts = [
        (n, "the " + " ".join(f"w{n}x{i}" for i in range(1 + n % 50)))
        for n in range(1, 120)
    ]
    corpus = fit_corpus(session.createDataFrame(texts, ["id", "text"]), "id", "text")
    queries = session.createDataFrame(
        [(1, "THE"), (2, "w7x0"), (3, "unseen")], ["id", "text"]
    )
    hits = sparse_top_k(tfidf(queries, "id", "text", corpus.vocabulary), corpus.weights)
    actual = sorted(row[:3] for row in hits.collect())
    assert actual == [(1, 1, 50), (1, 2, 100), (1, 3, 1), (2, 1, 7)]


def test_max_features_keeps_terms_with_highest_document_frequency(spark):
    docs = spark.createDataFrame([(1, "zz bb bb"), (2, "zz aa")], ["id", "text"])
    vocabulary = fit_corpus(docs, "id", "text", max_features=2).vocabulary
    assert sorted(row[:2] for row in vocabulary.collect()) == [("aa", 1), ("zz", 2)]
