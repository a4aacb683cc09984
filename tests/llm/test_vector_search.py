"""Test MaxScore search and hard-negative mining against brute force. All vectors are synthetic."""

import math
import random

import duckdb
import numpy as np
import pytest

from modelward.llm import jobs, jobs_sql
from modelward.llm.hard_negatives import mine_hard_negatives
from modelward.llm.integer_vectors import MAX_SCORE
from modelward.llm.max_score import reaching, top_inner_products
from tests.llm.support import to_multiset, table, with_conflicting_columns

ROWS = "vec_id bigint, vector array<bigint>, label string"
CONFLICTING_COLUMNS = "id", "probe", "score", "rank", "slot", "hit_id", "uppers"


def rank_by_similarity(vector: list, rows: list[tuple]) -> list[tuple]:
    """Return ``(id, score)`` for each row, ordered by descending score and then by id."""
    products = ((row[0], sum(a * b for a, b in zip(vector, row[1]))) for row in rows)
    scores = (
        (vec_id, max(-MAX_SCORE, min(score, MAX_SCORE))) for vec_id, score in products
    )
    return sorted(scores, key=lambda hit: (-hit[1], hit[0]))


def drop_null_rows(rows: list[tuple]) -> list[tuple]:
    return [row for row in rows if None not in row and None not in row[1]]


def reference_search(queries, corpus, k: int = 5) -> list[tuple]:
    queries, corpus = (
        drop_null_rows([row[:2] for row in rows]) for rows in (queries, corpus)
    )
    return [
        (query_id, rank, *hit)
        for query_id, vector in queries
        for rank, hit in enumerate(
            rank_by_similarity(vector, [r for r in corpus if r[0] != query_id])[:k], 1
        )
    ]


def reference_negatives(anchors, corpus) -> list[tuple]:
    triplets, corpus = [], drop_null_rows(corpus)
    for anchor_id, vector, label in drop_null_rows(anchors):
        positives = rank_by_similarity(
            vector, [row for row in corpus if row[2] == label and row[0] != anchor_id]
        )
        negatives = rank_by_similarity(
            vector, [row for row in corpus if row[2] != label]
        )
        for positive_id, score in positives[:5]:
            candidates = [
                hit for hit in negatives if 50 * score <= 100 * hit[1] <= 95 * score
            ]
            ranked = enumerate(candidates[:3], 1)
            triplets += [
                (anchor_id, positive_id, rank, hit[0], score, hit[1])
                for rank, hit in ranked
            ]
    return triplets


def make_edge_case_vectors(scale: int) -> list[tuple]:
    """Build rows with many ties, NULLs, duplicate rows and ids, and mismatched vector lengths.

    About a third of the rows share the same vector.
    """
    rng = random.Random(scale)

    def random_vector() -> list[int]:
        return [scale * rng.randint(-4, 4) + rng.randint(0, 1) for _ in range(6)]

    shared_vector = random_vector()
    ids = rng.sample(range(-450, 450), 900)
    rows = [
        (n, shared_vector if n % 3 == 0 else random_vector(), rng.choice("aaabc"))
        for n in ids
    ]
    edge_cases = [[0] * 6, [], [3], [-1] * 2000, None, [1, None], [0, None]]
    rows += [(1000 + n, vector, "a") for n, vector in enumerate(edge_cases)]
    rows += [
        (None, shared_vector, "a"),
        (2000, shared_vector, None),
        (2**63 - 1, shared_vector, "b"),
        (-(2**63), shared_vector, "c"),
    ]
    rows += [
        (2001, [1, 1], "apart"),
        (2002, [-9, -9], "apart"),
        (2003, shared_vector, "alone"),
    ]
    return [*rows, rows[0], rows[0], (rows[1][0], random_vector(), "b")]


@pytest.mark.parametrize(
    "plan, scale",
    [
        ("spark", 1),
        ("cramped", 1),
        ("spark", 10**5),
        ("spark", 10**8),
        ("spark", 10**9),
    ],
)
def test_edge_cases_match_brute_force(request, plan, scale):
    session = request.getfixturevalue(plan)
    corpus = make_edge_case_vectors(scale)
    queries = corpus[:40] + corpus[900:]
    input_dfs = [
        with_conflicting_columns(table(session, r, ROWS), *CONFLICTING_COLUMNS)
        for r in (queries, corpus)
    ]
    assert to_multiset(top_inner_products(*input_dfs)) == to_multiset(
        reference_search(queries, corpus)
    )
    assert to_multiset(mine_hard_negatives(*input_dfs)) == to_multiset(
        reference_negatives(queries, corpus)
    )


def test_handles_empty_inputs_and_fewer_than_k_rows(spark):
    empty_df = table(spark, [], ROWS)
    two_row_df = table(spark, [(1, [2], "a"), (2, [-3], "a")], ROWS)
    for input_dfs in ((empty_df, two_row_df), (two_row_df, empty_df)):
        assert (
            top_inner_products(*input_dfs).collect()
            == mine_hard_negatives(*input_dfs).collect()
            == []
        )
    with_self_match_df = top_inner_products(
        two_row_df.filter("vec_id = 1"), two_row_df, skip_own_id=False
    )
    assert sorted(with_self_match_df.collect()) == [(1, 1, 1, 4), (1, 2, 2, -6)]


def test_postings_of_non_essential_terms_are_probed_only_for_competitive_documents():
    class ReadTrackingArray(np.ndarray):
        def __getitem__(self, key):
            values = np.asarray(self)[key]
            read_sizes.append(values.size)
            return values

    rng, read_sizes = np.random.default_rng(0), []
    postings = np.float32(rng.integers(-20, 21, (64, 4000)))
    weights = np.float32([[200, -200, 200, 200, *[1, -1] * 30]])
    scores = (weights @ postings)[0]
    thresholds = np.sort(scores)[-5:-4]
    _, doc_ids, actual_scores = reaching(
        weights, 20 * np.abs(weights), postings.view(ReadTrackingArray), thresholds
    )
    assert doc_ids.tolist() == np.flatnonzero(scores >= thresholds).tolist()
    assert actual_scores.tolist() == scores[doc_ids].tolist()
    assert read_sizes[0] == 4 * 4000 and 0 < sum(read_sizes[1:]) < 0.01 * postings.size


def test_jobs_quantise_and_skip_invalid_vectors(spark, tmp_path):
    rng = random.Random(0)
    edge_cases = [None, [0.5, None], [math.nan, 1.0], [math.inf, 1.0], [-0.0, -1e-30]]
    vectors = edge_cases + [
        [rng.randint(-512, 512) / 1024 for _ in range(3)] for _ in range(120)
    ]
    rows = [
        (25 * (n - 9), vector, rng.choice([None, 0, 1, 9]))
        for n, vector in enumerate(vectors)
    ]
    embeddings_df = table(
        spark, rows, "vec_id bigint, embedding array<float>, label int"
    )
    with_conflicting_columns(embeddings_df, "vector").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    corpus = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    queries = [row for row in corpus if row[0] % 50 == 0]
    assert to_multiset(jobs.top_matches(spark, str(tmp_path))) == to_multiset(
        reference_search(queries, corpus)
    )
    assert to_multiset(jobs.hard_negatives(spark, str(tmp_path))) == to_multiset(
        reference_negatives(queries, corpus)
    )


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.top_matches, jobs_sql.TOP_MATCHES),
        (jobs.hard_negatives, jobs_sql.HARD_NEGATIVES),
    ],
    ids=["top matches", "hard negatives"],
)
def test_jobs_match_reference_sql(spark, sample_dir, job, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(sql)
        expected_columns = expected.columns
        expected_rows = expected.fetchall()
    actual_df = job(spark, sample_dir)
    assert expected_rows and to_multiset(actual_df) == to_multiset(expected_rows)
    assert actual_df.dtypes == [
        (name, "int" if name == "rank" else "bigint") for name in expected_columns
    ]
