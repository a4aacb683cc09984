"""Test the distributed SVD against a dense decomposition of the same matrix."""

from collections import Counter
from operator import itemgetter

import numpy as np
import pandas as pd
import pytest

from modelward.operators.sparse_blocks import BlockedMatrix
from modelward.operators.svd import decompose, svd_embed
from modelward.operators.tfidf import fit_corpus, tfidf
from modelward.plans import text
from modelward.plans.deliveries import read_origin_questions
from modelward.plans.inputs_sql import JUDGEMENTS
from modelward.sources.csv_records import filter_valid_records
from modelward.workspace import BLOCK_SETTING, BROADCAST_SETTING
from tests.support import brute_force as plain
from tests.support.compare import collect_rows
from tests.support.datasets import JobContext, generate_edge_case_tables, write_tables
from tests.support.outputs import read_json_records


def texts(case: JobContext) -> tuple[dict, dict]:
    docs = {row["doc_id"]: row["text"] for row in case.rows("guide_docs")}
    questions = {row["q_id"]: row["question"] for row in case.rows("qa_pairs")}
    return dict(sorted(docs.items())), dict(sorted(questions.items()))


@pytest.fixture(scope="module")
def exact(case):
    return plain.compute_exact_embeddings(
        *(list(text_by_id.values()) for text_by_id in texts(case))
    )


def matrix(rows: list[dict]) -> np.ndarray:
    return np.array(
        [row["embedding"] for row in sorted(rows, key=lambda row: row["item_id"])]
    )


def test_spectrum_matches_dense_svd(case, exact):
    exact_values, docs, _ = exact
    components, singular_values, energy_shares = np.array(
        sorted(case.run(text.svd_spectrum).collect())
    ).T
    assert components.tolist() == list(range(1, len(exact_values) + 1))
    np.testing.assert_allclose(singular_values, exact_values, rtol=1e-4)
    np.testing.assert_allclose(
        energy_shares, np.cumsum(exact_values**2) / docs.any(axis=1).sum(), rtol=1e-4
    )


def test_embeddings_match_dense_svd_and_saved_projection(case, exact, tmp_path):
    _, exact_docs, exact_queries = exact
    rows = collect_rows(case.run(text.svd_text_embeddings, tmp_path))
    docs, queries = (
        matrix([row for row in rows if row["kind"] == k]) for k in ("doc", "query")
    )
    assert docs.shape[1] == 384 and not docs[:, 258:].any()
    np.testing.assert_allclose(docs @ docs.T, exact_docs @ exact_docs.T, atol=1e-3)
    np.testing.assert_allclose(
        queries @ docs.T, exact_queries @ exact_docs.T, atol=1e-3
    )

    vector_by_content = {}
    for content, vector in zip(texts(case)[0].values(), docs.tolist()):
        assert vector_by_content.setdefault(content, vector) == vector

    terms = case.spark.read.parquet(f"{tmp_path}/terms")
    questions_df = case.spark.createDataFrame(
        list(texts(case)[1].items()), "item_id long, text string"
    )
    projected_df = svd_embed(
        questions_df,
        BlockedMatrix.of(tfidf(questions_df, "item_id", "text", terms)),
        terms,
    )
    np.testing.assert_array_equal(matrix(collect_rows(projected_df)), queries)


def test_retrieval_from_raw_text(case, exact, tmp_path):
    _, docs, queries = exact
    doc_ids, q_ids = map(list, texts(case))
    ground_truth = {row["q_id"]: set(row["gt_ids"]) for row in case.sql(JUDGEMENTS)}
    report = sorted(case.run(text.text_retrieval_report, tmp_path).collect())
    assert [row.q_id for row in report] == q_ids
    for row, query in zip(report, queries):
        scores, relevant, retrieved = (
            docs @ query,
            ground_truth[row.q_id],
            set(row.top_doc_ids),
        )
        top_scores = np.sort(scores)[:-4:-1] if query.any() else []
        retrieved_scores = [scores[doc_ids.index(doc_id)] for doc_id in row.top_doc_ids]
        np.testing.assert_allclose(retrieved_scores, top_scores, atol=1e-3)
        metrics = (
            (len(retrieved & relevant) / len(relevant), retrieved == relevant)
            if relevant
            else (None, None)
        )
        assert row[2:] == (len(relevant), *metrics)
    recalls = [row.recall for row in report if row.n_true]
    assert read_json_records(tmp_path / "retrieval")[0]["recall_at_3"] == pytest.approx(
        np.mean(recalls)
    )


def test_embeddings_are_accurate_when_corpus_rank_far_exceeds_n_components(
    spark, data_root
):
    case = JobContext(spark, str(data_root / "sf0.1"))
    _, *exact_matrices = plain.compute_exact_embeddings(
        *(list(text_by_id.values()) for text_by_id in texts(case))
    )
    rows = collect_rows(case.run(text.svd_text_embeddings))
    matrices = [
        matrix([row for row in rows if row["kind"] == kind])
        for kind in ("doc", "query")
    ]
    for actual, expected in zip(matrices, exact_matrices):
        errors = actual @ matrices[0].T - expected @ exact_matrices[0].T
        assert np.sqrt(np.mean(errors**2)) < 0.01


def test_truncated_svd_is_accurate_and_independent_of_row_order(spark, data_root):
    contents = list(texts(JobContext(spark, str(data_root / "sf0.01")))[0].values())
    exact_values, exact_docs, _ = plain.compute_exact_embeddings(contents, [], rank=60)
    runs = []
    for rows in (list(enumerate(contents)), list(enumerate(contents))[::-1]):
        docs = spark.createDataFrame(rows, "item_id long, text string")
        corpus = fit_corpus(docs, "item_id", "text")
        svd = decompose(corpus, n_components=60)
        np.testing.assert_allclose(svd.singular_values, exact_values, rtol=0.05)
        runs.append(matrix(collect_rows(svd_embed(docs, svd.matrix, svd.terms))))
    assert (
        np.sqrt(np.mean((runs[0] @ runs[0].T - exact_docs @ exact_docs.T) ** 2)) < 0.025
    )
    np.testing.assert_array_equal(*runs)


@pytest.mark.parametrize("first_id", [0, 2400])
def test_svd_recovers_topic_with_disjoint_vocabulary_across_many_blocks(
    spark, first_id
):
    rng = np.random.default_rng(0)
    contents = [
        " ".join(
            [
                *(f"t{n % 12}w{w}" for w in rng.zipf(2, 5) % 20),
                f"rare{rng.integers(500)}",
            ]
        )
        for n in rng.zipf(1.3, 2400)
    ]
    contents[first_id:first_id] = [f"own{n % 3} topic apart" for n in range(150)]
    session = spark.newSession()
    session.conf.set(BLOCK_SETTING, 256 << 10)
    session.conf.set(BROADCAST_SETTING, 8 << 10)
    docs = session.createDataFrame(
        list(enumerate(contents)), "item_id long, text string"
    )
    svd = decompose(fit_corpus(docs, "item_id", "text"), n_components=8)
    exact_values, _, _ = plain.compute_exact_embeddings(contents, [], rank=8)
    assert svd.matrix.n_blocks > 4
    np.testing.assert_allclose(svd.singular_values, exact_values, rtol=0.005)


def test_guide_orthogonal_to_leading_components_has_zero_embedding(
    spark, data_root, tmp_path
):
    sample = JobContext(spark, str(data_root / "sf0.1"))
    guides = [tuple(row.values()) for row in sample.rows("guide_docs")]
    tables = {
        "guide_docs": [*guides, (-1, None, "qqxa qqxb qqxc")],
        "qa_pairs": [
            (1, "qqxb", None, "1"),
            (2, next(g[2] for g in guides if g[2]), None, "1"),
        ],
    }
    report = text.text_retrieval_report(
        spark, write_tables(tmp_path, tables), str(tmp_path)
    )
    assert {row.q_id: len(row.top_doc_ids) for row in report.collect()} == {1: 0, 2: 3}
    isolated_df = spark.read.parquet(f"{tmp_path}/doc_embeddings").where("doc_id = -1")
    assert not any(isolated_df.first().embedding)


def test_delivered_questions_are_answered_from_saved_embeddings(
    spark, data_root, tmp_path
):
    case = JobContext(spark, str(data_root / "sf0.01"))
    answers = sorted(
        case.run(text.answer_delivered_questions, tmp_path / "first").collect()
    )
    records = filter_valid_records(read_origin_questions(*case)).collect()
    records.sort(key=itemgetter("file_id", "line_no"))
    latest_by_q_id = dict(sorted({row.q_id: row for row in records}.items()))
    assert [row[:2] for row in answers] == [
        (q_id, row.file_id) for q_id, row in latest_by_q_id.items()
    ]

    guides = texts(case)[0]
    questions = [row.question for row in latest_by_q_id.values()]
    _, docs, queries = plain.compute_exact_embeddings(list(guides.values()), questions)
    embeddings = np.array([row.embedding for row in answers])
    np.testing.assert_allclose(
        embeddings @ embeddings.T, queries @ queries.T, atol=1e-3
    )
    for row, query in zip(answers, queries):
        scores = dict(zip(guides, docs @ query))
        top_scores = sorted(scores.values())[:-4:-1] if row.n_known_terms else []
        np.testing.assert_allclose(
            [scores[doc_id] for doc_id in row.top_doc_ids], top_scores, atol=1e-3
        )

    (tmp_path / "dataset_files.parquet").symlink_to(
        f"{case.data_dir}/dataset_files.parquet"
    )
    embeddings_dir = f"{tmp_path}/first"
    standalone_df = text.answer_delivered_questions(
        spark, str(tmp_path), embeddings_dir=embeddings_dir
    )
    assert sorted(standalone_df.collect()) == answers


def test_saved_components_fit_training_corpus_but_not_drifted_corpus(cramped, tmp_path):
    def generate_guides(n_topics: int) -> list[tuple]:
        rng = np.random.default_rng(n_topics)
        word_offsets = n_topics * rng.integers(60 // n_topics, size=(90, 8))
        word_ids = word_offsets + np.arange(90)[:, None] % n_topics
        return [
            (n, None, " ".join(f"w{word}" for word in doc_words))
            for n, doc_words in enumerate(word_ids)
        ]

    def evaluate_fit(rows: list[tuple], **settings: str) -> pd.DataFrame:
        data_dir = write_tables(tmp_path / f"data{len(rows)}", {"guide_docs": rows})
        return text.svd_component_fit(cramped, data_dir, **settings).toPandas()

    baseline_fit = evaluate_fit(generate_guides(4), output_dir=str(tmp_path))
    drifted_guides = [*generate_guides(5), (90, None, "unknown")]
    assert (
        baseline_fit.residual.max() < 0.01
        and baseline_fit.energy_share.max() == pytest.approx(1)
    )
    drifted_fit = evaluate_fit(drifted_guides, embeddings_dir=str(tmp_path))
    terms = pd.read_parquet(tmp_path / "terms")
    counts = pd.DataFrame(
        [Counter(row[2].split()) for row in drifted_guides], columns=terms.term
    ).fillna(0)
    weights = plain.unit(counts.to_numpy() * terms.idf.to_numpy())
    components = np.stack(terms.projection)
    energies = np.linalg.norm(weights @ components, axis=0) ** 2
    residuals = (
        np.linalg.norm(weights.T @ weights @ components - energies * components, axis=0)
        / energies
    )
    np.testing.assert_allclose(drifted_fit.singular_value**2, energies, rtol=1e-5)
    np.testing.assert_allclose(drifted_fit.residual, residuals, rtol=1e-4)
    assert baseline_fit.still_fits.all() and not drifted_fit.still_fits.any()
    assert evaluate_fit([], embeddings_dir=str(tmp_path)).residual.isna().tolist() == [
        True
    ] * len(baseline_fit)


def test_duplicate_documents_dominate_spectrum_of_unrelated_documents(spark):
    docs = spark.range(6000).selectExpr(
        "id", "concat('w', if(id < 8, id div 2, id)) AS text"
    )
    svd = decompose(fit_corpus(docs, "id", "text"), n_components=8)
    np.testing.assert_allclose(svd.singular_values, [2**0.5] * 4 + [1] * 4, rtol=0.05)


def test_empty_vocabulary_produces_zero_vectors(spark, tmp_path):
    guides = [(1, None, None), (2, None, "a ?")]
    data_dir = write_tables(
        tmp_path, generate_edge_case_tables() | {"guide_docs": guides}
    )
    assert text.svd_spectrum(spark, data_dir).collect() == []
    assert text.svd_component_fit(spark, data_dir).collect() == []
    vectors = matrix(collect_rows(text.svd_text_embeddings(spark, data_dir)))
    assert (
        vectors.shape
        == (len(guides) + len(generate_edge_case_tables()["qa_pairs"]), 384)
        and not vectors.any()
    )
