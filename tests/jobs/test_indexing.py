"""Test the approximate nearest neighbour indexes against exact brute-force search."""

import math
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from modelward.functions.matrices import matrix_to_list_column
from modelward.operators.cell_index import (
    build_cell_index,
    probe,
    route_queries,
    search_cells,
)
from modelward.operators.graph_index import build_knn_graph
from modelward.plans import indexing
from modelward.plans.deliveries import read_origin_shards
from modelward.plans.inputs import read_document_vectors, read_query_vectors
from modelward.plans.retrieval_sql import RETRIEVAL_REPORT
from modelward.sources.indexes import load_index
from modelward.sources.tables import InputError
from tests.support import brute_force as plain
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.datasets import JobContext, write_tables
from tests.support.outputs import read_json_records, list_part_files
from tests.support.plans import count_files_read


def assert_valid_hits(result, query_ids, doc_ids, scores: np.ndarray, k: int) -> None:
    """Assert k distinct, correctly scored and ranked hits per query, with overall recall@k >= 0.9."""
    hits = pd.DataFrame(collect_rows(result)).set_axis(
        ["probe", "rank", "doc", "score"], axis=1
    )
    hits = hits.sort_values(["probe", "score", "doc"], ascending=[True, False, True])
    assert hits.probe.tolist() == np.repeat(query_ids, k).tolist()
    assert hits["rank"].tolist() == list(range(1, k + 1)) * len(query_ids)
    assert not hits.duplicated(["probe", "doc"]).any()
    rows = np.searchsorted(query_ids, hits.probe)
    columns = np.searchsorted(doc_ids, hits.doc)
    np.testing.assert_allclose(hits.score, scores[rows, columns], atol=1e-12)
    assert (hits.score >= np.sort(scores)[rows, -k] - 1e-6).mean() >= 0.9


def test_cells_are_converged_clusters(case, tmp_path):
    ids, vectors = plain.extract_valid_vectors(case.rows("doc_vectors"))
    cells = pd.DataFrame(
        collect_rows(case.run(indexing.index_cells, tmp_path))
    ).sort_values("doc_id")
    assert cells.doc_id.tolist() == ids.tolist()

    _, duplicate_groups = np.unique(vectors, axis=0, return_inverse=True)
    k = math.ceil(math.sqrt(duplicate_groups.max() + 1))
    cell_ids, assignments = np.unique(cells.cell_id, return_inverse=True)
    assert 0 <= cell_ids[0] and cell_ids[-1] < k <= 2 * len(cell_ids)
    assert (cells.groupby(duplicate_groups).cell_id.nunique() == 1).all()

    centroids = np.array(
        [vectors[assignments == cell].mean(axis=0) for cell in range(len(cell_ids))]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        cells.distance, distances[np.arange(len(ids)), assignments], atol=1e-9
    )
    assert (cells.distance <= distances.min(axis=1) + 1e-5).mean() >= 0.95
    assert len(list((tmp_path / "members").glob("cell_id=*"))) == len(cell_ids)


def test_cells_do_not_depend_on_the_physical_plan(spark, cramped, odd_dir):
    assert_same_rows(
        indexing.index_cells(spark, odd_dir), indexing.index_cells(cramped, odd_dir)
    )


def test_saved_index_reproduces_search_results(case, tmp_path):
    q_ids, queries = plain.extract_valid_vectors(case.rows("query_vectors"))
    doc_ids, docs = plain.extract_valid_vectors(case.rows("doc_vectors"))
    hits = collect_rows(case.run(indexing.approx_top_documents, tmp_path))
    assert_valid_hits(hits, q_ids, doc_ids, queries @ docs.T, 3)
    assert 0 < read_json_records(tmp_path / "search_cost")[0]["scored_share"] < 1

    index = load_index(case.spark, str(tmp_path))
    assert_same_rows(
        search_cells(route_queries(read_query_vectors(*case), index, 3), index, 3), hits
    )


def test_each_query_returns_top_documents_from_probed_cells(case):
    q_ids, queries = plain.extract_valid_vectors(case.rows("query_vectors"))
    doc_ids, docs = plain.extract_valid_vectors(case.rows("doc_vectors"))
    rows = sorted(case.run(indexing.search_probed_cells).collect())
    doc_rows = rows[: len(docs)]
    query_rows = rows[len(docs) :]
    assert [(*row[:2], *row[3:]) for row in doc_rows] == [
        ("doc", n, None, None) for n in doc_ids
    ]
    assert [row[:2] for row in query_rows] == [("query", q_id) for q_id in q_ids]
    cells = np.array([row.cell_ids for row in doc_rows]).ravel()
    n_true_hits = 0
    for row, scores in zip(query_rows, (queries[:, None] * docs).sum(axis=2)):
        candidates = np.flatnonzero(np.isin(cells, row.cell_ids))
        top_indices = candidates[np.argsort(-scores[candidates], kind="stable")[:3]]
        assert row[2:] == (
            sorted(set(cells[candidates])),
            len(candidates),
            doc_ids[top_indices].tolist(),
        )
        n_true_hits += (scores[top_indices] >= np.sort(scores)[-3] - 1e-6).sum()
    assert n_true_hits >= 0.9 * 3 * len(query_rows)


def test_single_query_prunes_partitions_of_unprobed_cells(
    spark, data_root, tmp_path, capsys
):
    case = JobContext(spark, str(data_root / "sf0.01"))
    index_dir = str(tmp_path)
    indexing.extend_saved_index(*case, index_dir)
    queries = read_query_vectors(*case)
    batch_result = (
        probe(queries, load_index(spark, index_dir), 3).orderBy("n_read", "q_id").head()
    )
    cell_dirs = {
        cell: int(cell.name.split("=")[1]) for cell in tmp_path.rglob("cell_id=*")
    }
    probed_dirs = [
        cell for cell, cell_id in cell_dirs.items() if cell_id in batch_result.cell_ids
    ]
    assert len(probed_dirs) < len(cell_dirs) / 2 and any(
        "additions" in cell.parts for cell in cell_dirs
    )
    for part in (
        part
        for cell in cell_dirs
        if cell not in probed_dirs
        for part in list_part_files(cell)
    ):
        part.write_text("damaged for this test")

    index = load_index(spark, index_dir)
    hits = search_cells(
        route_queries(queries.where(f"q_id = {batch_result.q_id}"), index, 3), index, 3
    )
    hits.explain("formatted")
    assert re.search(r"PartitionFilters: \[.*cell_id", capsys.readouterr().out)
    assert count_files_read(hits) == sum(
        len(list_part_files(cell)) for cell in probed_dirs
    )
    single_query_df = indexing.search_probed_cells(
        *case, index_dir=index_dir, q_ids=[batch_result.q_id]
    )
    assert single_query_df.where("kind = 'query'").collect() == [
        ("query", *batch_result)
    ]


def test_calibration_on_real_queries_is_persisted_for_later_searches(
    spark, data_root, tmp_path
):
    case = JobContext(spark, str(data_root / "sf0.01"))
    before, after = case.run(indexing.calibrate_saved_index, tmp_path).collect()
    assert before.slack != after.slack == load_index(spark, str(tmp_path)).slack
    hits = case.run(indexing.approx_top_documents, tmp_path, tmp_path)
    assert read_json_records(tmp_path / "search_cost")[0]["n_scored"] == after.n_scored
    q_ids, queries = plain.extract_valid_vectors(case.rows("query_vectors"))
    doc_ids, docs = plain.extract_valid_vectors(case.rows("doc_vectors"))
    assert_valid_hits(hits, q_ids, doc_ids, queries @ docs.T, 3)


def test_query_on_empty_index_probes_no_cells(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"doc_vectors": [], "query_vectors": [(1, [0.5] * 384)]}
    )
    assert indexing.search_probed_cells(spark, data_dir).collect() == [
        ("query", 1, [], 0, [])
    ]


def test_neighbour_graph(case):
    ids, docs = plain.extract_valid_vectors(case.rows("doc_vectors"))
    scores = docs @ docs.T - np.diag(np.full(len(ids), np.inf))
    assert_valid_hits(case.run(indexing.approx_neighbour_graph), ids, ids, scores, 5)


@pytest.mark.parametrize("dimensions", [16, 384])
def test_recall_holds_for_unclustered_vectors(spark, tmp_path, dimensions):
    vectors = (
        np.random.default_rng(3)
        .normal(size=(540, 384))
        .astype(np.float32)
        .astype(float)
    )
    vectors[:, dimensions:] = 0
    queries, docs = vectors[:40], vectors[40:]
    tables = {
        "query_vectors": list(enumerate(queries)),
        "doc_vectors": list(enumerate(docs)),
    }
    hits = indexing.approx_top_documents(spark, write_tables(tmp_path, tables))
    assert_valid_hits(hits, np.arange(40), np.arange(500), queries @ docs.T, 3)


def test_hits_and_cost_do_not_depend_on_the_physical_plan(
    spark, cramped, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.01")
    index_dir = f"{tmp_path}/default"
    hits = collect_rows(indexing.approx_top_documents(spark, data_dir, index_dir))
    rerun_hits = indexing.approx_top_documents(
        cramped, data_dir, f"{tmp_path}/cramped", index_dir
    )
    assert_same_rows(rerun_hits, hits)
    costs = [
        read_json_records(tmp_path / plan / "search_cost")
        for plan in ("default", "cramped")
    ]
    assert costs[0] == costs[1]


def test_scored_share_decreases_as_clustered_corpus_grows(spark):
    shares = []
    for n_docs in (600, 6000):
        rng, ids = np.random.default_rng(0), np.arange(n_docs)
        topics = rng.normal(size=(n_docs // 20, 48))
        vectors = topics[rng.integers(len(topics), size=n_docs + 200)]
        vectors = np.float32(vectors + 0.5 * rng.normal(size=vectors.shape))
        docs, queries = (
            spark.createDataFrame(
                pa.table(
                    {
                        id_col: ids[: len(matrix)],
                        "embedding": matrix_to_list_column(matrix),
                    }
                )
            )
            for id_col, matrix in (
                ("doc_id", vectors[:n_docs]),
                ("q_id", vectors[n_docs:]),
            )
        )
        index = build_cell_index(docs)
        scores = np.float64(vectors) @ vectors[:n_docs].T
        routes = route_queries(queries, index, 3)
        assert_valid_hits(
            search_cells(routes, index, 3), ids[:200], ids, scores[n_docs:], 3
        )
        np.fill_diagonal(scores, -np.inf)
        assert_valid_hits(build_knn_graph(index), ids, ids, scores[:n_docs], 5)
        graph_routes = route_queries(docs.toDF("q_id", "embedding"), index, 6)
        shares.append(
            [r.toPandas().n_candidates.mean() / n_docs for r in (routes, graph_routes)]
        )
    assert all(large < 0.6 * small for small, large in zip(*shares))


def test_raises_when_clustering_does_not_converge(spark, data_root):
    with pytest.raises(ArithmeticError, match="did not settle"):
        build_cell_index(
            read_document_vectors(spark, str(data_root / "sf0.01")), 0, max_iter=1
        )


def test_delivered_vectors_are_added_to_nearest_cells_idempotently(
    spark, odd_dir, tmp_path
):
    case = JobContext(spark, odd_dir)
    index_dir = str(tmp_path)
    rows = collect_rows(indexing.extend_saved_index(spark, odd_dir, index_dir))
    doc_ids, docs = plain.extract_valid_vectors(case.rows("doc_vectors"))
    cell_by_doc_id = {
        row["item_id"]: row["cell_id"] for row in rows if row["kind"] == "doc"
    }
    cells = np.array([cell_by_doc_id[doc_id] for doc_id in doc_ids])
    centroids = {cell: docs[cells == cell].mean(axis=0) for cell in set(cells)}
    shard_rows = read_origin_shards(*case).vectors.collect()
    delivered = {
        (row.file_id, row.row_no): np.array(row.embedding) for row in shard_rows
    }
    added = {
        (row["item_id"], row["row_no"]): row
        for row in rows
        if row["kind"] == "delivered"
    }
    assert added and added.keys() == {
        key for key, v in delivered.items() if np.isfinite(v).all()
    }
    for key, row in added.items():
        distances = {
            cell: np.linalg.norm(delivered[key] - c) for cell, c in centroids.items()
        }
        min_distance = pytest.approx(min(distances.values()))
        assert row["distance"] == min_distance == distances[row["cell_id"]]

    assert_same_rows(
        indexing.extend_saved_index(spark, odd_dir, index_dir, index_dir=index_dir),
        rows,
    )
    index = load_index(spark, index_dir)
    assert index.members.select("doc_id").distinct().count() == len(rows)
    assert sum(cell.n_docs for cell in index.cells.collect()) == len(rows)
    assert indexing.index_cells(spark, odd_dir, index_dir).count() == len(doc_ids)


def test_saved_index_is_evaluated_against_computed_or_supplied_ground_truth(
    spark, data_root, tmp_path
):
    case = JobContext(spark, str(data_root / "sf0.01"))
    index_dir = f"{tmp_path}/index"
    with pytest.raises(InputError, match="no completely saved index"):
        indexing.grade_saved_index(*case, index_dir=index_dir)
    rows = sorted(indexing.grade_saved_index(*case, index_dir).collect())
    q_ids, queries = plain.extract_valid_vectors(case.rows("query_vectors"))
    doc_ids, docs = plain.extract_valid_vectors(case.rows("doc_vectors"))
    exact_top5 = doc_ids[
        np.argsort(-(queries @ docs.T).round(12), kind="stable")[:, :5]
    ]
    assert [row[:2] for row in rows] == list(zip(q_ids, exact_top5.tolist()))
    assert (
        rows[0].top5_share
        == sum(row.n_in_top5 for row in rows) / (3 * len(rows))
        >= 0.9
    )

    q_id, (first, second, third) = rows[0].q_id, rows[0].top_doc_ids
    ground_truth_path = tmp_path / "truth.csv"
    ground_truth_path.write_text(
        f"q_id,top5_doc_ids\n-7,1 2\n{q_id},{third} {second} {first} 0\n"
    )
    evaluation_df = indexing.grade_saved_index(
        *case, index_dir=index_dir, ground_truth=str(ground_truth_path)
    )
    assert sorted(evaluation_df.collect()) == [
        (-7, [1, 2], [], 0, False, 1.0, 0.5),
        (q_id, [third, second, first, 0], [first, second, third], 3, True, 1.0, 0.5),
    ]


def test_neighbour_graph_links_duplicate_vectors_without_self_loops(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"doc_vectors": [(n, [0.5] * 384) for n in (1, 2, 3)]}
    )
    edges = sorted(
        row[:3] for row in indexing.approx_neighbour_graph(spark, data_dir).collect()
    )
    assert edges == [(1, 1, 2), (1, 2, 3), (2, 1, 1), (2, 2, 3), (3, 1, 1), (3, 2, 2)]


def test_wider_search_increases_scored_share_and_exact_agreement(spark, data_root):
    case = JobContext(spark, str(data_root / "sf0.01"))
    trials = pd.DataFrame(
        collect_rows(case.run(indexing.index_recall_tradeoff))
    ).sort_values("setting")
    exact = trials[trials.method == "exact"].iloc[0]
    assert (exact.exact_agreement, exact.recall_lost, exact.scored_share) == (1, 0, 1)
    assert exact.judged_recall == pytest.approx(
        case.sql(RETRIEVAL_REPORT)[0]["recall_at_3"]
    )
    for method in ("cells", "default cells", "graph"):
        method_trials = trials[trials.method == method]
        assert (
            method_trials.scored_share.is_monotonic_increasing
            and method_trials.scored_share.max() < 0.7
        )
        assert method_trials.exact_agreement.is_monotonic_increasing
        assert method_trials.exact_agreement.max() >= 0.9


@pytest.mark.parametrize(
    "job",
    [
        indexing.index_cells,
        indexing.extend_saved_index,
        indexing.approx_top_documents,
        indexing.search_probed_cells,
        indexing.grade_saved_index,
        indexing.approx_neighbour_graph,
    ],
)
def test_empty_corpus_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
