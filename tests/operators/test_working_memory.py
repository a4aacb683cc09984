"""Test that worker memory and data collected to the driver stay bounded as inputs grow."""

import tracemalloc
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from modelward import workspace
from modelward.functions.matrices import matrix_to_list_column
from modelward.functions.similarity import DotProductFilter
from modelward.operators import cell_index, search, sparse_blocks, svd, tfidf, tiles
from modelward.operators.sparse_blocks import BlockedMatrix
from modelward.plans import retrieval, text
from modelward.streaming.retrieval import stream_corpus_neighbours
from tests.support.compare import assert_same_rows
from tests.support.plans import get_shuffle_row_counts

MB = 1 << 20


def vectors(
    id_col: str, n_rows: int, width: int = 384, **extra_cols: object
) -> pa.RecordBatch:
    matrix = np.random.default_rng(n_rows).standard_normal((n_rows, width), np.float32)
    return pa.record_batch(
        {
            id_col: np.arange(n_rows),
            "embedding": matrix_to_list_column(matrix),
            **extra_cols,
        }
    )


def measure_peak_memory(kernel, probes: pa.RecordBatch, *blocks: pa.RecordBatch) -> int:
    """Return the peak memory in bytes used by a kernel's arrays, excluding its input."""
    tracemalloc.start()
    try:
        assert sum(map(len, kernel(probes, iter(blocks))))
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_search_memory_does_not_grow_with_query_count():
    kernel = partial(search.best_pairs, k=3)
    docs = vectors("doc_id", 20)
    small_peak, large_peak = (
        measure_peak_memory(kernel, vectors("q_id", n), docs) for n in (6000, 24000)
    )
    assert large_peak < 1.25 * small_peak


def test_cosine_search_does_not_convert_all_queries_at_once():
    kernel = partial(search.best_pairs, k=3, cosine=True)
    queries = vectors("q_id", 40000)
    assert measure_peak_memory(kernel, queries, vectors("doc_id", 8)) < queries.nbytes


def test_rank_counts_kernel_processes_pairs_in_chunks():
    pairs = vectors(
        "q_id", 24000, doc_id=np.zeros(24000, int), score=np.full(24000, 9.0)
    )[::-1]
    docs = vectors("doc_id", 20)
    assert (
        measure_peak_memory(search._rank_counts_kernel, pairs, docs)
        < 0.75 * pairs.nbytes
    )
    [counts] = search._rank_counts_kernel(pairs, iter([docs[:7], docs[7:]]))
    query_matrix, doc_matrix = (
        np.float64(batch["embedding"].values).reshape(-1, 384)
        for batch in (pairs, docs)
    )
    np.testing.assert_array_equal(
        counts["above"], (query_matrix @ doc_matrix.T > 9).sum(axis=1)
    )


def test_cluster_sums_are_accumulated_incrementally():
    def kernel(_, blocks):
        return cell_index._partial_cluster_sums(blocks, 32 * MB)

    docs = vectors("doc_id", 20000, cell_id=np.arange(20000) % 5)
    assert measure_peak_memory(kernel, docs, docs) < docs.nbytes / 2
    [sums] = kernel(None, [docs])
    expected = np.float64(docs["embedding"].values).reshape(-1, 5, 384).sum(axis=0)
    actual = np.array([np.frombuffer(row) for row in sums["vector"].to_pylist()])
    np.testing.assert_allclose(actual, np.insert(expected, 0, 4000, axis=1), rtol=1e-12)


def test_candidate_cells_kernel_processes_queries_in_chunks():
    cells = vectors("cell_id", 500, 8, radius=np.ones(500), n_docs=np.full(500, 500))
    cells = cells.rename_columns({"embedding": "centre"})
    kernel = partial(cell_index._candidate_cells_kernel, slack=0.1, k=3)
    assert measure_peak_memory(kernel, cells, vectors("q_id", 9000, 8)) < 48 * MB


@pytest.fixture(scope="module")
def tall_corpus(spark):
    """Return synthetic documents and their fitted corpus: 20 words, 2,000 copies each, one block."""
    docs = spark.range(40000).selectExpr(
        "id AS item_id", "concat('w', id % 20) AS text"
    )
    return docs, tfidf.fit_corpus(docs, "item_id", "text")


@pytest.fixture
def little_memory(monkeypatch):
    """Make sparse block kernels fail if peak memory exceeds 56 MB, including two input batches."""
    original_apply = BlockedMatrix.apply
    max_bytes = 56 * MB

    def apply_with_memory_limit(matrix, kernel, *args, **kwargs):
        def limited_kernel(*kernel_args):
            tracemalloc.start()
            try:
                yield from kernel(*kernel_args)
                if (peak := tracemalloc.get_traced_memory()[1]) > max_bytes:
                    raise MemoryError(f"a block took {peak} bytes")
            finally:
                tracemalloc.stop()

        return original_apply(matrix, limited_kernel, *args, **kwargs)

    monkeypatch.setattr(BlockedMatrix, "apply", apply_with_memory_limit)


def test_svd_streams_documents_within_block(tall_corpus, little_memory):
    matrix = BlockedMatrix.of(tall_corpus[1].weights)
    assert matrix.n_blocks == 1
    np.testing.assert_allclose(
        svd.compute_spectrum(matrix).singular_values, [2000**0.5] * 20, rtol=1e-5
    )


def test_later_blocks_rescore_only_top_k_candidates(monkeypatch):
    def exact_spy(self, rows, columns):
        rescored_counts.append(len(rows))
        return original_exact(self, rows, columns)

    original_exact = DotProductFilter.exact
    rescored_counts = []
    monkeypatch.setattr(DotProductFilter, "exact", exact_spy)
    queries = vectors("q_id", 3000)
    docs = vectors("doc_id", 400)
    blocks = (docs.slice(start, 25) for start in range(0, 400, 25))
    hits = pa.Table.from_batches(search.best_pairs(queries, blocks, 10))
    query_matrix, doc_matrix = (
        np.float64(v["embedding"].values).reshape(-1, 384) for v in (queries, docs)
    )
    np.testing.assert_array_equal(
        hits["doc_id"], np.argsort(-query_matrix @ doc_matrix.T)[:, :10].ravel()
    )
    # Searching the 16 blocks independently would rescore a full top-k list for each one.
    assert sum(rescored_counts) < 16 * len(hits) / 3


def test_svd_embed_processes_documents_in_chunks(tall_corpus, little_memory):
    docs, corpus = tall_corpus
    decomposition = svd.decompose(corpus, n_components=20)
    embedded_df = svd.svd_embed(docs, decomposition.matrix, decomposition.terms)
    groups = embedded_df.groupBy("text", "embedding").count().collect()
    assert [row["count"] for row in groups] == [2000] * 20
    embeddings = np.array([row.embedding for row in groups])
    np.testing.assert_allclose(embeddings @ embeddings.T, np.eye(20), atol=1e-5)


def test_broadcast_corpus_is_searched_in_small_blocks():
    kernel = tiles._swap_kernel_inputs(partial(search.best_pairs, k=3))
    docs = vectors("doc_id", 40000)
    assert measure_peak_memory(kernel, docs, vectors("q_id", 20)) < docs.nbytes / 2


def test_scan_corpus_splits_large_partition_into_small_blocks(spark):
    def measure_blocks(_, blocks):
        return (
            pa.record_batch({"n_bytes": [b.nbytes], "n_rows": [len(b)]}) for b in blocks
        )

    corpus = spark.range(0, 12000, 1, 1).selectExpr(
        "id", "array_repeat(1F, 384) AS embedding"
    )
    sizes = tiles.scan_corpus(
        spark.range(1), corpus, measure_blocks, "n_bytes long, n_rows long"
    ).toPandas()
    assert sizes.n_rows.sum() == 12000 and sizes.n_bytes.max() < 5 * MB


def test_tile_kernel_streams_probes_and_isolates_tiles():
    def kernel(probes, blocks):
        doc_ids = [doc_id for block in blocks for doc_id in block["id"].to_pylist()]
        yield probes.nbytes, len(probes), doc_ids

    # The first tile is complete, the second has no probes and the third has no corpus rows.
    sort_keys = np.repeat([0, 1, 2, 5], [3, 30000, 2, 4])
    batches = pa.table(vectors("id", len(sort_keys), _turn=sort_keys)).to_batches(7000)
    calls = list(
        tiles._run_tile_kernel(iter(batches), kernel, [["id"], ["id", "embedding"]])
    )
    sizes, n_probes, seen_doc_ids = zip(*calls)
    assert (
        max(sizes) < 17 * MB
        and sum(n_probes) == 30000
        and seen_doc_ids == ([0, 1, 2],) * len(calls)
    )


def test_similarity_join_memory_does_not_grow_with_query_count():
    kernel = partial(search._similar_pairs_kernel, min_score=50)
    docs = vectors("doc_id", 20)
    small_peak, large_peak = (
        measure_peak_memory(kernel, vectors("q_id", n), docs) for n in (6000, 24000)
    )
    assert large_peak < 1.25 * small_peak


def test_sparse_search_scores_candidates_in_bounded_chunks():
    def make_sparse_batch(id_col: str, n_rows: int) -> pa.RecordBatch:
        rng = np.random.default_rng(n_rows)
        term_ids = pa.array(
            (rng.integers(100, size=(n_rows, 8)) * 8 + np.arange(8)).ravel()
        )
        terms = pa.ListArray.from_arrays(
            np.arange(n_rows + 1) * 8, term_ids.cast("string")
        )
        weights = matrix_to_list_column(rng.dirichlet(np.ones(8), n_rows) ** 0.5)
        return pa.record_batch(
            {id_col: np.arange(n_rows), "terms": terms, "weights": weights}
        )

    kernel = partial(tfidf._sparse_top_k_kernel, k=3)
    queries = make_sparse_batch("q_id", 20000)
    docs = make_sparse_batch("doc_id", 300)
    assert measure_peak_memory(kernel, queries, docs) < 64 * MB
    single_block_hits, multi_block_hits = (
        pa.Table.from_batches(kernel(queries, iter(blocks)))
        for blocks in ([docs], [docs[200:], docs[:10], docs[10:200]])
    )
    assert single_block_hits == multi_block_hits


@pytest.fixture
def fetched(spark, monkeypatch) -> list[pa.Table]:
    """Record every table collected to the driver with `DataFrame.toArrow`."""
    dataframe_cls, tables = type(spark.range(0)), []
    original_to_arrow = dataframe_cls.toArrow

    def to_arrow_spy(df):
        tables.append(table := original_to_arrow(df))
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", to_arrow_spy)
    return tables


def test_svd_pass_collects_one_aggregate_and_at_most_one_block_of_term_rows(
    spark, fetched
):
    session = spark.newSession()
    session.conf.set(workspace.BLOCK_SETTING, 128 << 10)
    text_expr = "concat('w', id % 149, ' v', id % 151) AS text"
    corpus = tfidf.fit_corpus(
        session.range(900).selectExpr("id", text_expr), "id", "text"
    )
    matrix = BlockedMatrix.of(corpus.weights)
    terms = corpus.vocabulary.selectExpr(
        "term", "array_repeat(0.5F, 120) AS projection"
    )
    component_norms, _ = svd.component_fit(matrix, terms)
    np.testing.assert_allclose(component_norms**2, [450] * 120, rtol=0.001)
    common_terms, aggregate = fetched
    assert (
        matrix.n_blocks > 1
        and 64 << 10 < common_terms.nbytes <= 128 << 10
        and len(aggregate) == 120
    )


def test_static_queries_are_collected_once_across_micro_batches(
    session, odd_dir, fetched
):
    answered_ids = [
        row.q_id for row in stream_corpus_neighbours(session, odd_dir).collect()
    ]
    assert sorted(q_id for table in fetched for q_id in table[0].to_pylist()) == sorted(
        answered_ids
    )


def test_vector_replication_does_not_grow_with_corpus_size(spark, cramped, monkeypatch):
    def run_search(session, n_docs: int):
        docs = vectors(
            "doc_id", n_docs, 64, cell_id=np.arange(n_docs, dtype=np.int32) % 24
        )
        members = session.createDataFrame(pa.table(docs))
        cells = members.where("doc_id < 24").selectExpr(
            "cell_id", "embedding AS centre"
        )
        routes = members.selectExpr(
            "doc_id AS q_id", "embedding", "sequence(0, 23) AS cells"
        )
        return cell_index.search_cells(
            routes, cell_index.CellIndex(cells, members, 0.0), 2
        )

    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    small_shuffle, large_shuffle = (
        sum(get_shuffle_row_counts(run_search(cramped, n_docs)))
        for n_docs in (720, 2880)
    )
    assert large_shuffle <= 4.2 * small_shuffle
    assert_same_rows(run_search(cramped, 720), run_search(spark, 720), tolerance=0)


@pytest.fixture
def small_input(spark, monkeypatch):
    """Make tasks fail on any input batch over 2 MB, and set the default parallelism to 2."""

    def with_size_check(read_batches):
        def check_size(batch):
            if batch.nbytes > 2 * MB:
                raise MemoryError(f"a batch took {batch.nbytes} bytes")
            return batch

        return lambda batches, rule: read_batches(map(check_size, batches), rule)

    for module in (cell_index, sparse_blocks, svd, tiles):
        monkeypatch.setattr(module, "blocks_of", with_size_check(module.blocks_of))
    monkeypatch.setattr(
        sparse_blocks, "sorted_groups", with_size_check(sparse_blocks.sorted_groups)
    )
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)


def test_svd_streams_matrix_entries_within_block(spark, small_input):
    texts = spark.range(-10000, 10000).selectExpr(
        "id AS item_id", "explode(array(0, 1, 2)) AS at"
    )
    weights = texts.selectExpr(
        "*", "concat(at, '/', pmod(item_id, 5)) AS term", "1D AS weight"
    )
    matrix = BlockedMatrix.of(weights)
    max_vector_bytes = matrix.blocks.selectExpr("max(length(vector))").head()[0]
    # No single value passed to a task is larger than the block's ID array.
    assert matrix.n_blocks == 1 and max_vector_bytes == 8 * matrix.n_texts
    values = svd.compute_spectrum(matrix, n_components=50).singular_values
    np.testing.assert_allclose(values, [4000**0.5] * 5, rtol=1e-5)


@pytest.mark.parametrize("chosen", [None, "8m"])
def test_small_batches_restores_session_config(spark, chosen):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if chosen:
        session.conf.set(config_key, chosen)
    with pytest.raises(ArithmeticError), workspace.small_batches(session):
        with workspace.small_batches(session):
            pass
        assert session.conf.get(config_key) == (chosen or str(MB))
        raise ArithmeticError
    assert session.conf.get(config_key, None) == chosen


def test_search_memory_is_bounded_with_near_duplicates():
    rng = np.random.default_rng(0)
    queries = vectors("q_id", 3000, 8)
    near_duplicates = np.float32(rng.normal(size=8) + rng.normal(size=(2000, 8)) * 1e-7)
    docs = pa.record_batch(
        {"doc_id": np.arange(2000), "embedding": matrix_to_list_column(near_duplicates)}
    )
    assert (
        measure_peak_memory(partial(search.best_pairs, k=10), queries, docs) < 64 * MB
    )
    [hits] = search.best_pairs(queries[:200], iter([docs]), 10)
    query_matrix = np.float64(queries["embedding"].values).reshape(-1, 1, 8)[:200]
    ranking = np.argsort(
        -(query_matrix * near_duplicates).cumsum(axis=2)[..., -1], kind="stable"
    )
    np.testing.assert_array_equal(hits["doc_id"], ranking[:, :10].ravel())


@pytest.mark.parametrize("broadcast_bytes", [MB, 0])
def test_recall_curve_reads_corpus_in_small_batches(
    spark, small_input, tmp_path, broadcast_bytes
):
    session = spark.newSession()
    docs = pa.table(vectors("doc_id", 4000))
    session.conf.set(workspace.BROADCAST_SETTING, broadcast_bytes)
    tables = {
        "doc_vectors": docs,
        "query_vectors": docs[:2].rename_columns({"doc_id": "q_id"}),
        "qa_pairs": pa.table({"q_id": [0, 1], "gt_doc_ids": ["0", "1 4000"]}),
    }
    for name, table in tables.items():
        pq.write_table(table, tmp_path / f"{name}.parquet")
    curve = retrieval.recall_curve(session, str(tmp_path)).collect()
    assert sorted((row.k, row.recall) for row in curve) == [
        (k, 0.75) for k in range(1, 11)
    ]


@pytest.fixture
def wordy_guides(spark, tmp_path):
    """Write 200 guides of 30 unique words each; return a no-broadcast session and the data path."""
    session = spark.newSession()
    session.conf.set(workspace.BROADCAST_SETTING, 0)
    contents = [" ".join(f"w{doc}x{word}" for word in range(30)) for doc in range(200)]
    guides = pa.table({"doc_id": range(200), "text": contents})
    pq.write_table(guides, tmp_path / "guide_docs.parquet")
    return session, str(tmp_path)


def test_projection_is_fitted_and_applied_in_small_batches(
    wordy_guides, small_input, tmp_path
):
    pq.write_table(
        pa.table({"q_id": [1], "question": ["w7x3"]}), tmp_path / "qa_pairs.parquet"
    )
    rows = sorted(text.svd_text_embeddings(*wordy_guides).collect())
    embeddings = np.array([row.embedding for row in rows])
    np.testing.assert_allclose(
        embeddings @ embeddings[:200].T, np.eye(200)[[*range(200), 7]], atol=1e-5
    )


def test_delivered_questions_are_answered_in_small_batches(
    wordy_guides, small_input, tmp_path
):
    lines = [
        "q_id,question,answer,gt_doc_ids",
        *(f"{n},w{n}x3 w{n}x4,," for n in range(200)),
    ]
    file_metadata = {
        "file_id": 1,
        "store": "origin",
        "file_path": "delivery_000001/qa.csv",
    }
    files = pa.Table.from_pylist(
        [file_metadata | {"payload": "\n".join(lines).encode()}]
    )
    pq.write_table(files, tmp_path / "dataset_files.parquet")
    answers = text.answer_delivered_questions(*wordy_guides).collect()
    actual = sorted(
        (row.q_id, row.n_known_terms, row.top_doc_ids[0]) for row in answers
    )
    assert actual == [(n, 2, n) for n in range(200)]


def test_index_is_built_calibrated_and_queried_in_small_batches(spark, small_input):
    one_hot_expr = "transform(sequence(0, 383), at -> float(at = id % 9)) AS embedding"
    docs = spark.range(0, 4500, 1, 2).selectExpr("id AS doc_id", one_hot_expr)
    queries = docs.toDF("q_id", "embedding")
    index = cell_index.calibrate_slack(cell_index.build_cell_index(docs), queries, 3)
    assert_same_rows(cell_index.place(docs, index), index.members, tolerance=0)
    assigned_cells = index.members.selectExpr("doc_id AS q_id", "cell_id")
    routes = cell_index.route_queries(queries, index, 3).join(assigned_cells, "q_id")
    assert routes.where("array_contains(cells, cell_id)").count() == 4500
