"""Jobs that compute TF-IDF weights, embeddings and retrieval results from guide and question text.

All models are fitted on the guides only, so questions never affect a document's result.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from modelward.functions.vectors import all_zero
from modelward.operators.joins import union_by_name
from modelward.operators.judgements import retrieval_report
from modelward.operators.ordering import latest_per_group
from modelward.operators.search import ranked_lists, search_top_k
from modelward.operators.sparse_blocks import BlockedMatrix
from modelward.operators.svd import (
    N_COMPONENTS,
    TOLERANCE,
    component_fit,
    decompose,
    compute_spectrum,
    svd_embed,
)
from modelward.operators.tfidf import TfidfCorpus, fit_corpus, sparse_top_k, tfidf
from modelward.plans.deliveries import read_origin_questions
from modelward.plans.inputs import read_judgements
from modelward.plans.retrieval import TOP_K, write_retrieval_metrics
from modelward.sources.csv_records import (
    filter_quarantined_records,
    filter_valid_records,
)
from modelward.sources.sinks import load_table, write_report, write_table
from modelward.sources.tables import read_table
from modelward.workspace import (
    checkpoint,
    run_concurrently,
    resolve_output_folder,
    scratch_scope,
    small_batches,
)

__all__ = [
    "tfidf_weights",
    "tfidf_retrieval",
    "svd_spectrum",
    "svd_text_embeddings",
    "svd_component_fit",
    "text_retrieval_report",
    "answer_delivered_questions",
]


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF term weights for every document and question."""
    corpus = _fit_guide_corpus(_read_guides(spark, data_dir))
    query_weights = tfidf(
        _read_questions(spark, data_dir), "q_id", "question", corpus.vocabulary
    )
    return _union_with_kind(corpus.weights, query_weights)


def tfidf_retrieval(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Retrieve the top ``k`` documents per question by TF-IDF, as a baseline for the embeddings."""
    corpus = _fit_guide_corpus(_read_guides(spark, data_dir))
    query_weights = tfidf(
        _read_questions(spark, data_dir), "q_id", "question", corpus.vocabulary
    )
    return sparse_top_k(query_weights, corpus.weights, k)


def svd_spectrum(
    spark: SparkSession,
    data_dir: str,
    n_components: int = N_COMPONENTS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute the corpus's leading singular values, to choose how many components to keep."""
    matrix = BlockedMatrix.of(_fit_guide_corpus(_read_guides(spark, data_dir)).weights)
    singular_values = compute_spectrum(matrix, n_components, tolerance).singular_values
    return spark.createDataFrame(
        pa.table(_summarize_components(singular_values, matrix))
    )


def svd_text_embeddings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Embed documents and questions as unit vectors by projecting their TF-IDF weights.

    Writes the ``doc_embeddings`` and ``query_embeddings`` tables. Also writes the vocabulary, with
    its frequencies and projection, to ``terms`` so that new text can be embedded later.
    """
    docs, queries = _write_text_embeddings(
        spark, data_dir, resolve_output_folder(spark, output_dir, "svd_text_embeddings")
    )
    return _union_with_kind(
        docs.toDF("item_id", "embedding"), queries.toDF("item_id", "embedding")
    )


def svd_component_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    embeddings_dir: str | None = None,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Measure how well saved SVD components fit the current guides, to decide when to refit.

    ``embeddings_dir`` is the output of ``svd_text_embeddings``. If omitted, the components are
    fitted and saved first. Writes the ``component_fit`` report with each component's current
    ``singular_value``, cumulative ``energy_share`` and ``residual``. ``still_fits`` is true when
    the residual is within the convergence tolerance.
    """
    folder = resolve_output_folder(spark, output_dir, "svd_component_fit")
    guides = _read_guides(spark, data_dir)
    if embeddings_dir is None:
        write_table(decompose(_fit_guide_corpus(guides)).terms, f"{folder}/terms")
    terms = load_table(spark, f"{embeddings_dir or folder}/terms")
    matrix = BlockedMatrix.of(tfidf(guides, "doc_id", "text", terms))
    singular_values, residuals = component_fit(matrix, terms)
    fit_metrics = {
        "residual": pa.array(residuals, from_pandas=True),
        "still_fits": residuals <= tolerance,
    }
    report = spark.createDataFrame(
        pa.table(_summarize_components(singular_values, matrix) | fit_metrics)
    )
    return write_report(report.coalesce(1), f"{folder}/component_fit")


def text_retrieval_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit embeddings on the raw text, then retrieve and evaluate the top 3 documents per question.

    Writes the same outputs as ``svd_text_embeddings`` and ``retrieval_report``.
    """
    folder = resolve_output_folder(spark, output_dir, "text_retrieval_report")
    docs, queries = _write_text_embeddings(spark, data_dir, folder)
    queries = queries.where(~all_zero("embedding"))
    query_metrics = retrieval_report(
        queries, docs, read_judgements(spark, data_dir), TOP_K
    )
    return write_retrieval_metrics(query_metrics, folder)[0]


def answer_delivered_questions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    embeddings_dir: str | None = None,
    k: int = TOP_K,
) -> DataFrame:
    """Embed newly delivered questions using the saved terms and retrieve ``k`` guides for each.

    ``embeddings_dir`` is the output of ``svd_text_embeddings``. If omitted, the guide embeddings
    are fitted and saved first. Questions are deduplicated by id, keeping the latest delivery.
    Writes results to ``answers`` and malformed records to ``quarantine``.
    """
    folder = resolve_output_folder(spark, output_dir, "answer_delivered_questions")
    if embeddings_dir is None:
        guides, embeddings_dir = _read_guides(spark, data_dir), folder
        decomposition = decompose(_fit_guide_corpus(guides))
        terms = write_table(decomposition.terms, f"{folder}/terms")
        with scratch_scope(), small_batches(spark):
            docs = _compute_embeddings(guides, "doc_id", decomposition.matrix, terms)
            write_table(docs, f"{folder}/doc_embeddings")
    terms, docs = (
        load_table(spark, f"{embeddings_dir}/{name}")
        for name in ("terms", "doc_embeddings")
    )

    records = checkpoint(read_origin_questions(spark, data_dir))
    write_table(filter_quarantined_records(records), f"{folder}/quarantine")
    questions = checkpoint(
        latest_per_group(
            filter_valid_records(records), ["q_id"], ["file_id", "line_no"]
        )
    )
    weights = checkpoint(tfidf(questions, "q_id", "question", terms))
    with scratch_scope() as keep, small_batches(spark):
        vectors = keep(
            checkpoint(
                _compute_embeddings(questions, "q_id", BlockedMatrix.of(weights), terms)
            )
        )
        hits = search_top_k(vectors.where(~all_zero("embedding")), docs, k)
        rankings = keep(checkpoint(ranked_lists(hits, vectors)))
    known_term_counts = weights.groupBy("item_id").count().toDF("q_id", "n_known")
    answers = (
        questions.join(vectors, "q_id")
        .join(rankings, "q_id")
        .join(known_term_counts, "q_id", "left")
    )
    columns = (
        "int(coalesce(n_known, 0)) AS n_known_terms",
        "embedding",
        "doc_ids AS top_doc_ids",
    )
    return write_table(
        answers.selectExpr("q_id", "file_id", *columns), f"{folder}/answers"
    )


def _summarize_components(
    singular_values: np.ndarray, matrix: BlockedMatrix
) -> dict[str, np.ndarray]:
    return {
        "component": np.arange(1, len(singular_values) + 1, dtype=np.int32),
        "singular_value": singular_values,
        # Each document with at least one term is a unit-norm row, so total energy is their count.
        "energy_share": np.cumsum(singular_values**2) / max(matrix.n_texts, 1),
    }


def _compute_embeddings(
    texts: DataFrame, id_col: str, matrix: BlockedMatrix, terms: DataFrame
) -> DataFrame:
    vectors = svd_embed(texts.selectExpr(f"{id_col} AS item_id"), matrix, terms)
    return vectors.toDF(id_col, "embedding")


def _write_text_embeddings(
    spark: SparkSession, data_dir: str, folder: str
) -> list[DataFrame]:
    guides = _read_guides(spark, data_dir)
    questions = _read_questions(spark, data_dir)
    corpus = _fit_guide_corpus(guides)

    def build_query_matrix() -> BlockedMatrix:
        return BlockedMatrix.of(tfidf(questions, "q_id", "question", corpus.vocabulary))

    def write_vectors(
        texts: DataFrame, id_col: str, matrix: BlockedMatrix, table_name: str
    ) -> DataFrame:
        return write_table(
            _compute_embeddings(texts, id_col, matrix, terms), f"{folder}/{table_name}"
        )

    decomposition, query_matrix = run_concurrently(
        spark, partial(decompose, corpus), build_query_matrix
    )
    terms = write_table(decomposition.terms, f"{folder}/terms")
    with scratch_scope(), small_batches(spark):
        return run_concurrently(
            spark,
            partial(
                write_vectors, guides, "doc_id", decomposition.matrix, "doc_embeddings"
            ),
            partial(write_vectors, questions, "q_id", query_matrix, "query_embeddings"),
        )


def _read_guides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "guide_docs", ["doc_id", "text"])


def _read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "qa_pairs", ["q_id", "question"])


def _fit_guide_corpus(guides: DataFrame) -> TfidfCorpus:
    return fit_corpus(guides, "doc_id", "text")


def _union_with_kind(docs: DataFrame, queries: DataFrame) -> DataFrame:
    return union_by_name(
        docs.selectExpr("'doc' AS kind", "*"),
        queries.selectExpr("'query' AS kind", "*"),
    )
