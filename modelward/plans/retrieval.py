"""Jobs that run exact search over the supplied embeddings and evaluate the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelward.functions.sql import named
from modelward.functions.vectors import all_zero
from modelward.operators import embeddings, judgements, search
from modelward.operators.joins import lookup_join, checkpoint_with_size, union_by_name
from modelward.plans import inputs
from modelward.plans.inputs import read_document_vectors, read_query_vectors
from modelward.sources.sinks import write_csv, write_report
from modelward.sources.tables import read_table
from modelward.workspace import (
    checkpoint,
    resolve_output_folder,
    scratch_scope,
    small_batches,
)

__all__ = [
    "retrieval_report",
    "embedding_profile",
    "normalize_vectors",
    "similarity_join",
    "ground_truth_neighbours",
    "question_context",
    "judgement_audit",
    "recall_curve",
    "tie_aware_recall",
    "judged_document_ranks",
]

# Per-question document counts for retrieval, the ground truth and the recall curve, followed by
# the minimum score for a pair to count as similar.
TOP_K = 3
GROUND_TRUTH_K = 5
MAX_DEPTH = 10
MIN_SIMILARITY = 0.7


def retrieval_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = TOP_K
) -> DataFrame:
    """Retrieve the top ``k`` documents per question and evaluate them against the judgements.

    Writes ``ranked_lists`` and the overall metrics, ``retrieval``. The overall metrics are also
    added to every returned row.
    """
    folder = resolve_output_folder(spark, output_dir, "retrieval_report")
    queries, docs = (
        read_table(spark, data_dir, name) for name in ("query_vectors", "doc_vectors")
    )
    query_metrics = judgements.retrieval_report(
        queries, docs, inputs.read_judgements(spark, data_dir), k
    )
    rankings, overall = write_retrieval_metrics(query_metrics, folder, k)
    metric_cols = {
        name: F.lit(value).cast("double")
        for name, value in overall.head().asDict().items()
    }
    return rankings.drop("n_true").withColumns(metric_cols)


def write_retrieval_metrics(
    query_metrics: DataFrame, folder: str, k: int = TOP_K
) -> tuple[DataFrame, DataFrame]:
    """Write and return the ranked lists with per-query metrics and a one-row report of means."""
    columns = (
        "q_id",
        "doc_ids AS top_doc_ids",
        "size(gt_ids) AS n_true",
        "recall",
        "is_exact",
    )
    rankings = write_report(
        query_metrics.selectExpr(*columns), f"{folder}/ranked_lists"
    )
    mean_metrics = judgements.aggregate_retrieval_metrics(rankings)
    overall = mean_metrics.selectExpr(f"recall AS recall_at_{k}", "exact_match")
    return rankings, write_report(overall, f"{folder}/retrieval")


def embedding_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile both vector tables, checking dimensions and the unit norm that retrieval assumes."""
    profiles = (
        embeddings.embedding_profile(read_table(spark, data_dir, table, ["embedding"]))
        .selectExpr(f"'{table}' AS table_name", "*")
        .drop("n_vectors")
        for table in ("doc_vectors", "query_vectors")
    )
    return union_by_name(*profiles)


def normalize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-normalize the document vectors so that their dot products equal cosine similarity."""
    normalized = embeddings.l2_normalize(read_document_vectors(spark, data_dir))
    return normalized.select("doc_id", "norm", "embedding")


def similarity_join(
    spark: SparkSession, data_dir: str, min_score: float = MIN_SIMILARITY
) -> DataFrame:
    """Find all query-document pairs with a dot product of at least ``min_score``."""
    queries = read_query_vectors(spark, data_dir)
    docs = read_document_vectors(spark, data_dir)
    return search.similarity_join(queries, docs, min_score)


def ground_truth_neighbours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = GROUND_TRUTH_K,
) -> DataFrame:
    """Find each query's ``k`` nearest documents, as ground truth for approximate search.

    Writes ``ground_truth`` as CSV, sorted by query id.
    """
    folder = resolve_output_folder(spark, output_dir, "ground_truth_neighbours")
    queries = read_query_vectors(spark, data_dir)
    docs = read_document_vectors(spark, data_dir)
    neighbours = checkpoint_with_size(search.neighbour_table(queries, docs, k))
    write_csv(neighbours, f"{folder}/ground_truth", order_by=["q_id"])
    return neighbours


def question_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the top three guides per question by cosine similarity, as context for an answer.

    Guides and vectors are joined on ids only, and the text is looked up after the search, so
    neither table is shuffled.
    """
    guides = read_table(spark, data_dir, "guide_docs").filter("text IS NOT NULL")
    questions = read_table(spark, data_dir, "qa_pairs", ["q_id", "question"])
    queries = read_query_vectors(spark, data_dir).filter(~all_zero("embedding"))
    docs = read_document_vectors(spark, data_dir).filter(~all_zero("embedding"))
    doc_ids = read_table(spark, data_dir, "doc_vectors", ["doc_id"])
    ids_without_text = checkpoint(doc_ids.join(guides, "doc_id", "left_anti"))
    docs = lookup_join(docs, ids_without_text, ["doc_id"], "left_anti")
    hits = checkpoint(search.search_top_k(queries, docs, TOP_K, cosine=True))
    return (
        search.fetch_documents(hits, guides)
        .join(questions, "q_id")
        .select(
            "q_id",
            "hit_rank",
            "doc_id",
            *named(cosine="score"),
            "question",
            "title",
            "text",
        )
    )


def judgement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag invalid id tokens, unreachable documents and duplicate questions, which bias recall."""
    questions = read_table(
        spark, data_dir, "qa_pairs", ["q_id", "question", "gt_doc_ids"]
    )
    return judgements.audit_judgements(
        questions, read_document_vectors(spark, data_dir)
    )


def recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate exact retrieval at each k from 1 to 10, to choose how many documents to retrieve."""
    queries, docs, ground_truth = _read_search_inputs(spark, data_dir)
    with scratch_scope() as keep, small_batches(spark):
        hits = search.search_top_k(queries, docs, MAX_DEPTH)
        return keep(
            checkpoint(judgements.recall_by_depth(hits, ground_truth, MAX_DEPTH))
        )


def tie_aware_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each question's best- and worst-case recall@3 over orderings of tied documents."""
    return judgements.recall_bounds(*_read_search_inputs(spark, data_dir), TOP_K)


def judged_document_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each relevant document's rank in its query's full ranking, to diagnose misses."""
    return judgements.rank_relevant_docs(*_read_search_inputs(spark, data_dir))


def _read_search_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_query_vectors(spark, data_dir),
        read_document_vectors(spark, data_dir),
        inputs.read_judgements(spark, data_dir),
    )
