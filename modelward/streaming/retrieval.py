"""Streaming jobs for vector search and retrieval latency monitoring."""

from pyspark.sql import DataFrame, SparkSession

from modelward.functions.periods import hour_start
from modelward.operators.embeddings import filter_valid_vectors
from modelward.operators.latency import approx_latency_summary, filter_valid_timings
from modelward.operators.search import (
    rank_hits,
    ranked_lists,
    broadcast_queries,
    search_top_k,
)
from modelward.plans.inputs import read_document_vectors, read_query_vectors
from modelward.plans.retrieval import GROUND_TRUTH_K, TOP_K
from modelward.streaming.feeds import (
    TableFeed,
    deduplicate_stream,
    create_aggregate_feed,
    read_stream,
)
from modelward.workspace import resolve_output_folder, scratch_scope

__all__ = [
    "stream_query_retrieval",
    "stream_corpus_neighbours",
    "stream_latency_monitor",
]


def search_query_stream(
    queries: DataFrame, docs: DataFrame, folder: str, k: int = TOP_K
) -> TableFeed:
    """Append the exact top ``k`` documents for each incoming query to ``query_hits``."""
    return TableFeed(
        queries,
        folder,
        "query_hits",
        lambda batch_df, _: search_top_k(batch_df, docs, k),
    )


def stream_query_retrieval(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrieve the top three documents from a static corpus for each incoming query."""
    folder = resolve_output_folder(spark, output_dir, "stream_query_retrieval")
    queries = filter_valid_vectors(
        read_stream(spark, data_dir, "query_vectors", folder)
    )
    return search_query_stream(
        queries, read_document_vectors(spark, data_dir), folder
    ).catch_up()


def track_neighbours(
    queries: DataFrame, docs: DataFrame, folder: str, k: int = GROUND_TRUTH_K
) -> TableFeed:
    """Maintain ``neighbours``: the top ``k`` documents seen so far for each static query.

    Only new documents are searched, and their top hits are merged with the stored lists. The
    queries are broadcast once, so the feed must stop before any enclosing ``scratch_scope`` exits.
    """
    query_broadcast = broadcast_queries(queries)

    def merge_top_k(lists_df: DataFrame) -> DataFrame:
        hits = lists_df.selectExpr(
            "q_id", "inline(arrays_zip(doc_ids, scores)) AS (doc_id, score)"
        )
        return ranked_lists(rank_hits(hits, k))

    def search_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return ranked_lists(search_top_k(query_broadcast, batch_df, k))

    return TableFeed(
        docs, folder, "neighbours", search_batch, merge_top_k, snapshot_every=1
    )


def stream_corpus_neighbours(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the five nearest neighbours of each static query as documents arrive."""
    folder = resolve_output_folder(spark, output_dir, "stream_corpus_neighbours")
    docs = filter_valid_vectors(read_stream(spark, data_dir, "doc_vectors", folder))
    with scratch_scope():
        return track_neighbours(
            read_query_vectors(spark, data_dir), docs, folder
        ).catch_up()


def track_latency(
    timings: DataFrame, folder: str, max_delay: str | None = None
) -> TableFeed:
    """Maintain ``hourly_latency``: mean, maximum and approximate p95 latency per backend."""
    deduped = deduplicate_stream(
        filter_valid_timings(timings), "batch_id", "started_at", max_delay
    )
    key_cols = ["backend", "hour_start"]
    hourly = approx_latency_summary(
        deduped.withColumn("hour_start", hour_start("started_at")), key_cols, [95]
    )
    metrics = hourly.withColumnRenamed("p95_ms", "p95_ms_per_query")
    return create_aggregate_feed(metrics, folder, "hourly_latency", key_cols)


def stream_latency_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each search backend's hourly latency metrics as timings arrive."""
    folder = resolve_output_folder(spark, output_dir, "stream_latency_monitor")
    columns = ["batch_id", "backend", "n_queries", "elapsed_ms", "started_at"]
    timings = read_stream(spark, data_dir, "retrieval_timings", folder, columns)
    return track_latency(timings, folder).catch_up().drop("batch")
