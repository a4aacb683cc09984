"""Jobs that summarise the log of retrieval batch timings. Duplicate rows count once."""

from pyspark.sql import DataFrame, SparkSession

from modelward.functions.periods import month_start
from modelward.operators.embeddings import embedding_shape
from modelward.operators.joins import combine_reports
from modelward.operators.latency import (
    latency_summary,
    approx_latency_summary,
    filter_valid_timings,
)
from modelward.sources.sinks import write_report
from modelward.sources.tables import read_table
from modelward.workspace import resolve_output_folder

__all__ = ["latency_report", "latency_by_run", "approx_latency_percentiles"]


def latency_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report mean and p95 latency per query across all batches, along with the corpus size.

    Writes the report to ``latency``.
    """
    folder = resolve_output_folder(spark, output_dir, "latency_report")
    docs = read_table(spark, data_dir, "doc_vectors", ["embedding"])
    queries = read_table(spark, data_dir, "query_vectors", ["q_id"])
    notes_expr = """format_string(
        'Dot-product search over %d documents of %s dimensions, with %d query vectors.',
        n_docs, coalesce(string(n_dims), 'unknown'), n_query_vectors
    ) AS notes"""
    report = combine_reports(
        latency_summary(_read_timings(spark, data_dir)).drop("queries_per_second"),
        embedding_shape(docs).selectExpr("n_rows AS n_docs", "max_dim AS n_dims"),
        queries.selectExpr("count(*) AS n_query_vectors"),
    )
    return write_report(report.selectExpr("*", notes_expr), f"{folder}/latency")


def latency_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput and mean and p95 latency per query for each benchmark run."""
    return latency_summary(_read_timings(spark, data_dir, "run_id"), by=["run_id"])


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 latency per search backend and month, without sorting the log."""
    timings = filter_valid_timings(
        _read_timings(spark, data_dir, "backend", "started_at")
    )
    monthly_timings = timings.withColumn("month_start", month_start("started_at"))
    summary = approx_latency_summary(
        monthly_timings, ["backend", "month_start"], percentiles=(50, 95, 99)
    )
    return summary.drop("avg_ms_per_query", "max_ms_per_query")


def _read_timings(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    columns = ["batch_id", "n_queries", "elapsed_ms", *extra_columns]
    return read_table(spark, data_dir, "retrieval_timings", columns).distinct()
