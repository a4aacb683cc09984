"""Per-query latency from a log of batch timings. Batches are weighted equally, whatever their size."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelward.functions.measures import deterministic_sum_sql
from modelward.functions.sql import finite_or_null_sql, to_sql_literals, named, quoted
from modelward.operators.joins import combine_reports
from modelward.operators.quantiles import column_quantiles, quantile, rank_values
from modelward.workspace import block_bytes, checkpoint, estimate_size_bytes

SKETCH_ACCURACY = 10000


def filter_valid_timings(
    timings: DataFrame,
    elapsed_ms_col: str = "elapsed_ms",
    n_queries_col: str = "n_queries",
) -> DataFrame:
    """Keep non-empty batches with a finite, non-negative elapsed time and add ``ms_per_query``."""
    valid = timings.filter(
        f"{quoted(n_queries_col)} > 0 AND {finite_or_null_sql(elapsed_ms_col)} >= 0"
    )
    return valid.withColumn(
        "ms_per_query", F.expr(f"{quoted(elapsed_ms_col)} / {quoted(n_queries_col)}")
    )


def latency_summary(
    timings: DataFrame,
    elapsed_ms_col: str = "elapsed_ms",
    n_queries_col: str = "n_queries",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_batches``, mean and exact p95 per-query latency, and throughput."""
    measures = named(
        value="ms_per_query", queries=quoted(n_queries_col), ms=quoted(elapsed_ms_col)
    )
    batches = filter_valid_timings(timings, elapsed_ms_col, n_queries_col).select(
        *by, *measures
    )
    summary_aggs = {
        "n_batches": "coalesce(sum(n), 0)",
        "avg_ms_per_query": f"{deterministic_sum_sql('n * value')} / sum(n)",
        "p95_ms_per_query": quantile(Fraction(95, 100)),
        "queries_per_second": "try_divide(1000D * sum(queries), sum(ms))",
    }
    if by or estimate_size_bytes(batches) <= block_bytes(timings.sparkSession):
        value_aggs = named(n="count(*)", queries="sum(queries)", ms="sum(ms)")
        counts = batches.groupBy(*by, "value").agg(*value_aggs)
        return rank_values(counts, by).groupBy(*by).agg(*named(**summary_aggs))

    # Latencies are nearly all distinct, so for a large log rank only those near the percentile.
    batches = checkpoint(batches).withColumn("n", F.lit(1))
    sum_aggs = {
        name: sql for name, sql in summary_aggs.items() if name != "p95_ms_per_query"
    }
    p95 = column_quantiles(batches, ["value"], [0.95])
    p95 = p95.selectExpr("quantiles[0] AS p95_ms_per_query")
    return combine_reports(batches.agg(*named(**sum_aggs)), p95).select(*summary_aggs)


def approx_latency_summary(
    batches: DataFrame, by: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute the exact count, mean and maximum latency, and approximate ``p<percentile>_ms``.

    ``batches`` is the output of ``filter_valid_timings``. It may be a streaming DataFrame, because
    the quantile sketch has a bounded size and can be merged in any order.
    """
    fractions = to_sql_literals(percentile / 100 for percentile in percentiles)
    percentiles_sql = (
        f"approx_percentile(ms_per_query, array({fractions}), {SKETCH_ACCURACY})"
    )
    return batches.groupBy(*by).agg(
        *named(
            n_batches="count(*)",
            avg_ms_per_query="avg(ms_per_query)",
            max_ms_per_query="max(ms_per_query)",
            **{
                f"p{p}_ms": f"{percentiles_sql}[{index}]"
                for index, p in enumerate(percentiles)
            },
        )
    )
