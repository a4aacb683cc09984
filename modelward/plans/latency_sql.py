"""DuckDB SQL for the exact latency summaries."""

from modelward.plans.inputs_sql import VALID_TIMINGS

_LATENCY_AGGREGATES = """
    count(*) AS n_batches, avg(ms_per_query) AS avg_ms_per_query,
    quantile_cont(ms_per_query, 0.95) AS p95_ms_per_query
"""

LATENCY_REPORT = f"""
SELECT *, printf('Dot-product search over %d documents of %s dimensions, with %d query vectors.',
                 n_docs, coalesce(n_dims::VARCHAR, 'unknown'), n_query_vectors) AS notes
FROM (SELECT {_LATENCY_AGGREGATES} FROM {VALID_TIMINGS}),
     (SELECT count(*) AS n_docs, max(len(embedding))::INT AS n_dims FROM doc_vectors),
     (SELECT count(*) AS n_query_vectors FROM query_vectors)
"""

LATENCY_BY_RUN = f"""
SELECT run_id, {_LATENCY_AGGREGATES}, 1000 * sum(n_queries) / nullif(sum(elapsed_ms), 0) AS queries_per_second
FROM {VALID_TIMINGS} GROUP BY run_id
"""
