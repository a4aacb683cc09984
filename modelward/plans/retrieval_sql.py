"""DuckDB SQL for exact retrieval and its metrics, using brute-force ranking of all pairs."""

from modelward.plans.inputs_sql import (
    FULL_RANKING,
    ID_TOKENS,
    JUDGEMENTS,
    PARSED_IDS,
    valid_vectors_sql,
)


def top_k_sql(k: int) -> str:
    """Build a subquery of each query's top ``k`` documents, as ``doc_ids`` and ``scores``."""
    return f"""(
        SELECT q_id, list(doc_id ORDER BY doc_rank) AS doc_ids,
               list(score ORDER BY doc_rank) AS scores
        FROM {FULL_RANKING} WHERE doc_rank <= {k} GROUP BY q_id
    )"""


RETRIEVAL_REPORT = f"""
SELECT q_id, coalesce(doc_ids, []) AS top_doc_ids,
       len(list_intersect(top_doc_ids, gt_ids)) / nullif(len(gt_ids), 0) AS recall,
       if(len(gt_ids) > 0, list_sort(top_doc_ids) = gt_ids, NULL) AS is_exact,
       avg(recall) OVER () AS recall_at_3, avg(is_exact::INT) OVER () AS exact_match
FROM (SELECT q_id FROM query_vectors UNION SELECT q_id FROM qa_pairs)
LEFT JOIN {top_k_sql(3)} USING (q_id) LEFT JOIN {JUDGEMENTS} USING (q_id)
"""

_EMBEDDING_STATUSES = ("null", "wrong_width", "non_finite", "zero", "not_unit", "unit")

EMBEDDING_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows, min(len(embedding))::INT AS min_dim,
           max(len(embedding))::INT AS max_dim,
           {", ".join(f"count(*) FILTER (kind = '{status}') AS n_{status}" for status in _EMBEDDING_STATUSES)}
    FROM (
        SELECT embedding, CASE
            WHEN embedding IS NULL THEN 'null'
            WHEN len(embedding) != 384 THEN 'wrong_width'
            WHEN len(list_filter(embedding, lambda x: isfinite(x))) != 384 THEN 'non_finite'
            WHEN len(list_filter(embedding, lambda x: x != 0)) = 0 THEN 'zero'
            WHEN abs(sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x))) - 1) > 0.001
            THEN 'not_unit' ELSE 'unit' END AS kind
        FROM {table}
    )
    """ for table in ("doc_vectors", "query_vectors"))

NORMALIZED_VECTORS = f"""
SELECT doc_id, norm, list_transform(vector, lambda x: if(norm = 0, 0, x / norm)::FLOAT) AS embedding
FROM (SELECT *, sqrt(list_dot_product(vector, vector)) AS norm FROM {valid_vectors_sql("doc_vectors")})
"""

SIMILAR_PAIRS = f"SELECT q_id, doc_id, score FROM {FULL_RANKING} WHERE score >= 0.7"

GROUND_TRUTH_NEIGHBOURS = f"""
SELECT q_id, coalesce(array_to_string(doc_ids, ' '), '') AS top_doc_ids
FROM {valid_vectors_sql("query_vectors")} LEFT JOIN {top_k_sql(5)} USING (q_id)
"""

QUESTION_CONTEXT = f"""
WITH q AS (
    SELECT *, sqrt(list_dot_product(vector, vector)) AS norm
    FROM {valid_vectors_sql("query_vectors")} JOIN qa_pairs USING (q_id)
),
d AS (
    SELECT *, sqrt(list_dot_product(vector, vector)) AS norm
    FROM {valid_vectors_sql("doc_vectors")} JOIN guide_docs USING (doc_id) WHERE text IS NOT NULL
),
pairs AS MATERIALIZED (
    SELECT q_id, doc_id, question, title, text,
           list_dot_product(q.vector, d.vector) / nullif(q.norm * d.norm, 0) AS cosine
    FROM q, d
)
SELECT q_id, (row_number() OVER (PARTITION BY q_id ORDER BY cosine DESC, doc_id))::INT AS hit_rank,
       doc_id, cosine, question, title, text
FROM pairs WHERE cosine IS NOT NULL QUALIFY hit_rank <= 3
"""

JUDGEMENT_AUDIT = f"""
SELECT q_id, gt_ids, (len({ID_TOKENS}) - len({PARSED_IDS}))::INT AS n_bad_tokens,
       (len({PARSED_IDS}) - len(gt_ids))::INT AS n_repeated_ids,
       list_filter(gt_ids, lambda id: NOT list_contains(reachable, id)) AS unreachable_ids,
       if(question IS NULL, q_id, min(q_id) OVER (PARTITION BY question)) AS first_q_id
FROM {JUDGEMENTS}, (SELECT coalesce(list(doc_id), []) AS reachable FROM {valid_vectors_sql("doc_vectors")})
"""

RECALL_CURVE = f"""
WITH depths AS (SELECT range::INT AS k FROM range(1, 11)),
graded AS (
    SELECT k, gt_ids, coalesce(doc_ids[1:k], []) AS fetched,
           len(list_intersect(fetched, gt_ids)) AS found
    FROM {JUDGEMENTS} LEFT JOIN {top_k_sql(10)} USING (q_id), depths WHERE len(gt_ids) > 0
)
SELECT k, count(found) AS n_questions, avg(found / len(gt_ids)) AS recall,
       avg((found > 0)::INT) AS hit_rate, avg((list_sort(fetched) = gt_ids)::INT) AS exact_match
FROM depths LEFT JOIN graded USING (k) GROUP BY k
"""

TIE_AWARE_RECALL = f"""
WITH pairs AS (
    SELECT q_id, score, len(gt_ids) AS n_true, list_contains(gt_ids, doc_id) AS is_true,
           min(score) FILTER (doc_rank <= 3) OVER (PARTITION BY q_id) AS cut_score,
           row_number() OVER (PARTITION BY q_id ORDER BY score DESC, is_true) AS unlucky_rank,
           row_number() OVER (PARTITION BY q_id ORDER BY score DESC, is_true DESC) AS lucky_rank
    FROM {FULL_RANKING} JOIN {JUDGEMENTS} USING (q_id) WHERE len(gt_ids) > 0
)
SELECT q_id, cut_score, count(*) FILTER (score > cut_score) AS n_above,
       count(*) FILTER (score = cut_score) AS n_tied,
       count(*) FILTER (is_true AND unlucky_rank <= 3) / n_true AS recall_worst,
       count(*) FILTER (is_true AND lucky_rank <= 3) / n_true AS recall_best
FROM pairs GROUP BY q_id, cut_score, n_true
"""

JUDGED_DOCUMENT_RANKS = f"""
SELECT q_id, doc_id, score, doc_rank
FROM (SELECT q_id, unnest(gt_ids) AS doc_id FROM {JUDGEMENTS})
LEFT JOIN {FULL_RANKING} USING (q_id, doc_id)
"""
