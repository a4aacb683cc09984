"""DuckDB SQL for TF-IDF weighting and retrieval."""

from modelward.plans.inputs_sql import terms

TFIDF_WEIGHTS = f"""
WITH words AS (
    SELECT 'doc' AS kind, doc_id AS item_id, {terms("text")} AS term FROM guide_docs
    UNION ALL SELECT 'query', q_id, {terms("question")} FROM qa_pairs
),
counts AS (SELECT kind, item_id, term, count(*) AS term_count FROM words GROUP BY ALL),
vocabulary AS (SELECT term, count(*) AS doc_freq FROM counts WHERE kind = 'doc' GROUP BY term),
weighted AS (
    SELECT kind, item_id, term, term_count, doc_freq,
           term_count * (ln((1 + (SELECT count(*) FROM guide_docs)) / (1 + doc_freq)) + 1) AS weight
    FROM counts JOIN vocabulary USING (term)
)
SELECT *, weight / sqrt(sum(weight ** 2) OVER (PARTITION BY kind, item_id)) AS unit_weight
FROM weighted
"""

TFIDF_RETRIEVAL = f"""
WITH weights AS ({TFIDF_WEIGHTS}),
pairs AS (
    SELECT q.item_id AS q_id, d.item_id AS doc_id, sum(q.unit_weight * d.unit_weight) AS score
    FROM weights q JOIN weights d USING (term)
    WHERE q.kind = 'query' AND d.kind = 'doc' GROUP BY ALL
)
SELECT q_id,
       (row_number() OVER (PARTITION BY q_id ORDER BY round(score, 9) DESC, doc_id))::INT
           AS hit_rank,
       doc_id, score
FROM pairs QUALIFY hit_rank <= 3
"""
