"""DuckDB SQL for the cleaned inputs and metric expressions shared by several jobs."""

VALID_SCORES = "(SELECT DISTINCT * FROM score_log WHERE y_score BETWEEN 0 AND 1)"
LABELED_SCORES = f"(SELECT * FROM {VALID_SCORES} WHERE y_true IN (0, 1))"
SCORES_WITH_ATTRIBUTES = f"""(
    SELECT s.*, p.smoker, p.sex FROM {LABELED_SCORES} s JOIN patients_shifted p USING (patient_id)
)"""
IS_LATEST = """
    1 = row_number() OVER (
        PARTITION BY model_name, patient_id ORDER BY scored_at DESC, score_id DESC
    )
"""

VALID_TIMINGS = """(
    SELECT DISTINCT *, elapsed_ms / n_queries AS ms_per_query FROM retrieval_timings
    WHERE n_queries > 0 AND isfinite(elapsed_ms) AND elapsed_ms >= 0
)"""

CONFUSION_COUNTS = """
    count(*) FILTER (y_true = 0 AND y_score < 0.5) AS tn,
    count(*) FILTER (y_true = 0 AND y_score >= 0.5) AS fp,
    count(*) FILTER (y_true = 1 AND y_score < 0.5) AS fn,
    count(*) FILTER (y_true = 1 AND y_score >= 0.5) AS tp
"""
BRIER = "avg((y_score - y_true) ** 2)"

ID_TOKENS = r"regexp_extract_all(coalesce(gt_doc_ids, ''), '[^\t-\r\x{85}\p{Z}]+')"
PARSED_IDS = f"list_filter({ID_TOKENS}, lambda t: regexp_full_match(t, '[0-9]{{1,18}}'))::BIGINT[]"
JUDGEMENTS = (
    f"(SELECT *, list_sort(list_distinct({PARSED_IDS})) AS gt_ids FROM qa_pairs)"
)


def valid_vectors_sql(table: str) -> str:
    """Return a subquery of rows whose embedding has 384 finite values, exposed as ``vector``."""
    return f"""(
        SELECT *, embedding::DOUBLE[] AS vector FROM {table}
        WHERE len(embedding) = 384 AND len(list_filter(embedding, lambda x: isfinite(x))) = 384
    )"""


FULL_RANKING = f"""(
    SELECT q_id, doc_id, list_dot_product(q.vector, d.vector) AS score,
           row_number() OVER (PARTITION BY q_id ORDER BY score DESC, doc_id) AS doc_rank
    FROM {valid_vectors_sql("query_vectors")} q, {valid_vectors_sql("doc_vectors")} d
)"""


def terms(text_expr: str) -> str:
    """Return an expression that tokenises text into one row per term occurrence."""
    return rf"unnest(regexp_extract_all(lower({text_expr}), '[\p{{L}}\p{{N}}]{{2,}}'))"


def label_rate(table: str) -> str:
    """Return a scalar subquery for the fraction of a snapshot's known labels that are positive."""
    return f"(SELECT avg(readmitted_30d) FROM {table} WHERE readmitted_30d IN (0, 1))"


def f1(threshold: str = "0.5") -> str:
    """Return an aggregate expression for F1 at ``threshold``."""
    y_pred = f"(y_score >= {threshold})::INT"
    return (
        f"coalesce(2 * sum({y_pred} * y_true) / nullif(sum({y_pred} + y_true), 0), 0)"
    )


def positive_rate_sql(condition: str, threshold: str = "0.5") -> str:
    """Return an aggregate for the predicted positive rate where ``condition`` holds, 0 if empty."""
    return f"coalesce(avg((y_score >= {threshold})::INT) FILTER ({condition}), 0)"


def fairness_gaps_sql(threshold: str = "0.5") -> str:
    """Return aggregates for the demographic parity and equal opportunity gaps by smoker status."""
    rates = [
        [
            positive_rate_sql(f"smoker = {group} AND {condition}", threshold)
            for group in (0, 1)
        ]
        for condition in ("true", "y_true = 1")
    ]
    return f"""
        abs({" - ".join(rates[0])}) AS demographic_parity_diff,
        abs({" - ".join(rates[1])}) AS equal_opportunity_diff
    """


def midranks_sql(scores: str, partition_by: str) -> str:
    """Return a subquery that adds each score's ``midrank`` in its partition, as used by ``AUC``."""
    return f"""(
        SELECT *, rank() OVER (PARTITION BY {partition_by} ORDER BY y_score)
                  + (count(*) OVER (PARTITION BY {partition_by}, y_score) - 1) / 2 AS midrank
        FROM {scores}
    )"""


AUC = """
    (sum(midrank * y_true) - sum(y_true) * (sum(y_true) + 1) / 2)
    / nullif(sum(y_true) * sum(1 - y_true), 0)
"""
