"""DuckDB reference queries for the output of the score streams after all input is processed."""

from modelward.plans.inputs_sql import (
    SCORES_WITH_ATTRIBUTES,
    BRIER,
    CONFUSION_COUNTS,
    LABELED_SCORES,
    IS_LATEST,
    VALID_SCORES,
    f1,
    fairness_gaps_sql,
)

DAILY_MODEL_METRICS = f"""
SELECT model_name, scored_at::DATE AS score_date, {CONFUSION_COUNTS}, {f1()} AS f1, {BRIER} AS brier
FROM {LABELED_SCORES} GROUP BY model_name, score_date
"""

FAIRNESS_WINDOWS = f"""
SELECT model_name, scored_at::DATE - range::INT AS window_start, count(*) AS n_rows, {fairness_gaps_sql()}
FROM {SCORES_WITH_ATTRIBUTES}, range(7) GROUP BY model_name, window_start
"""

LATEST_RISK = f"""
SELECT model_name, patient_id, score_id, scored_at, y_score, (y_score >= 0.5)::INT AS y_pred,
       max(y_score) OVER (PARTITION BY model_name, patient_id) AS peak_score
FROM {VALID_SCORES} QUALIFY {IS_LATEST}
"""

MATCHED_OUTCOMES = f"""
SELECT DISTINCT score_id, report_id, model_name, patient_id, readmitted_30d AS y_true, y_score,
       (y_score >= 0.5)::INT AS y_pred
FROM {VALID_SCORES} s JOIN outcome_reports USING (patient_id)
WHERE s.y_true IS NULL AND readmitted_30d IN (0, 1)
  AND reported_at BETWEEN scored_at AND scored_at + INTERVAL 60 DAY
"""
