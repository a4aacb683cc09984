"""DuckDB SQL for the evaluation metrics of the deployed models."""

from modelward.plans.inputs_sql import (
    AUC,
    BRIER,
    CONFUSION_COUNTS,
    LABELED_SCORES,
    IS_LATEST,
    VALID_SCORES,
    f1,
    midranks_sql,
)

LOGGED_MODEL_METRICS = f"""
SELECT model_name, count(*) AS n_rows, {CONFUSION_COUNTS}, {f1()} AS f1, {BRIER} AS brier, {AUC} AS roc_auc
FROM {midranks_sql(LABELED_SCORES, "model_name")} GROUP BY model_name
"""

CORRECTED_MODEL_METRICS = f"""
WITH winners AS (
    SELECT patient_id, last(readmitted_30d ORDER BY reported_at, report_id) AS reported
    FROM outcome_reports WHERE readmitted_30d IN (0, 1) GROUP BY patient_id
),
labelled AS (
    SELECT model_name, y_score, unnest(['logged', 'corrected']) AS labels,
           unnest([y_true, coalesce(reported, y_true)]) AS y_true
    FROM {VALID_SCORES} LEFT JOIN winners USING (patient_id)
)
SELECT model_name, labels, count(*) AS n_rows, {f1()} AS f1, {BRIER} AS brier, {AUC} AS roc_auc
FROM {midranks_sql("labelled WHERE y_true IN (0, 1)", "model_name, labels")}
GROUP BY model_name, labels
"""

ROLLING_MODEL_AUC = f"""
WITH weekly AS (SELECT *, date_trunc('week', scored_at)::DATE AS own_week FROM {LABELED_SCORES}),
pooled AS (
    SELECT * FROM weekly
    JOIN (SELECT DISTINCT model_name, own_week AS week_start FROM weekly) USING (model_name)
    WHERE own_week BETWEEN week_start - 21 AND week_start
)
SELECT model_name, week_start, count(*) AS n_rows, sum(y_true)::BIGINT AS n_positive,
       {AUC} AS roc_auc, {BRIER} AS brier
FROM {midranks_sql("pooled", "model_name, week_start")} GROUP BY model_name, week_start
"""

ROC_CURVE = f"""
SELECT DISTINCT model_name, y_score AS threshold,
       (sum(y_true) OVER reached)::BIGINT AS tp, (sum(1 - y_true) OVER reached)::BIGINT AS fp,
       tp / nullif(sum(y_true) OVER model, 0) AS tpr,
       fp / nullif(sum(1 - y_true) OVER model, 0) AS fpr, tp / (tp + fp) AS ppv
FROM {LABELED_SCORES}
WINDOW model AS (PARTITION BY model_name),
       reached AS (PARTITION BY model_name ORDER BY y_score DESC)
"""

BEST_F1_THRESHOLD = f"""
WITH models AS (
    SELECT model_name, sum(y_true)::BIGINT AS positives, {f1()} AS f1_at_half
    FROM {LABELED_SCORES} GROUP BY model_name
)
SELECT model_name, threshold, tp, fp, positives - tp AS fn, 2 * tp / (2 * tp + fp + fn) AS f1,
       f1_at_half
FROM ({ROC_CURVE}) JOIN models USING (model_name)
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold DESC) = 1
"""

CALIBRATION_TABLE = f"""
SELECT model_name, least(floor(10 * y_score), 9)::INT AS bin, count(*) AS n_rows,
       avg(y_score) AS mean_score, avg(y_true) AS label_rate,
       sum((y_score - y_true) ** 2) / sum(count(*)) OVER (PARTITION BY model_name) AS brier_part
FROM {LABELED_SCORES} GROUP BY model_name, bin
"""

MODEL_AGREEMENT = f"""
WITH latest AS (
    SELECT *, (y_score >= 0.5)::INT AS y_pred FROM {LABELED_SCORES} QUALIFY {IS_LATEST}
)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_patients,
       count(*) FILTER (a.y_pred != b.y_pred) AS n_disagree,
       count(*) FILTER (a.y_pred = a.y_true AND b.y_pred != b.y_true) AS only_a_right,
       count(*) FILTER (a.y_pred != a.y_true AND b.y_pred = b.y_true) AS only_b_right,
       avg((a.y_score - a.y_true) ** 2) AS brier_a, avg((b.y_score - b.y_true) ** 2) AS brier_b
FROM latest a JOIN latest b ON a.patient_id = b.patient_id AND a.model_name < b.model_name
GROUP BY model_a, model_b
"""

TOP_RISK_PATIENTS = f"""
SELECT model_name, site_id,
       (row_number() OVER (PARTITION BY model_name, site_id ORDER BY y_score DESC, patient_id))::INT
           AS risk_rank,
       patient_id, y_score
FROM (SELECT * FROM {VALID_SCORES} QUALIFY {IS_LATEST}) QUALIFY risk_rank <= 20
"""
