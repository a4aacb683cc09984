"""DuckDB SQL for scoring with saved models, exported predictions and merged outcomes."""

from modelward.plans.inputs_sql import (
    AUC,
    BRIER,
    IS_LATEST,
    VALID_SCORES,
    f1,
    fairness_gaps_sql,
    midranks_sql,
)
from modelward.sources.schemas import FEATURES

SAVED_MODEL_SCORES = f"""
WITH sound AS (
    SELECT * FROM saved_models
    QUALIFY bool_and(isfinite(train_median) AND isfinite(train_mean) AND isfinite(train_scale)
                     AND isfinite(coefficient)) OVER (PARTITION BY model_name)
),
parts AS (
    SELECT model_name, patient_id, term,
           CASE term {" ".join(f"WHEN '{feature}' THEN {feature}" for feature in FEATURES)} END AS raw,
           CASE WHEN term = 'intercept' THEN coefficient
                WHEN term IN {FEATURES}
                THEN coefficient * (if(isfinite(raw), raw, train_median) - train_mean)
                     / if(train_scale = 0, 1, train_scale)
                ELSE 0 END AS part
    FROM sound, patients_shifted
)
SELECT model_name, patient_id, 1 / (1 + exp(-sum(part ORDER BY term))) AS y_score,
       (y_score >= 0.5)::INT AS y_pred
FROM parts GROUP BY model_name, patient_id
"""

SAVED_MODEL_AUDIT = f"""
WITH scores AS (
    SELECT model_name, y_score, smoker, readmitted_30d AS y_true
    FROM ({SAVED_MODEL_SCORES}) JOIN patients_shifted USING (patient_id)
    WHERE readmitted_30d IN (0, 1)
)
SELECT model_name, count(*) AS n_rows, {AUC} AS roc_auc, {f1()} AS f1, {BRIER} AS brier, {fairness_gaps_sql()}
FROM {midranks_sql("scores", "model_name")} GROUP BY model_name
"""

CURRENT_PREDICTIONS = f"""
SELECT model_name, patient_id, y_true, y_score, (y_score >= 0.5)::INT AS y_pred
FROM {VALID_SCORES} QUALIFY {IS_LATEST}
"""

MERGED_OUTCOMES = """
WITH winners AS (
    SELECT * FROM outcome_reports WHERE readmitted_30d IN (0, 1)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY patient_id ORDER BY reported_at DESC, report_id DESC
    )
)
SELECT patient_id, coalesce(w.readmitted_30d, p.readmitted_30d) AS readmitted_30d, report_id,
       CASE WHEN p.patient_id IS NULL THEN 'inserted'
            WHEN p.readmitted_30d IS NULL AND report_id IS NOT NULL THEN 'filled'
            WHEN p.readmitted_30d != w.readmitted_30d THEN 'corrected'
            ELSE 'unchanged' END AS status
FROM patients_shifted p FULL JOIN winners w USING (patient_id)
"""
