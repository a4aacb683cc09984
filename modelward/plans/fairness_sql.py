"""DuckDB SQL for the fairness audits of the deployed models."""

from modelward.plans.inputs_sql import (
    SCORES_WITH_ATTRIBUTES,
    AUC,
    BRIER,
    LABELED_SCORES,
    f1,
    positive_rate_sql,
    fairness_gaps_sql,
    midranks_sql,
)

LOGGED_FAIRNESS_REPORT = f"""
SELECT model_name, {fairness_gaps_sql()},
       {positive_rate_sql("smoker = 0")} AS positive_rate_smoker_0,
       {positive_rate_sql("smoker = 1")} AS positive_rate_smoker_1,
       {positive_rate_sql("smoker = 0 AND y_true = 1")} AS tpr_smoker_0,
       {positive_rate_sql("smoker = 1 AND y_true = 1")} AS tpr_smoker_1
FROM {SCORES_WITH_ATTRIBUTES} GROUP BY model_name
"""

COHORT_LABEL_RATES = """
WITH snapshots AS (
    SELECT 'baseline' AS snapshot, smoker, sex, readmitted_30d FROM patients
    UNION ALL SELECT 'shifted', smoker, sex, readmitted_30d FROM patients_shifted
),
cohorts AS (
    SELECT *, unnest(['smoker', 'sex']) AS attribute, unnest([smoker, sex]) AS group_value
    FROM snapshots
)
SELECT snapshot, attribute, group_value, count(*) AS n_rows,
       count(*) FILTER (readmitted_30d IN (0, 1)) AS n_labelled,
       count(*) FILTER (readmitted_30d = 1) AS n_positive,
       n_positive / nullif(n_labelled, 0) AS label_rate
FROM cohorts GROUP BY snapshot, attribute, group_value
"""

INTERSECTIONAL_RATES = f"""
WITH cohorts AS (
    SELECT *, smoker_group IN ('all', smoker::VARCHAR)
              AND sex_group IN ('all', sex::VARCHAR) AS inside
    FROM {SCORES_WITH_ATTRIBUTES}, unnest(['0', '1', 'all']) a(smoker_group),
         unnest(['0', '1', 'all']) b(sex_group)
)
SELECT model_name, smoker_group, sex_group, count(*) FILTER (inside) AS n_rows,
       count(*) FILTER (inside AND y_true = 1) AS n_positive,
       {positive_rate_sql("inside")} AS positive_rate, {positive_rate_sql("inside AND y_true = 1")} AS tpr
FROM cohorts GROUP BY model_name, smoker_group, sex_group
"""

ATTRIBUTE_FAIRNESS_GAPS = f"""
WITH scores AS {SCORES_WITH_ATTRIBUTES},
districts AS (
    SELECT model_name, {positive_rate_sql("true")} AS rate, {positive_rate_sql("y_true = 1")} AS tpr
    FROM scores JOIN sites USING (site_id) WHERE district IS NOT NULL GROUP BY model_name, district
)
SELECT model_name, 'smoker' AS attribute, 2::BIGINT AS n_groups, {fairness_gaps_sql()}
FROM scores GROUP BY model_name
UNION ALL
SELECT model_name, 'sex', 2, {fairness_gaps_sql()}
FROM (SELECT * REPLACE (sex AS smoker) FROM scores) GROUP BY model_name
UNION ALL
SELECT model_name, 'district', count(rate), coalesce(max(rate) - min(rate), 0),
       coalesce(max(tpr) - min(tpr), 0)
FROM (SELECT DISTINCT model_name FROM scores) LEFT JOIN districts USING (model_name)
GROUP BY model_name
"""

FAIRNESS_THRESHOLD_SWEEP = f"""
SELECT model_name, threshold_pct, count(*) FILTER (y_score >= cut) AS n_flagged,
       {f1("cut")} AS f1, {fairness_gaps_sql("cut")}
FROM {SCORES_WITH_ATTRIBUTES}, (SELECT range::INT AS threshold_pct, range / 100 AS cut FROM range(101))
GROUP BY model_name, threshold_pct
"""

EQUAL_OPPORTUNITY_THRESHOLDS = f"""
WITH scores AS (SELECT * FROM {SCORES_WITH_ATTRIBUTES} WHERE smoker IN (0, 1)),
enough AS (
    SELECT * FROM scores WHERE y_true = 1
    QUALIFY 5 * count(*) OVER (PARTITION BY model_name, smoker ORDER BY y_score DESC)
            >= 4 * count(*) OVER (PARTITION BY model_name, smoker)
),
cuts AS (SELECT model_name, smoker, max(y_score) AS threshold FROM enough GROUP BY ALL)
SELECT model_name, smoker, sum(y_true)::BIGINT AS n_positive, threshold,
       {positive_rate_sql("y_true = 1", "threshold")} AS tpr,
       {positive_rate_sql("true", "threshold")} AS positive_rate
FROM scores JOIN cuts USING (model_name, smoker) GROUP BY model_name, smoker, threshold
"""

SITE_SCORECARD = f"""
WITH scores AS (
    SELECT s.*, smoker, site_name FROM {LABELED_SCORES} s
    LEFT JOIN sites USING (site_id) LEFT JOIN patients_shifted USING (patient_id)
)
SELECT model_name, site_id, site_name, count(*) AS n_rows, {AUC} AS roc_auc, {f1()} AS f1,
       {BRIER} AS brier, {fairness_gaps_sql()}
FROM {midranks_sql("scores", "model_name, site_id")} GROUP BY model_name, site_id, site_name
"""
