"""DuckDB reference queries for the output of the patient streams after all input is processed."""

from modelward.plans.drift_sql import PSI_COLUMNS, binning_cte, cells, label_kl_sql
from modelward.plans.inputs_sql import label_rate
from modelward.plans.scoring_sql import SAVED_MODEL_SCORES
from modelward.sources.schemas import MONITORED_FEATURES

_DISCHARGE_WEEK = "date_trunc('week', discharged_at)::DATE"

DISCHARGE_SCORES = f"""
SELECT model_name, patient_id, discharged_at::DATE AS discharge_date, y_score, y_pred
FROM ({SAVED_MODEL_SCORES}) JOIN patients_shifted USING (patient_id)
"""

WEEKLY_DRIFT = f"""
{binning_cte(cells("patients", MONITORED_FEATURES), cells("patients_shifted", MONITORED_FEATURES, period=_DISCHARGE_WEEK))},
weeks AS (
    SELECT {_DISCHARGE_WEEK} AS period, count(*) AS n_rows, {label_rate("patients")} AS baseline_rate,
           avg(readmitted_30d) FILTER (readmitted_30d IN (0, 1)) AS current_rate
    FROM patients_shifted GROUP BY period
)
SELECT period AS week_start, n_rows, {PSI_COLUMNS},
       max({label_kl_sql("current_rate", "baseline_rate")}) AS kl_label
FROM weeks LEFT JOIN indices USING (period) GROUP BY period, n_rows
"""
