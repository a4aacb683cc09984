"""DuckDB reference queries for the feature profiles and drift metrics."""

from collections.abc import Sequence

from modelward.plans.inputs_sql import VALID_SCORES, label_rate
from modelward.sources.schemas import FEATURES, MONITORED_FEATURES

PSI_BAND_SQL = """
    CASE WHEN psi < 0.1 THEN 'stable' WHEN psi <= 0.2 THEN 'moderate'
         WHEN psi > 0.2 THEN 'significant' END AS band
"""
PSI_COLUMNS = ", ".join(
    f"max(psi) FILTER (feature = '{name}') AS psi_{name}" for name in MONITORED_FEATURES
)


def cells(table: str, cols: Sequence[str], cohort: str = "0", period: str = "0") -> str:
    """Build a subquery that unpivots ``cols`` to ``cohort, period, feature, x`` rows.

    ``x`` is NULL for missing or non-finite values.
    """
    return f"""(
        SELECT cohort, period, feature, if(isfinite(raw), raw, NULL) AS x
        FROM (SELECT {cohort} AS cohort, {period} AS period, unnest({list(cols)}) AS feature,
                     unnest([{", ".join(cols)}]::DOUBLE[]) AS raw FROM {table})
    )"""


def binning_cte(baseline: str, current: str) -> str:
    """Build a WITH clause whose ``bins`` and ``indices`` CTEs compare two ``cells`` subqueries."""
    impute_clause = """REPLACE (
        coalesce(x, if(feature = 'hba1c', median(x) OVER (PARTITION BY cohort, period, feature), x))
        AS x
    )"""
    bin_counts_select = """
        SELECT cohort, period, feature, bin, low_edge, high_edge, count(*) AS n_rows,
               count(x) FILTER (coalesce(x >= low_edge - 1e-9, true)
                                AND coalesce(x < high_edge - 1e-9, true)) AS n
    """
    return f"""
    WITH earlier AS (SELECT * {impute_clause} FROM {baseline}),
    later AS (SELECT * {impute_clause} FROM {current}),
    deciles AS (
        SELECT cohort, feature, quantile_cont(x, {[step / 10 for step in range(1, 10)]}) AS edges
        FROM earlier GROUP BY ALL
    ),
    limits AS (
        SELECT cohort, feature, range::INT AS bin, if(bin = 0, NULL, edges[bin]) AS low_edge,
               edges[bin + 1] AS high_edge
        FROM deciles, range(10)
    ),
    b AS ({bin_counts_select} FROM earlier JOIN limits USING (cohort, feature) GROUP BY ALL),
    c AS ({bin_counts_select} FROM later JOIN limits USING (cohort, feature) GROUP BY ALL),
    bins AS (
        SELECT cohort, c.period, feature, bin, b.low_edge, b.high_edge,
               coalesce(b.low_edge, b.high_edge) IS NOT NULL AS has_values,
               b.n_rows AS baseline_rows, b.n AS n_baseline, b.n / b.n_rows AS p,
               c.n_rows AS current_rows, coalesce(c.n, 0) AS n_current, c.n / c.n_rows AS q
        FROM b LEFT JOIN c USING (cohort, feature, bin)
    ),
    indices AS (
        SELECT cohort, period, feature, baseline_rows AS n_baseline, current_rows AS n_current,
               sum((greatest(q, 1e-6) - greatest(p, 1e-6))
                   * ln(greatest(q, 1e-6) / greatest(p, 1e-6))) FILTER (has_values) AS psi
        FROM bins WHERE current_rows > 0 GROUP BY ALL
    )
    """


def label_kl_sql(current: str, baseline: str) -> str:
    """Build SQL for the Bernoulli KL divergence of the current rate from the baseline rate."""
    p, q = (f"least(greatest({rate}, 1e-9), 1 - 1e-9)" for rate in (current, baseline))
    divergence = f"{p} * ln({p} / {q}) + (1 - {p}) * ln((1 - {p}) / (1 - {q}))"
    return f"if({current} + {baseline} IS NULL, NULL, {divergence})"


_MONITORED_BINS_CTE = binning_cte(
    cells("patients", MONITORED_FEATURES), cells("patients_shifted", MONITORED_FEATURES)
)

DRIFT_REPORT = f"""
{_MONITORED_BINS_CTE}
SELECT by_feature.*, {label_kl_sql("s", "b")} AS kl_label, b AS baseline_positive_rate,
       s AS shifted_positive_rate
FROM (SELECT {PSI_COLUMNS} FROM indices) by_feature,
     (SELECT {label_rate("patients")} AS b, {label_rate("patients_shifted")} AS s)
"""

SNAPSHOT_FEATURE_PROFILE = f"""
WITH observed AS (
    {cells("patients", FEATURES, "'baseline'")}
    UNION ALL {cells("patients_shifted", FEATURES, "'shifted'")}
),
listed AS (FROM unnest(['baseline', 'shifted']) a(cohort), unnest({list(FEATURES)}) b(feature))
SELECT cohort AS snapshot, feature, count(period) AS n_rows, n_rows - count(x) AS n_missing,
       median(x) AS median_value, avg(x) AS mean_value, stddev_pop(x) AS deviation,
       min(x) AS min_value, max(x) AS max_value
FROM listed LEFT JOIN observed USING (cohort, feature) GROUP BY cohort, feature
"""

DRIFT_HISTOGRAMS = f"""
{_MONITORED_BINS_CTE}
SELECT feature, bin, low_edge, high_edge, n_baseline, n_current, p AS baseline_share,
       q AS current_share
FROM bins WHERE has_values
"""

FEATURE_PSI_BANDS = f"""
{binning_cte(cells("patients", FEATURES), cells("patients_shifted", FEATURES))}
SELECT feature, psi, {PSI_BAND_SQL}
FROM unnest({list(FEATURES)}) a(feature) LEFT JOIN indices USING (feature)
"""

SITE_FEATURE_DRIFT = f"""
{binning_cte(cells("patients", MONITORED_FEATURES, "site_id"), cells("patients_shifted", MONITORED_FEATURES, "site_id"))}
SELECT cohort AS site_id, feature, n_baseline, n_current, psi, {PSI_BAND_SQL} FROM indices
"""

SITE_LABEL_DRIFT = f"""
WITH baseline AS (
    SELECT site_id, count(*) AS n, avg(readmitted_30d) AS baseline_rate
    FROM patients WHERE readmitted_30d IN (0, 1) GROUP BY ALL
),
monthly AS (
    SELECT site_id, date_trunc('month', discharged_at)::DATE AS month_start, count(*) AS n_current,
           avg(readmitted_30d) AS current_rate
    FROM patients_shifted WHERE readmitted_30d IN (0, 1) GROUP BY ALL
)
SELECT m.site_id, month_start, coalesce(n, 0) AS n_baseline, n_current, baseline_rate, current_rate,
       {label_kl_sql("current_rate", "baseline_rate")} AS kl_label
FROM monthly m LEFT JOIN baseline b ON m.site_id IS NOT DISTINCT FROM b.site_id
"""

_WEEKLY_SCORES = f"""(
    SELECT *, date_trunc('week', scored_at)::DATE AS week_start,
           week_start - min(week_start) OVER (PARTITION BY model_name) AS days_in
    FROM {VALID_SCORES}
)"""
_EARLY_SCORES = cells(f"{_WEEKLY_SCORES} WHERE days_in < 28", ["y_score"], "model_name")
_LATE_SCORES = cells(
    f"{_WEEKLY_SCORES} WHERE days_in >= 28", ["y_score"], "model_name", "week_start"
)

SCORE_DRIFT = f"""
{binning_cte(_EARLY_SCORES, _LATE_SCORES)}
SELECT cohort AS model_name, period AS week_start, n_baseline, n_current, psi, {PSI_BAND_SQL} FROM indices
"""

_FRACTIONS = "[0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]::DOUBLE[]"
_QUANTILE_COLUMNS = (
    f"feature, count(x) AS n, quantile_cont(x, {_FRACTIONS}) AS quantiles"
)

FEATURE_QUANTILE_SHIFT = f"""
WITH b AS (SELECT {_QUANTILE_COLUMNS} FROM {cells("patients", FEATURES)} GROUP BY feature),
c AS (SELECT {_QUANTILE_COLUMNS} FROM {cells("patients_shifted", FEATURES)} GROUP BY feature),
levels AS (
    SELECT feature, unnest({_FRACTIONS}) AS fraction, generate_subscripts({_FRACTIONS}, 1) AS place
    FROM (SELECT unnest({list(FEATURES)}) AS feature)
)
SELECT feature, fraction, coalesce(b.n, 0) AS n_baseline, coalesce(c.n, 0) AS n_current,
       b.quantiles[place] AS baseline_value, c.quantiles[place] AS current_value,
       current_value - baseline_value AS shift
FROM levels LEFT JOIN b USING (feature) LEFT JOIN c USING (feature)
"""
