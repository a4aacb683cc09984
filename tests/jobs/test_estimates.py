"""Check that approximate jobs stay within their documented error bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from modelward.plans import drift, evaluation, latency, scoring
from modelward.plans.inputs_sql import LABELED_SCORES, VALID_TIMINGS
from modelward.sources.schemas import FEATURES
from modelward.streaming.retrieval import stream_latency_monitor
from tests.support import brute_force as plain
from tests.support.compare import assert_same_rows, collect_rows


def test_approx_roc_auc_is_within_tolerance(case):
    scores = pd.DataFrame(case.sql(LABELED_SCORES))
    monthly = scores.assign(period=scores.scored_at.dt.strftime("%Y-%m"))
    groups = pd.concat([monthly, scores.assign(period="all")]).groupby(
        ["model_name", "period"]
    )
    expected = [
        {
            "model_name": model,
            "period": period,
            "n_positive": int(rows.y_true.sum()),
            "n_negative": int((1 - rows.y_true).sum()),
            **plain.compute_metrics(rows.y_true, rows.y_score, "roc_auc"),
        }
        for (model, period), rows in groups
    ]
    assert_same_rows(case.run(evaluation.approx_roc_auc), expected, 0.0007)


def test_bootstrap_standard_errors_match_closed_form_estimates(case):
    expected = {}
    for model, rows in pd.DataFrame(case.sql(LABELED_SCORES)).groupby("model_name"):
        wins = plain.pairwise_win_matrix(
            rows.y_true.to_numpy(), rows.y_score.to_numpy()
        )
        if min(wins.shape) >= 30:
            squared_errors = (rows.y_score - rows.y_true) ** 2
            auc_variance = sum(
                win_rates.var() / len(win_rates)
                for win_rates in (wins.mean(0), wins.mean(1))
            )
            expected[model] = (
                len(rows),
                pytest.approx(wins.mean()),
                pytest.approx(squared_errors.mean()),
                pytest.approx(math.sqrt(auc_variance), rel=0.2),
                pytest.approx(squared_errors.sem(), rel=0.2),
            )
    result = case.run(evaluation.bootstrap_metric_errors).collect()
    assert {row[0]: row[1:] for row in result} == expected


def test_approx_feature_drift_deciles_and_psi(case):
    baseline = case.frame("patients")
    current = case.frame("patients_shifted")
    values = {
        name: plain.replace_inf_with_nan(baseline[name]).dropna() for name in FEATURES
    }
    result = case.run(drift.approx_feature_drift).collect()
    assert {row.feature for row in result} == {
        name for name in FEATURES if len(values[name])
    }
    for feature, n_values, edges, psi, _ in result:
        assert (
            n_values == len(values[feature])
            and len(edges) == 9
            and edges == sorted(edges)
        )
        for decile, edge in enumerate(edges, start=1):
            assert (values[feature] < edge).sum() <= (
                decile / 10 + 0.001
            ) * n_values + 1
            assert (values[feature] <= edge).sum() >= (
                decile / 10 - 0.001
            ) * n_values - 1
        assert psi == pytest.approx(
            plain.psi(baseline[feature], current[feature], edges)
        )


def get_latencies_by_period(case, period_expr: str) -> dict[tuple, list[float]]:
    query = f"""
        SELECT backend, {period_expr} AS period, list(ms_per_query ORDER BY ms_per_query) AS times
        FROM {VALID_TIMINGS} GROUP BY ALL
    """
    return {(row["backend"], row["period"]): row["times"] for row in case.sql(query)}


def assert_approx_quantile(
    estimate: float, sorted_values: list[float], quantile: float, slack: float
) -> None:
    last_index = len(sorted_values) - 1
    assert sorted_values[math.floor((quantile - slack) * last_index)] <= estimate
    assert estimate <= sorted_values[math.ceil((quantile + slack) * last_index)]


def test_monthly_latency_percentiles(case):
    expected = get_latencies_by_period(case, "date_trunc('month', started_at)::DATE")
    result = case.run(latency.approx_latency_percentiles).collect()
    for backend, month, n_batches, *estimates in result:
        latencies = expected.pop((backend, month))
        assert n_batches == len(latencies)
        for estimate, quantile in zip(estimates, (0.5, 0.95, 0.99), strict=True):
            assert_approx_quantile(estimate, latencies, quantile, 0.002)
    assert not expected


def test_hourly_latency_stream(case):
    expected = get_latencies_by_period(case, "date_trunc('hour', started_at)")
    for row in collect_rows(case.run(stream_latency_monitor)):
        latencies = expected.pop((row["backend"], row["hour_start"]))
        assert (row["n_batches"], row["max_ms_per_query"]) == (
            len(latencies),
            latencies[-1],
        )
        assert row["avg_ms_per_query"] == pytest.approx(np.mean(latencies))
        assert_approx_quantile(row["p95_ms_per_query"], latencies, 0.95, 0.01)
    assert not expected


def test_daily_fingerprints_match_iff_predictions_match(case):
    daily_rows = case.sql("""SELECT model_name, scored_at::DATE AS day,
                  list_sort(list((patient_id, y_true, round(y_score, 6))::VARCHAR)) AS held
           FROM (SELECT DISTINCT * FROM score_log) GROUP BY ALL""")
    predictions = {
        (row["model_name"], row["day"]): tuple(row["held"]) for row in daily_rows
    }
    result = case.run(scoring.prediction_fingerprints).collect()
    assert {row[:2]: row.n_rows for row in result} == {
        key: len(rows) for key, rows in predictions.items()
    }
    prediction_hash_pairs = {(predictions[row[:2]], row.sha256) for row in result}
    assert (
        len(prediction_hash_pairs)
        == len(set(predictions.values()))
        == len({row.sha256 for row in result})
    )


@pytest.mark.parametrize(
    "job",
    [
        evaluation.approx_roc_auc,
        evaluation.bootstrap_metric_errors,
        evaluation.recalibrate_scores,
        drift.approx_feature_drift,
        latency.approx_latency_percentiles,
        scoring.prediction_fingerprints,
        stream_latency_monitor,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
