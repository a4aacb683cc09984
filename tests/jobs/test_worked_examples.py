"""Test jobs against hand-computed results for a synthetic score log.

The log includes tied scores, an empty cohort and a model with only one label class:

    patient  smoker  sex  site  outcome  model a  model b
       1        0     0     1      1       0.9      0.4
       2        0     1     1      0       0.6
       3        1     0     2      1       0.6      0.7
       4        1     0     2      1       0.3
       5        1     9     3      0       0.2
"""

from datetime import date, datetime, timedelta
from math import log

import pytest

from modelward.plans import drift, evaluation, fairness, retrieval
from tests.support.datasets import write_tables

MONDAY = datetime(2024, 1, 1)
PATIENTS = [
    (1, 0, 0, 1, 1),
    (2, 0, 1, 1, 0),
    (3, 1, 0, 2, 1),
    (4, 1, 0, 2, 1),
    (5, 1, 9, 3, 0),
]


def make_patient(
    patient_id: int, smoker: int, sex: int, site_id: int | None, label: int | None
) -> tuple:
    return patient_id, 50, 25.0, 120, 80, 5.0, 0, smoker, sex, 0.5, 100, label, site_id


def scoring(
    score_id: int, model_name: str, patient_id: int, score: float, week: int = 0
) -> tuple:
    *_, site_id, label = PATIENTS[patient_id - 1] if patient_id <= 5 else (None, None)
    timestamp = MONDAY + timedelta(weeks=week)
    return score_id, model_name, patient_id, site_id, label, score, timestamp, timestamp


def vector(*values: float) -> list[float]:
    return [*values, *[0.0] * (384 - len(values))]


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    log_rows = [
        scoring(1, "a", 1, 0.9),
        scoring(2, "a", 2, 0.6),
        scoring(3, "a", 3, 0.6, week=3),
        scoring(4, "a", 4, 0.3, week=4),
        scoring(5, "a", 5, 0.2, week=4),
        scoring(6, "b", 1, 0.4),
        scoring(7, "b", 3, 0.7),
        # A duplicate row, an out-of-range score, and a score with no label yet.
        scoring(2, "a", 2, 0.6),
        scoring(8, "a", 1, 60.0),
        scoring(9, "b", 6, 0.5),
    ]
    null_site_rows = [(7, 0, 0, None, 1), (8, 0, 0, None, None)]
    baseline = [
        (11, 0, 0, 1, 1),
        (12, 0, 0, 1, 0),
        (13, 0, 0, None, 1),
        (14, 0, 0, None, 0),
    ]
    baseline += [(15 + n, 0, 0, 2, int(n == 0)) for n in range(4)]
    tables = {
        "score_log": log_rows,
        "patients": [make_patient(*row) for row in baseline],
        "patients_shifted": [
            (*make_patient(*row), MONDAY, MONDAY) for row in PATIENTS + null_site_rows
        ],
        "outcome_reports": [
            (*row, MONDAY, MONDAY) for row in [(1, 6, 1), (2, 6, 0), (3, 2, 1)]
        ],
        "sites": [(1, "One", "north"), (2, "Two", "south"), (3, "Three", None)],
        "doc_vectors": [
            (n, vector(x)) for n, x in enumerate([1, 0.5, 0.5, 0.5, 0.25], 1)
        ],
        "query_vectors": [(1, vector(1)), (2, vector()), (3, vector(1))],
        "qa_pairs": [
            (1, "q", "a", "1 2 5"),
            (2, "q", "a", "1 2 3 4"),
            (3, "q", "a", None),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("worked"), tables)


# Model a's baseline scores are 0.6, 0.6 and 0.9, and both later scores lie below all of them.
SCORE_PSI = sum((share - 1e-6) * log(share / 1e-6) for share in (1, 2 / 3, 1 / 3))
JANUARY = date(2024, 1, 1)

EXPECTED_ROWS_BY_JOB = {
    evaluation.roc_curve: [
        ("a", 0.2, 3, 2, 1, 1, 3 / 5),
        ("a", 0.3, 3, 1, 1, 1 / 2, 3 / 4),
        ("a", 0.6, 2, 1, 2 / 3, 1 / 2, 2 / 3),
        ("a", 0.9, 1, 0, 1 / 3, 0, 1),
        ("b", 0.4, 2, 0, 1, None, 1),
        ("b", 0.7, 1, 0, 1 / 2, None, 1),
    ],
    evaluation.best_f1_threshold: [
        ("a", 0.3, 3, 1, 0, 6 / 7, 2 / 3),
        ("b", 0.4, 2, 0, 0, 1, 2 / 3),
    ],
    evaluation.calibration_table: [
        ("a", 2, 1, 0.2, 0, 0.04 / 5),
        ("a", 3, 1, 0.3, 1, 0.49 / 5),
        ("a", 6, 2, 0.6, 0.5, 0.52 / 5),
        ("a", 9, 1, 0.9, 1, 0.01 / 5),
        ("b", 4, 1, 0.4, 1, 0.36 / 2),
        ("b", 7, 1, 0.7, 1, 0.09 / 2),
    ],
    evaluation.model_agreement: [("a", "b", 2, 1, 1, 0, 0.17 / 2, 0.45 / 2)],
    evaluation.rolling_model_auc: [
        ("a", JANUARY, 2, 1, 1, 0.37 / 2),
        ("a", date(2024, 1, 22), 3, 2, 3 / 4, 0.53 / 3),
        ("a", date(2024, 1, 29), 3, 2, 1, 0.69 / 3),
        ("b", JANUARY, 2, 2, None, 0.45 / 2),
    ],
    evaluation.corrected_model_metrics: [
        ("a", "corrected", 5, 6 / 7, 0.86 / 5, 1),
        ("a", "logged", 5, 2 / 3, 1.06 / 5, 4.5 / 6),
        ("b", "corrected", 3, 1 / 2, 0.70 / 3, 1 / 2),
        ("b", "logged", 2, 2 / 3, 0.45 / 2, None),
    ],
    fairness.attribute_fairness_gaps: [
        ("a", "district", 2, 1 / 2, 1 / 2),
        ("a", "sex", 2, 1 / 3, 2 / 3),
        ("a", "smoker", 2, 2 / 3, 1 / 2),
        ("b", "district", 2, 1, 1),
        ("b", "sex", 2, 1 / 2, 1 / 2),
        ("b", "smoker", 2, 1, 1),
    ],
    fairness.equal_opportunity_thresholds: [
        ("a", 0, 1, 0.9, 1, 1 / 2),
        ("a", 1, 2, 0.3, 1, 2 / 3),
        ("b", 0, 1, 0.4, 1, 1),
        ("b", 1, 1, 0.7, 1, 1),
    ],
    retrieval.tie_aware_recall: [
        (1, 0.5, 1, 3, 1 / 3, 2 / 3),
        (2, 0, 0, 5, 2 / 4, 3 / 4),
    ],
    drift.score_drift: [("a", date(2024, 1, 29), 3, 2, SCORE_PSI, "significant")],
    drift.site_label_drift: [
        (1, JANUARY, 2, 2, 1 / 2, 1 / 2, 0),
        (2, JANUARY, 4, 2, 1 / 4, 1, log(4)),
        (3, JANUARY, 0, 1, None, 0, None),
        (None, JANUARY, 2, 1, 1 / 2, 1, log(2)),
    ],
}


def assert_rows_approx_equal(result_df, expected: list[tuple]) -> None:
    rows = sorted(
        map(tuple, result_df.collect()), key=lambda row: [str(key) for key in row[:3]]
    )
    assert rows == [pytest.approx(row) for row in expected]


@pytest.mark.parametrize("job", EXPECTED_ROWS_BY_JOB, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(spark, worked_dir, job):
    assert_rows_approx_equal(job(spark, worked_dir), EXPECTED_ROWS_BY_JOB[job])


def test_intersectional_rates_include_empty_cohorts_and_unknown_codes(
    spark, worked_dir
):
    cohorts_df = fairness.intersectional_rates(spark, worked_dir).filter(
        "model_name = 'a'"
    )
    expected = [
        ("0", "0", 1, 1, 1, 1),
        ("0", "1", 1, 0, 1, 0),
        ("0", "all", 2, 1, 1, 1),
        ("1", "0", 2, 2, 1 / 2, 1 / 2),
        ("1", "1", 0, 0, 0, 0),
        ("1", "all", 3, 2, 1 / 3, 1 / 2),
        ("all", "0", 3, 3, 2 / 3, 2 / 3),
        ("all", "1", 1, 0, 1, 0),
        ("all", "all", 5, 3, 3 / 5, 2 / 3),
    ]
    assert_rows_approx_equal(cohorts_df.drop("model_name"), expected)


def test_threshold_sweep_treats_score_at_threshold_as_positive(spark, worked_dir):
    sweep_df = fairness.fairness_threshold_sweep(spark, worked_dir)
    result_df = sweep_df.filter(
        "model_name = 'a' AND threshold_pct IN (0, 60, 61, 91)"
    ).drop("model_name")
    expected = [
        (0, 5, 3 / 4, 0, 0),
        (60, 3, 2 / 3, 2 / 3, 1 / 2),
        (61, 1, 1 / 2, 1 / 2, 1),
    ]
    assert_rows_approx_equal(result_df, [*expected, (91, 0, 0, 0, 0)])
