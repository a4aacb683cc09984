"""Test model training jobs against a NumPy reference fit of the same objective."""

import numpy as np
import pandas as pd
import pytest

from modelward.plans import drift, evaluation, training
from modelward.plans.drift_sql import DRIFT_REPORT
from modelward.plans.inputs_sql import LABELED_SCORES
from modelward.plans.training_sql import STRATIFIED_SPLIT
from modelward.sources.schemas import FEATURES, LABEL, MONITORED_FEATURES, TABLE_SCHEMAS
from modelward.sources.sinks import load_model
from modelward.sources.versioned_table import VersionedTable
from tests.support import brute_force as plain
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.datasets import JobContext, generate_edge_case_tables, write_tables
from tests.support.outputs import read_csv_records, read_json_records

FIT_TOLERANCE = 1e-6


@pytest.fixture(scope="module")
def parts(case):
    rows = case.frame("patients").merge(pd.DataFrame(case.sql(STRATIFIED_SPLIT)))
    return rows[rows.split == "train"], rows[rows.split == "test"]


def test_holdout_predictions_and_artefacts(case, parts, tmp_path):
    train, test = parts
    scores = plain.fit(train).predict(test)
    expected = [
        {
            "patient_id": patient_id,
            "y_true": label,
            "y_score": score,
            "y_pred": int(score >= 0.5),
        }
        for patient_id, label, score in zip(test.patient_id, test[LABEL], scores)
    ]
    assert_same_rows(
        case.run(training.train_readmission_model, tmp_path), expected, FIT_TOLERANCE
    )

    exported = read_csv_records(tmp_path / "predictions")
    assert [int(row["patient_id"]) for row in exported] == sorted(test.patient_id)
    assert list(exported[0]) == ["patient_id", "y_true", "y_score", "y_pred"]
    assert load_model(case.spark, f"{tmp_path}/model").count() == len(FEATURES) + 1
    assert read_json_records(tmp_path / "metrics")[0]["n_test"] == len(test)


def test_metrics_report(case, parts, tmp_path):
    train, test = parts
    metric_names = "roc_auc", "f1", "brier", "confusion_matrix"
    expected = plain.compute_metrics(
        test[LABEL], plain.fit(train).predict(test), *metric_names
    )
    report = case.run(training.model_metrics_report, tmp_path)
    split_sizes = {"n_train": len(train), "n_test": len(test)}
    assert_same_rows(
        report.drop("model_sha256"), [expected | split_sizes], FIT_TOLERANCE
    )
    assert read_json_records(tmp_path / "metrics") == collect_rows(report)
    assert len(bytes.fromhex(report.head().model_sha256)) == 32


def test_fairness_audit(case, parts):
    train, test = parts
    expected = plain.fairness(test, plain.fit(train).predict(test))
    assert_same_rows(case.run(training.fairness_audit), [expected])


def test_final_parameters(case):
    model = plain.fit(case.frame("patients"))
    terms = [*zip(FEATURES, *model), ("intercept", 0.0, 0.0, 1.0, model.weights[-1])]
    expected = [
        dict(zip(list(TABLE_SCHEMAS["saved_models"])[1:], term)) for term in terms
    ]
    assert_same_rows(case.run(training.final_model_parameters), expected, FIT_TOLERANCE)


def test_class_weight_comparison(case, parts):
    train, test = parts
    metric_names = "roc_auc", "f1", "brier", "positive_rate", "max_score"
    expected = [
        {"class_weight": class_weight}
        | plain.compute_metrics(
            test[LABEL],
            plain.fit(train, balanced=balanced).predict(test),
            *metric_names,
        )
        for class_weight, balanced in (("balanced", True), ("none", False))
    ]
    assert_same_rows(
        case.run(training.class_weight_comparison), expected, FIT_TOLERANCE
    )


def test_regularization_sweep(case, parts):
    train, test = parts
    models = {
        exponent: plain.fit(train, C=10.0**exponent) for exponent in (-6, -4, -2, 0, 2)
    }
    expected = [
        {"c_exponent": exponent, "coefficient_norm": np.linalg.norm(model.weights[:-1])}
        | plain.compute_metrics(test[LABEL], model.predict(test), "roc_auc", "brier")
        for exponent, model in models.items()
    ]
    assert_same_rows(case.run(training.regularization_sweep), expected, FIT_TOLERANCE)


def test_feature_ablation(case, parts):
    train, test = parts
    expected = []
    for dropped in ("none", *FEATURES):
        scores = plain.fit(
            train, [name for name in FEATURES if name != dropped]
        ).predict(test)
        parity_diff = plain.fairness(test, scores)["demographic_parity_diff"]
        metrics = plain.compute_metrics(test[LABEL], scores, "roc_auc", "brier")
        expected.append(
            {"dropped": dropped, **metrics, "demographic_parity_diff": parity_diff}
        )
    assert_same_rows(case.run(training.feature_ablation), expected, FIT_TOLERANCE)


def test_cross_validation(case):
    rows = plain.sort_by_digest(case.frame("patients"))
    folds = rows.groupby(LABEL).cumcount() % 5
    expected = []
    for fold in range(5):
        train = rows[folds != fold]
        test = rows[folds == fold]
        scores = plain.fit(train).predict(test)
        metrics = plain.compute_metrics(test[LABEL], scores, "roc_auc", "f1", "brier")
        expected.append(
            {"fold": fold, "n_train": len(train), "n_test": len(test), **metrics}
        )
    assert_same_rows(case.run(training.cross_validation), expected, FIT_TOLERANCE)


def test_site_models(case):
    baseline = plain.sort_by_digest(case.frame("patients"))
    expected = []
    for site_id, production in case.frame("patients_shifted").groupby(
        "site_id", dropna=False
    ):
        train = baseline[baseline.site_id == site_id]
        has_model = train[LABEL].nunique() == 2
        scores = (
            plain.fit(train).predict(production)
            if has_model
            else [None] * len(production)
        )
        site_fields = {
            "site_id": None if pd.isna(site_id) else int(site_id),
            "n_train": len(train) if has_model else None,
        }
        expected += [
            {"patient_id": patient_id, **site_fields, "y_score": score}
            for patient_id, score in zip(production.patient_id, scores)
        ]
    assert_same_rows(case.run(training.site_models), expected, FIT_TOLERANCE)


def test_decay_by_month(case, parts):
    train, test = parts
    model = plain.fit(train)
    production = plain.sort_by_digest(case.frame("patients_shifted"))
    periods = [
        ("test", test),
        *production.groupby(production.discharged_at.dt.strftime("%Y-%m")),
    ]
    metric_names = "n_rows", "label_rate", "mean_score", "roc_auc", "brier"
    expected = [
        {"period": period}
        | plain.compute_metrics(rows[LABEL], model.predict(rows), *metric_names)
        for period, rows in periods
    ]
    assert_same_rows(case.run(training.model_decay_by_month), expected, FIT_TOLERANCE)


def test_drift_classifier(case):
    datasets = (case.frame(name) for name in ("patients", "patients_shifted"))
    rows = pd.concat(
        df[list(FEATURES)].astype(float).assign(**{LABEL: label})
        for label, df in enumerate(datasets)
    )
    model = plain.fit(rows)
    metrics = plain.compute_metrics(rows[LABEL], model.predict(rows), "roc_auc")
    expected = [
        {"feature": name, "coefficient": weight, **metrics}
        for name, weight in zip(FEATURES, model.weights)
    ]
    assert_same_rows(case.run(drift.drift_classifier), expected, FIT_TOLERANCE)


def test_retraining_selects_table_by_max_psi(case, tmp_path):
    (report,) = case.sql(DRIFT_REPORT)
    max_psi = max(report[f"psi_{name}"] for name in MONITORED_FEATURES)
    table = "patients_shifted" if max_psi > 0.2 else "patients"
    expected = [
        {"term": term, "coefficient": weight, "max_psi": max_psi, "trained_on": table}
        for term, weight in zip(
            (*FEATURES, "intercept"), plain.fit(case.frame(table)).weights
        )
    ]
    assert_same_rows(
        case.run(drift.retrain_on_drift, tmp_path), expected, FIT_TOLERANCE
    )
    assert read_json_records(tmp_path / "decision")[0]["trained_on"] == table
    published_df = VersionedTable(case.spark, f"{tmp_path}/model").read()
    assert published_df.dtypes == list(TABLE_SCHEMAS["saved_models"].items())


def test_recalibration(case):
    expected = []
    for model_name, rows in pd.DataFrame(case.sql(LABELED_SCORES)).groupby(
        "model_name"
    ):
        labels = rows.y_true.to_numpy()
        clipped = rows.y_score.clip(1e-6, 1 - 1e-6).to_numpy()
        if len(set(labels)) == 2:
            logits = np.log(clipped / (1 - clipped))
            slope, intercept = plain.minimise_log_loss(
                logits, labels, np.ones(len(rows))
            )
            expected.append(
                {
                    "model_name": model_name,
                    "n_rows": len(rows),
                    "intercept": intercept,
                    "slope": slope,
                    "brier_before": ((rows.y_score - labels) ** 2).mean(),
                    "brier_after": (
                        (plain.sigmoid(intercept + slope * logits) - labels) ** 2
                    ).mean(),
                }
            )
    assert_same_rows(case.run(evaluation.recalibrate_scores), expected, FIT_TOLERANCE)


def test_model_is_independent_of_row_order_and_holdout_features(
    spark, odd_dir, tmp_path
):
    original = JobContext(spark, odd_dir)
    split_rows = original.sql(STRATIFIED_SPLIT)
    holdout_ids = {row["patient_id"] for row in split_rows if row["split"] == "test"}
    patients = [
        (row[0], 999, -5.0, *row[3:]) if row[0] in holdout_ids else row
        for row in reversed(generate_edge_case_tables()["patients"])
    ]
    modified = JobContext(spark, write_tables(tmp_path, {"patients": patients}))
    before, after = (
        case.run(training.model_metrics_report).head() for case in (original, modified)
    )
    assert before.model_sha256 == after.model_sha256
    assert before.brier != after.brier


def test_training_is_reproducible(case, parts):
    train, test = parts
    checks = {
        row.artefact: row for row in case.run(training.reproducibility_check).collect()
    }
    row_counts = {
        "split": len(train) + len(test),
        "model": len(FEATURES) + 1,
        "predictions": len(test),
    }
    assert {name: row.n_rows for name, row in checks.items()} == row_counts
    assert all(
        row.is_equal and row.first_sha256 == row.second_sha256
        for row in checks.values()
    )


@pytest.mark.parametrize("kept_labels", [(0,), ()])
def test_training_requires_both_classes(spark, tmp_path, kept_labels):
    patients = [
        row for row in generate_edge_case_tables()["patients"] if row[-2] in kept_labels
    ]
    with pytest.raises(ValueError, match="needs both classes"):
        training.train_readmission_model(
            spark, write_tables(tmp_path, {"patients": patients})
        )
