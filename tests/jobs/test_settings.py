"""Test that job settings are passed through to the underlying operators."""

import json

import pytest

from modelward import cli
from modelward.operators.drift import psi
from modelward.operators.fairness import fairness_report
from modelward.plans import drift, training
from modelward.plans.inputs import read_snapshots


def test_drift_report_uses_custom_n_bins_and_eps(spark, odd_dir):
    report = drift.drift_report(spark, odd_dir, n_bins=4, eps=0.2).first()
    assert (
        report.psi_age
        == psi(*read_snapshots(spark, odd_dir, "age"), ["age"], 4, 0.2).first().psi
    )
    assert report.psi_age != drift.drift_report(spark, odd_dir).first().psi_age


def test_training_uses_custom_threshold_and_seed(spark, odd_dir):
    predictions = training.train_readmission_model(
        spark, odd_dir, threshold=0.3, seed=7
    ).toPandas()
    default_test_set = (
        training.stratified_split(spark, odd_dir).where("split = 'test'").toPandas()
    )
    assert predictions.y_pred.tolist() == (predictions.y_score >= 0.3).tolist()
    assert len(predictions) == len(default_test_set) and set(
        predictions.patient_id
    ) != set(default_test_set.patient_id)


def test_fairness_report_uses_custom_groups(spark):
    columns = "id", "y_true", "y_pred", "ward"
    df = spark.createDataFrame([(1, 1, 1, "a"), (2, 1, 0, "b")], columns)
    report = fairness_report(
        df.drop("ward"), df, "id", "ward", groups=("a", "b")
    ).first()
    assert (report.demographic_parity_diff, report.tpr_ward_a, report.tpr_ward_b) == (
        1,
        1,
        0,
    )


def test_cli_applies_known_settings_and_rejects_unknown_ones(spark, odd_dir, capsys):
    assert cli.main(["run", "retrieval_report", odd_dir, "--set", "k=7"]) == 0
    output_rows = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert (
        max(len(row["top_doc_ids"]) for row in output_rows) == 7
        and "recall_at_7" in output_rows[0]
    )
    with pytest.raises(SystemExit):
        cli.main(["run", "retrieval_report", odd_dir, "--set", "depth=7"])
