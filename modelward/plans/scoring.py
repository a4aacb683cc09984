"""Jobs that score with saved models, export and fingerprint predictions, and update labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelward.functions.measures import THRESHOLD
from modelward.operators.classifier import train_predict
from modelward.operators.fairness import GAP_COLUMNS, metrics_with_gaps
from modelward.operators.fingerprints import fingerprint, model_digest
from modelward.operators.joins import union_by_name
from modelward.operators.outcomes import (
    with_label_status,
    merge_labels,
    reported_labels,
    snapshot_labels,
)
from modelward.operators.score_log import get_latest_scores, filter_valid_scores
from modelward.operators.scoring import apply_threshold, score
from modelward.operators.split import labelled
from modelward.plans.inputs import read_patients, score_log
from modelward.sources.schemas import (
    FEATURES,
    LABEL,
    MODEL_NAME,
    PREDICTION_SCHEMA,
    PROTECTED_ATTRIBUTE,
)
from modelward.sources.sinks import (
    to_saved_model_schema,
    load_model,
    write_csv,
    write_report,
    write_table,
)
from modelward.sources.tables import read_table
from modelward.sources.versioned_table import VersionedTable
from modelward.workspace import resolve_output_folder

__all__ = [
    "score_with_saved_models",
    "score_with_published_model",
    "saved_model_audit",
    "export_predictions_csv",
    "prediction_fingerprints",
    "merge_late_outcomes",
]


def score_with_saved_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Score production patients with each saved model. Writes ``scores``, partitioned by model."""
    folder = resolve_output_folder(spark, output_dir, "score_with_saved_models")
    patients = read_table(
        spark, data_dir, "patients_shifted", ["patient_id", *FEATURES]
    )
    scored = score(
        patients, read_table(spark, data_dir, "saved_models"), FEATURES, ["model_name"]
    )
    scored = apply_threshold(scored, threshold=threshold)
    scores = scored.select("model_name", "patient_id", "y_score", "y_pred")
    return write_table(scores, f"{folder}/scores", partition_by=["model_name"])


def score_with_published_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Score every production patient with the latest committed model in ``model_dir``.

    If ``model_dir`` is omitted, the classifier is first trained on the baseline training split and
    published as a new version of ``model``, along with its ``model_digest``. Writes ``scores``.
    """
    folder = resolve_output_folder(spark, output_dir, "score_with_published_model")
    if model_dir is None:
        model_dir = f"{folder}/model"
        baseline = read_patients(spark, data_dir, "patients")
        params = train_predict(baseline, "patient_id", FEATURES, LABEL).params
        VersionedTable(spark, model_dir).replace(
            to_saved_model_schema(params, MODEL_NAME)
        )
        write_report(
            model_digest(load_model(spark, model_dir)), f"{folder}/model_digest"
        )
    model = load_model(spark, model_dir)
    patients = read_table(
        spark, data_dir, "patients_shifted", ["patient_id", *FEATURES]
    )
    scored = apply_threshold(score(patients, model, FEATURES), threshold=threshold)
    digest_col = F.lit(model_digest(model).first().sha256).alias("model_sha256")
    return write_table(
        scored.select("patient_id", "y_score", "y_pred", digest_col), f"{folder}/scores"
    )


def saved_model_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accuracy and fairness of all saved models on labelled production patients."""
    patients = labelled(read_patients(spark, data_dir, "patients_shifted"), LABEL)
    scored = score(
        patients, read_table(spark, data_dir, "saved_models"), FEATURES, ["model_name"]
    )
    metrics = metrics_with_gaps(
        scored.withColumnRenamed(LABEL, "y_true"), PROTECTED_ATTRIBUTE, ["model_name"]
    )
    return metrics.select(
        "model_name", "n_rows", "roc_auc", "f1", "brier", *GAP_COLUMNS
    )


def export_predictions_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each deployed model's latest predictions and return the exported records.

    Writes ``predictions`` as CSV, partitioned by model and sorted by patient id.
    """
    folder = resolve_output_folder(spark, output_dir, "export_predictions_csv")
    valid_scores = filter_valid_scores(
        score_log(spark, data_dir, "patient_id", "scored_at")
    )
    predictions = apply_threshold(get_latest_scores(valid_scores)).select(
        "model_name", *PREDICTION_SCHEMA
    )
    return write_csv(
        predictions, f"{folder}/predictions", ["patient_id"], ["model_name"]
    )


def prediction_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each model's daily predictions so that copies can be compared without moving rows."""
    scores = score_log(spark, data_dir, "patient_id", "scored_at").distinct()
    dated_scores = scores.selectExpr("*", "date(scored_at) AS score_date")
    return fingerprint(
        dated_scores,
        ["patient_id", "y_true", "y_score"],
        by=["model_name", "score_date"],
    )


def merge_late_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert late and corrected outcomes into the production labels, with a change status per row.

    Maintains the versioned table ``labels``, initialized from the production snapshot. Each run
    merges the current snapshot and reports with the reports already applied to the table.
    """
    folder = resolve_output_folder(spark, output_dir, "merge_late_outcomes")
    labels = VersionedTable(spark, f"{folder}/labels")
    snapshot = read_table(spark, data_dir, "patients_shifted", ["patient_id", LABEL])
    snapshot = snapshot_labels(snapshot, "patient_id", LABEL)
    if labels.next_version == 0:
        labels.replace(snapshot)
    columns = ["patient_id", LABEL, "reported_at", "report_id"]
    applied_reports = labels.read().filter("report_id IS NOT NULL").select(columns)
    reports = union_by_name(
        applied_reports, read_table(spark, data_dir, "outcome_reports", columns)
    )
    candidate_labels = union_by_name(
        snapshot, reported_labels(reports, "patient_id", LABEL)
    )
    labels.replace(merge_labels(candidate_labels, "patient_id", LABEL))
    return with_label_status(labels.read(), "patient_id", LABEL)
