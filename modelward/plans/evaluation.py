"""Jobs that evaluate the deployed models from their logged scores.

Duplicate log rows count once. Repeat scores for a patient all count unless a job says otherwise.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelward.functions.measures import logit, sigmoid
from modelward.functions.periods import format_month, week_start
from modelward.functions.sql import named
from modelward.operators import metrics
from modelward.operators.bootstrap import bootstrap_errors
from modelward.operators.classifier import group_coefficients
from modelward.operators.joins import lookup_join
from modelward.operators.logistic import LogisticConfig
from modelward.operators.ordering import top_rows
from modelward.operators.outcomes import reported_labels
from modelward.operators.score_log import (
    get_latest_scores,
    filter_labelled_scores,
    filter_valid_scores,
)
from modelward.operators.scoring import apply_threshold
from modelward.plans.inputs import read_labeled_scores, score_log
from modelward.sources.schemas import LABEL
from modelward.sources.sinks import write_table
from modelward.sources.tables import read_table
from modelward.workspace import checkpoint, resolve_output_folder

__all__ = [
    "logged_model_metrics",
    "corrected_model_metrics",
    "rolling_model_auc",
    "roc_curve",
    "best_f1_threshold",
    "calibration_table",
    "recalibrate_scores",
    "model_agreement",
    "top_risk_patients",
    "approx_roc_auc",
    "bootstrap_metric_errors",
]

BY_MODEL = ("model_name",)
TRAILING_WEEKS = 4
FOLLOW_UP_CAPACITY = 20
MIN_ROWS_PER_LABEL = 30


def logged_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, F1, Brier score and exact ROC-AUC over all scores."""
    model_metrics = metrics.classification_metrics(
        read_labeled_scores(spark, data_dir), BY_MODEL
    )
    return model_metrics.select(
        "model_name", "n_rows", "tn", "fp", "fn", "tp", "f1", "brier", "roc_auc"
    )


def corrected_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's metrics before and after applying late-arriving outcomes.

    Two rows per model: ``labels`` 'logged' uses the outcomes known at scoring time, and 'corrected'
    backfills or overrides them with each patient's latest outcome report.
    """
    columns = ["patient_id", LABEL, "reported_at", "report_id"]
    reports = read_table(spark, data_dir, "outcome_reports", columns)
    outcomes = checkpoint(
        reported_labels(reports, "patient_id", LABEL).select("patient_id", LABEL)
    )
    valid_scores = filter_valid_scores(score_log(spark, data_dir, "patient_id"))
    stack_expr = f"stack(2, 'logged', y_true, 'corrected', coalesce({LABEL}, y_true)) AS (labels, y_true)"
    scores = (
        lookup_join(
            valid_scores.distinct(),
            outcomes,
            ["patient_id"],
            "left",
            key_source=valid_scores,
        )
        .selectExpr("model_name", "y_score", stack_expr)
        .filter("y_true IN (0, 1)")
    )
    model_metrics = metrics.classification_metrics(scores, ["model_name", "labels"])
    return model_metrics.select(
        "model_name", "labels", "n_rows", "f1", "brier", "roc_auc"
    )


def rolling_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC-AUC and Brier score over a trailing four-week window for each active week."""
    scores = read_labeled_scores(spark, data_dir, "scored_at").withColumn(
        "week", week_start("scored_at")
    )
    week_offset_expr = f"explode(sequence(0, {TRAILING_WEEKS - 1})) AS age"
    windowed_scores = scores.selectExpr("*", week_offset_expr).selectExpr(
        "model_name",
        "date_add(week, 7 * age) AS week_start",
        "age",
        "y_true",
        "y_score",
    )
    window_metrics = metrics.classification_metrics(
        windowed_scores,
        ["model_name", "week_start"],
        counts={"n_fresh": "count_if(age = 0)"},
    )
    return window_metrics.filter("n_fresh > 0").selectExpr(
        "model_name",
        "week_start",
        "n_rows",
        "positives AS n_positive",
        "roc_auc",
        "brier",
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC and precision-recall curves, with one point per distinct score."""
    return metrics.roc_points(read_labeled_scores(spark, data_dir), BY_MODEL)


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximises each model's F1, and include the F1 at 0.5 to compare."""
    best_thresholds = metrics.best_f1(read_labeled_scores(spark, data_dir), BY_MODEL)
    return best_thresholds.withColumnRenamed("f1_at_default", "f1_at_half")


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed rates in ten score bins, to break down each Brier score."""
    return metrics.calibration_bins(read_labeled_scores(spark, data_dir), BY_MODEL)


def recalibrate_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply Platt scaling to each model's log-odds and report the Brier score before and after.

    Writes the intercepts and slopes to ``corrections``.
    """
    folder = resolve_output_folder(spark, output_dir, "recalibrate_scores")
    scores = checkpoint(read_labeled_scores(spark, data_dir).drop("score_id"))
    scores = scores.withColumn("log_odds", logit("y_score"))
    coefficients = group_coefficients(
        scores, "model_name", ["log_odds"], "y_true", LogisticConfig(None)
    )
    corrections = coefficients.groupBy("model_name").agg(
        *named(
            intercept="max(coefficient) FILTER (WHERE term = 'intercept')",
            slope="max(coefficient) FILTER (WHERE term = 'log_odds')",
        )
    )
    return (
        lookup_join(scores, write_table(corrections, f"{folder}/corrections"), BY_MODEL)
        .withColumn("corrected", sigmoid("intercept + slope * log_odds"))
        .groupBy("model_name")
        .agg(
            *named(
                n_rows="count(*)",
                intercept="max(intercept)",
                slope="max(slope)",
                brier_before=f"avg({metrics.SQUARED_ERROR})",
                brier_after="avg(pow(corrected - y_true, 2))",
            )
        )
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on their latest labelled scores for the patients both scored."""
    labelled_scores = filter_labelled_scores(
        score_log(spark, data_dir, "patient_id", "scored_at")
    )
    predictions = apply_threshold(get_latest_scores(labelled_scores))
    agreement = metrics.pairwise_agreement(predictions, "model_name", "patient_id")
    return agreement.withColumnRenamed("n_shared", "n_patients")


def top_risk_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 patients per model and site, ranked by their latest score."""
    valid_scores = filter_valid_scores(
        score_log(spark, data_dir, "patient_id", "site_id", "scored_at")
    )
    ranked = top_rows(
        get_latest_scores(valid_scores),
        ["model_name", "site_id"],
        [F.desc("y_score"), "patient_id"],
        FOLLOW_UP_CAPACITY,
        "risk_rank",
    )
    return ranked.select("model_name", "site_id", "risk_rank", "patient_id", "y_score")


def approx_roc_auc(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each model's monthly and overall ROC-AUC to within 0.001 from compact summaries.

    Writes ``summaries`` per model and month; the result is computed from that table alone.
    """
    folder = resolve_output_folder(spark, output_dir, "approx_roc_auc")
    scores = read_labeled_scores(spark, data_dir, "scored_at").withColumn(
        "month", format_month("scored_at")
    )
    summaries = metrics.score_summaries(scores, ["model_name", "month"])
    period_summaries = write_table(summaries, f"{folder}/summaries").withColumn(
        "period", F.expr("explode(array(month, 'all'))")
    )
    return metrics.auc_from_summaries(period_summaries, ["model_name", "period"])


def bootstrap_metric_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate standard errors of each model's ROC-AUC and Brier score from 200 bootstrap samples.

    Models with fewer than 30 rows of either label are excluded, as their estimates are unreliable.
    """
    standard_errors = bootstrap_errors(read_labeled_scores(spark, data_dir), BY_MODEL)
    return standard_errors.filter(
        f"least(n_positive, n_negative) >= {MIN_ROWS_PER_LABEL}"
    ).selectExpr(
        "model_name",
        "n_positive + n_negative AS n_rows",
        "roc_auc",
        "brier",
        "auc_se",
        "brier_se",
    )
