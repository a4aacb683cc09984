"""Jobs that audit the deployed models' logged scores for group fairness."""

from pyspark.sql import DataFrame, SparkSession

from modelward.functions.sql import named
from modelward.operators import fairness
from modelward.operators.fairness import BINARY_GROUPS, GAP_COLUMNS
from modelward.operators.joins import lookup_join, union_by_name
from modelward.operators.scoring import apply_threshold
from modelward.plans.inputs import read_scores_with_attributes, read_snapshots
from modelward.sources.schemas import LABEL, PROTECTED_ATTRIBUTE
from modelward.sources.sinks import write_report
from modelward.sources.tables import read_table
from modelward.workspace import resolve_output_folder

__all__ = [
    "logged_fairness_report",
    "cohort_label_rates",
    "intersectional_rates",
    "attribute_fairness_gaps",
    "fairness_threshold_sweep",
    "equal_opportunity_thresholds",
    "site_scorecard",
]

BY_MODEL = ("model_name",)
BINARY_ATTRIBUTE_GROUPS = {"smoker": BINARY_GROUPS, "sex": BINARY_GROUPS}
TARGET_RECALL = 0.8


def logged_fairness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's demographic parity and equal opportunity gaps by smoker status."""
    predictions = apply_threshold(
        read_scores_with_attributes(spark, data_dir, [PROTECTED_ATTRIBUTE])
    )
    return fairness.fairness_gaps(predictions, PROTECTED_ATTRIBUTE, by=BY_MODEL)


def cohort_label_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute patient counts and readmission base rates per smoker and sex cohort."""
    baseline, shifted = read_snapshots(spark, data_dir, *BINARY_ATTRIBUTE_GROUPS, LABEL)
    cohorts = union_by_name(
        baseline.selectExpr("*", "'baseline' AS snapshot"),
        shifted.selectExpr("*", "'shifted' AS snapshot"),
    ).unpivot(
        ["snapshot", LABEL], list(BINARY_ATTRIBUTE_GROUPS), "attribute", "group_value"
    )
    counts = fairness.cohort_counts(
        cohorts, "group_value", LABEL, by=["snapshot", "attribute"]
    )
    return counts.withColumnRenamed("positive_rate", "label_rate")


def intersectional_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's rates for every combination of smoker and sex, with subtotals."""
    predictions = apply_threshold(
        read_scores_with_attributes(spark, data_dir, list(BINARY_ATTRIBUTE_GROUPS))
    )
    return fairness.intersection_rates(predictions, BINARY_ATTRIBUTE_GROUPS, BY_MODEL)


def attribute_fairness_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's fairness gaps by smoker, by sex and across the districts it serves."""
    scores = read_scores_with_attributes(
        spark, data_dir, list(BINARY_ATTRIBUTE_GROUPS), "site_id"
    )
    districts = read_table(spark, data_dir, "sites", ["site_id", "district"])
    predictions = apply_threshold(lookup_join(scores, districts, ["site_id"], "left"))
    return fairness.attribute_gaps(
        predictions, {**BINARY_ATTRIBUTE_GROUPS, "district": None}, BY_MODEL
    )


def fairness_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's F1 and both fairness gaps at thresholds from 0 to 1."""
    scores = read_scores_with_attributes(spark, data_dir, [PROTECTED_ATTRIBUTE])
    sweep = fairness.threshold_sweep(scores, PROTECTED_ATTRIBUTE, BY_MODEL)
    return sweep.withColumnRenamed("step", "threshold_pct")


def equal_opportunity_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose a threshold per model and smoker group that achieves at least 80% recall."""
    scores = read_scores_with_attributes(spark, data_dir, [PROTECTED_ATTRIBUTE]).filter(
        f"{PROTECTED_ATTRIBUTE} IN {BINARY_GROUPS}"
    )
    return fairness.recall_thresholds(
        scores, ["model_name", PROTECTED_ATTRIBUTE], TARGET_RECALL
    )


def site_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report performance and fairness metrics per model and site.

    Scores with no matching patient are included in every metric except the fairness gaps. Writes
    ``scorecards``, one JSON record per site with its models nested.
    """
    folder = resolve_output_folder(spark, output_dir, "site_scorecard")
    metric_columns = "n_rows", "roc_auc", "f1", "brier", *GAP_COLUMNS
    scores = read_scores_with_attributes(
        spark, data_dir, [PROTECTED_ATTRIBUTE], "site_id", how="left"
    )
    scorecards = (
        fairness.metrics_with_gaps(
            scores, PROTECTED_ATTRIBUTE, ["site_id", "model_name"]
        )
        .groupBy("site_id")
        .agg(
            *named(
                models=f"sort_array(collect_list(struct(model_name, {', '.join(metric_columns)})))"
            )
        )
        .join(
            read_table(spark, data_dir, "sites", ["site_id", "site_name"]),
            "site_id",
            "left",
        )
        .select("site_id", "site_name", "models")
    )
    return (
        write_report(scorecards, f"{folder}/scorecards")
        .selectExpr("site_id", "site_name", "inline(models)")
        .select("model_name", "site_id", "site_name", *metric_columns)
    )
