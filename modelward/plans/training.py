"""Jobs that train the readmission classifier and evaluate it on holdout data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelward.functions.measures import THRESHOLD
from modelward.functions.periods import format_month
from modelward.functions.sql import named
from modelward.operators import split
from modelward.operators.classifier import (
    HoldoutResult,
    fit_folds,
    fit_per_group,
    fit_logistic,
    fit_variants,
    train_predict,
)
from modelward.operators.fairness import fairness_report, metrics_with_gaps
from modelward.operators.fingerprints import fingerprint, model_digest
from modelward.operators.joins import checkpoint_with_size, union_by_name
from modelward.operators.logistic import LogisticConfig
from modelward.operators.metrics import classification_metrics, classification_report
from modelward.operators.preparation import (
    Scaler,
    apply_scaler,
    with_balanced_weights,
    fit_scaler,
)
from modelward.operators.scoring import INTERCEPT, score, score_by_group
from modelward.plans.inputs import read_patients
from modelward.sources.schemas import FEATURES, LABEL, MODEL_NAME, PROTECTED_ATTRIBUTE
from modelward.sources.sinks import save_model, write_csv, write_report, write_table
from modelward.sources.tables import read_table
from modelward.workspace import checkpoint, run_concurrently, resolve_output_folder

__all__ = [
    "stratified_split",
    "prepared_features",
    "train_readmission_model",
    "model_metrics_report",
    "fairness_audit",
    "reproducibility_check",
    "final_model_parameters",
    "class_weight_comparison",
    "regularization_sweep",
    "feature_ablation",
    "cross_validation",
    "site_models",
    "model_decay_by_month",
]

N_FOLDS = 5
C_EXPONENTS = (-6, -4, -2, 0, 2)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the baseline patients 80/20, deterministically and with exact per-class quotas."""
    patients = read_table(spark, data_dir, "patients", ["patient_id", LABEL])
    return split.stratified_split(patients, "patient_id", LABEL)


def prepared_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the feature table, fitting imputation, scaling and weights on training rows only.

    Writes ``scaler`` and ``prepared``, the latter partitioned by split. Test rows have a NULL
    weight.
    """
    folder = resolve_output_folder(spark, output_dir, "prepared_features")
    split_df = _split_patients(spark, data_dir)
    train_df = split_df.filter("split = 'train'")
    scaler_terms, weighted_df = run_concurrently(
        spark,
        lambda: write_table(
            fit_scaler(train_df, FEATURES), f"{folder}/scaler"
        ).collect(),
        lambda: with_balanced_weights(split_df, LABEL, fit_on=train_df),
    )
    prepared_df = apply_scaler(
        weighted_df, FEATURES, Scaler.from_terms(scaler_terms, FEATURES)
    ).selectExpr(
        "patient_id",
        "split",
        LABEL,
        f"array({', '.join(FEATURES)}) AS features",
        "if(split = 'train', weight, NULL) AS weight",
    )
    return write_table(prepared_df, f"{folder}/prepared", partition_by=["split"])


def train_readmission_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = THRESHOLD,
    seed: int = split.SEED,
) -> DataFrame:
    """Train the class-balanced classifier and return its predictions for the test patients.

    Writes ``predictions`` as CSV, the ``model`` and its ``metrics``.
    """
    folder = resolve_output_folder(spark, output_dir, "train_readmission_model")
    holdout = train_with_holdout(spark, data_dir, threshold=threshold, seed=seed)
    run_concurrently(
        spark,
        lambda: write_predictions(holdout, folder),
        lambda: write_metrics(holdout, folder),
    )
    return holdout.predictions


def model_metrics_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = THRESHOLD,
    seed: int = split.SEED,
) -> DataFrame:
    """Train the classifier and report its holdout metrics, split sizes and model digest.

    Writes the ``model`` and the ``metrics`` report.
    """
    folder = resolve_output_folder(spark, output_dir, "model_metrics_report")
    return write_metrics(
        train_with_holdout(spark, data_dir, threshold=threshold, seed=seed), folder
    )


def fairness_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = THRESHOLD,
    seed: int = split.SEED,
) -> DataFrame:
    """Compare the classifier's holdout predictions for smokers and non-smokers.

    Writes the ``fairness`` report.
    """
    folder = resolve_output_folder(spark, output_dir, "fairness_audit")
    return write_fairness(
        train_with_holdout(spark, data_dir, threshold=threshold, seed=seed), folder
    )


def reproducibility_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train twice with different row orders and compare the outputs of the two runs.

    Returns one row per ``artefact`` (split, model, predictions) with both runs' digests and whether
    they match. Run it after changing cluster or Spark version, before relying on a model digest.
    """
    patients = read_patients(spark, data_dir, "patients")

    def compute_digests(df: DataFrame, run_name: str) -> DataFrame:
        params, predictions, split_df, _ = train_predict(
            df, "patient_id", FEATURES, LABEL
        )
        artefacts = {
            "split": fingerprint(split_df, ["patient_id", "split"]),
            "model": model_digest(params),
            "predictions": fingerprint(predictions, predictions.columns),
        }
        return union_by_name(
            *(
                digest.selectExpr(
                    f"'{name}' AS artefact", "n_rows", f"sha256 AS {run_name}_sha256"
                )
                for name, digest in artefacts.items()
            )
        )

    first_digests, second_digests = run_concurrently(
        spark,
        lambda: compute_digests(patients, "first"),
        lambda: compute_digests(
            checkpoint(patients.orderBy(F.hash("patient_id"))), "second"
        ),
    )
    joined_df = first_digests.join(second_digests.drop("n_rows"), "artefact")
    return joined_df.selectExpr("*", "first_sha256 = second_sha256 AS is_equal")


def final_model_parameters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the classifier on all baseline patients, save it as ``model``, return its parameters."""
    folder = resolve_output_folder(spark, output_dir, "final_model_parameters")
    params = fit_logistic(read_patients(spark, data_dir, "patients"), FEATURES, LABEL)
    return save_model(params, f"{folder}/model", MODEL_NAME).drop("model_name")


def class_weight_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models trained with and without balanced class weights on the same split."""
    variants = {"balanced": LogisticConfig("balanced"), "none": LogisticConfig(None)}
    _, predictions = _train_variants(spark, data_dir, variants)
    return classification_metrics(predictions, ["variant"]).selectExpr(
        "variant AS class_weight",
        "roc_auc",
        "f1",
        "brier",
        "(tp + fp) / n_rows AS positive_rate",
        "max_score",
    )


def regularization_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the coefficient norm and holdout metrics across five regularization strengths."""
    variants = {exponent: LogisticConfig(C=10.0**exponent) for exponent in C_EXPONENTS}
    params, predictions = _train_variants(spark, data_dir, variants)
    l2_norm_sql = (
        f"sqrt(sum(coefficient * coefficient) FILTER (WHERE term != '{INTERCEPT}'))"
    )
    norms = params.groupBy("variant").agg(*named(coefficient_norm=l2_norm_sql))
    return (
        classification_metrics(predictions, ["variant"])
        .join(norms, "variant")
        .selectExpr(
            "int(variant) AS c_exponent", "coefficient_norm", "roc_auc", "brier"
        )
    )


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit without each feature to measure its effect on performance and demographic parity."""
    variants = {"none": LogisticConfig()} | {
        name: LogisticConfig(without=(name,)) for name in FEATURES
    }
    _, predictions = _train_variants(spark, data_dir, variants)
    return metrics_with_gaps(predictions, PROTECTED_ATTRIBUTE, ["variant"]).selectExpr(
        "variant AS dropped", "roc_auc", "brier", "demographic_parity_diff"
    )


def cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stratified five-fold cross-validation, fitting preprocessing separately for each fold."""
    patients = read_patients(spark, data_dir, "patients")
    folds_df = checkpoint(
        split.stratified_folds(patients, "patient_id", LABEL, N_FOLDS)
    )
    scored_df = score_by_group(
        folds_df, fit_folds(folds_df, FEATURES, LABEL, N_FOLDS), FEATURES, ["fold"]
    )
    return classification_metrics(
        scored_df.withColumnRenamed(LABEL, "y_true"), ["fold"]
    ).selectExpr(
        "fold",
        f"{folds_df.count()} - n_rows AS n_train",
        "n_rows AS n_test",
        "roc_auc",
        "f1",
        "brier",
    )


def site_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train one classifier per site and score each production patient with their site's model.

    Writes all parameters to ``site_models``. Patients at a site without a model get no score.
    """
    folder = resolve_output_folder(spark, output_dir, "site_models")
    patients = read_patients(spark, data_dir, "patients", "site_id")
    params = write_table(
        fit_per_group(patients, "site_id", FEATURES, LABEL), f"{folder}/site_models"
    )
    production_df = read_patients(spark, data_dir, "patients_shifted", "site_id")
    scored_df = score_by_group(
        production_df, params, FEATURES, ["site_id"], keep=["n_train"]
    )
    return scored_df.select("patient_id", "site_id", "n_train", "y_score")


def model_decay_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline classifier on its test set and on each month of production data."""
    patients = read_patients(spark, data_dir, "patients")
    holdout = train_predict(patients, "patient_id", FEATURES, LABEL)
    production_df = read_patients(spark, data_dir, "patients_shifted", "discharged_at")
    monthly_df = score(
        split.labelled(production_df, LABEL), holdout.params, FEATURES
    ).select(*named(period=format_month("discharged_at"), y_true=LABEL), "y_score")
    test_df = holdout.predictions.selectExpr("'test' AS period", "y_true", "y_score")
    return classification_metrics(
        union_by_name(test_df, monthly_df), ["period"]
    ).selectExpr(
        "period",
        "n_rows",
        "positives / n_rows AS label_rate",
        "mean_score",
        "roc_auc",
        "brier",
    )


def train_with_holdout(
    spark: SparkSession,
    data_dir: str,
    class_weight: str | None = "balanced",
    threshold: float = THRESHOLD,
    seed: int = split.SEED,
) -> HoldoutResult:
    """Train on the baseline training split and checkpoint the test predictions for reuse."""
    patients = read_patients(spark, data_dir, "patients")
    holdout = train_predict(
        patients,
        "patient_id",
        FEATURES,
        LABEL,
        class_weight,
        seed=seed,
        threshold=threshold,
    )
    return holdout._replace(predictions=checkpoint_with_size(holdout.predictions))


def write_predictions(holdout: HoldoutResult, folder: str) -> None:
    """Write the test predictions as CSV, sorted by ``patient_id``."""
    write_csv(holdout.predictions, f"{folder}/predictions", order_by=["patient_id"])


def write_metrics(holdout: HoldoutResult, folder: str) -> DataFrame:
    """Save the model, then write and return its metrics report, including the model digest."""
    report = classification_report(holdout.predictions, holdout.n_train, holdout.params)
    return run_concurrently(
        report.sparkSession,
        lambda: write_report(report, f"{folder}/metrics"),
        lambda: save_model(holdout.params, f"{folder}/model", MODEL_NAME),
    )[0]


def write_fairness(holdout: HoldoutResult, folder: str) -> DataFrame:
    """Write and return the fairness report for the test predictions."""
    test_df = holdout.rows.filter("split = 'test'")
    report = fairness_report(
        holdout.predictions, test_df, "patient_id", PROTECTED_ATTRIBUTE
    )
    return write_report(report, f"{folder}/fairness")


def _split_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.stratified_split(
        read_patients(spark, data_dir, "patients"), "patient_id", LABEL
    )


def _train_variants(
    spark: SparkSession, data_dir: str, variants: Mapping
) -> tuple[DataFrame, DataFrame]:
    """Train model variants on the same split and return their parameters and test predictions."""
    split_df = _split_patients(spark, data_dir)
    params = fit_variants(split_df.filter("split = 'train'"), FEATURES, LABEL, variants)
    scored_df = score(
        split_df.filter("split = 'test'"), params, FEATURES, by=["variant"]
    )
    return params, scored_df.withColumnRenamed(LABEL, "y_true")
