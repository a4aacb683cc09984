"""The two end-to-end audit jobs, covering training, fairness, drift, retrieval and latency."""

import logging
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from modelward.functions.sql import literal
from modelward.operators.joins import union_by_name
from modelward.plans.drift import drift_report
from modelward.plans.latency import latency_report
from modelward.plans.retrieval import retrieval_report
from modelward.plans.training import (
    train_with_holdout,
    write_fairness,
    write_metrics,
    write_predictions,
)
from modelward.sources.folders import get_folder_size
from modelward.sources.schemas import (
    FEATURES,
    LABEL,
    MONITORED_FEATURES,
    PROTECTED_ATTRIBUTE,
)
from modelward.sources.sinks import write_report
from modelward.sources.tables import read_table
from modelward.workspace import run_concurrently, resolve_output_folder

__all__ = ["full_audit_run", "baseline_audit_run"]

INPUT_COLUMNS = {
    "patients": ("patient_id", *FEATURES, LABEL),
    "patients_shifted": (*MONITORED_FEATURES, LABEL),
    "doc_vectors": ("doc_id", "embedding"),
    "query_vectors": ("q_id", "embedding"),
    "qa_pairs": ("q_id", "gt_doc_ids"),
    "retrieval_timings": ("batch_id", "n_queries", "elapsed_ms"),
}
KEY_METRICS = {
    "metrics": ("roc_auc", "f1", "brier", "n_train", "n_test"),
    "fairness": (
        "demographic_parity_diff",
        "equal_opportunity_diff",
        *(
            f"{rate}_{PROTECTED_ATTRIBUTE}_{group}"
            for rate in ("positive_rate", "tpr")
            for group in (0, 1)
        ),
    ),
    "drift": (
        *(f"psi_{feature}" for feature in MONITORED_FEATURES),
        "kl_label",
        "baseline_positive_rate",
        "shifted_positive_rate",
    ),
    "retrieval": ("recall_at_3", "exact_match"),
    "latency": ("avg_ms_per_query", "p95_ms_per_query"),
}
ARTEFACTS = ("predictions", "model", "ranked_lists", *KEY_METRICS)

logger = logging.getLogger(__name__)


def full_audit_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full audit with the class-balanced classifier and return its key metrics.

    Writes ``predictions``, ``model``, ``ranked_lists``, the five reports and, finally, the
    ``artefacts`` manifest listing their sizes. A rerun overwrites all of them.
    """
    folder = resolve_output_folder(spark, output_dir, "full_audit_run")
    return _run_audit(
        spark, data_dir, folder, class_weight="balanced", binned_only=False
    )


def baseline_audit_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the audit with an unweighted classifier, as a baseline for the class-balanced run.

    PSI bin shares exclude missing values. Output goes to the ``baseline`` subfolder, so this job
    can share an output folder with the main run.
    """
    folder = (
        f"{resolve_output_folder(spark, output_dir, 'baseline_audit_run')}/baseline"
    )
    return _run_audit(spark, data_dir, folder, class_weight=None, binned_only=True)


def _run_audit(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    class_weight: str | None,
    binned_only: bool,
) -> DataFrame:
    # Validate all inputs first, so that an invalid one leaves the previous run's artefacts intact.
    run_concurrently(
        spark,
        *(
            partial(read_table, spark, data_dir, *table_spec)
            for table_spec in INPUT_COLUMNS.items()
        ),
    )

    def audit_classifier() -> None:
        holdout = train_with_holdout(spark, data_dir, class_weight)
        run_concurrently(
            spark,
            lambda: write_predictions(holdout, folder),
            lambda: write_metrics(holdout, folder),
            lambda: write_fairness(holdout, folder),
        )

    run_concurrently(
        spark,
        audit_classifier,
        lambda: drift_report(spark, data_dir, folder, binned_only),
        lambda: retrieval_report(spark, data_dir, folder),
        lambda: latency_report(spark, data_dir, folder),
    )
    _write_artefact_manifest(spark, folder)
    return union_by_name(
        *(_read_key_metrics(spark, folder, report_name) for report_name in KEY_METRICS)
    )


def _write_artefact_manifest(spark: SparkSession, folder: str) -> None:
    sizes = {name: get_folder_size(spark, f"{folder}/{name}") for name in ARTEFACTS}
    for name, n_bytes in sizes.items():
        logger.info("wrote %s/%s (%d bytes)", folder, name, n_bytes)
    manifest = pa.table({"artefact": list(sizes), "n_bytes": list(sizes.values())})
    write_report(spark.createDataFrame(manifest).coalesce(1), f"{folder}/artefacts")


def _read_key_metrics(spark: SparkSession, folder: str, report_name: str) -> DataFrame:
    """Read a saved report and unpivot its key metrics to one row per metric."""
    metric_names = KEY_METRICS[report_name]
    report_df = spark.read.json(
        f"{folder}/{report_name}", ", ".join(f"{name} double" for name in metric_names)
    )
    metrics_df = report_df.unpivot([], list(metric_names), "metric", "metric_value")
    return metrics_df.selectExpr(f"{literal(report_name)} AS report", "*")
