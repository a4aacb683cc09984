"""Streaming jobs for patient file ingestion, scoring and drift monitoring."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelward.functions.measures import bernoulli_kl
from modelward.functions.periods import week_start
from modelward.functions.sql import named
from modelward.operators.drift import (
    BinningConfig,
    baseline_bins,
    compute_bin_stats,
    psi_pivot_exprs,
    with_bin_counts,
    with_psi,
)
from modelward.operators.joins import union_by_name
from modelward.operators.ordering import latest_per_group
from modelward.operators.scoring import apply_threshold, score
from modelward.plans.deliveries import delivered
from modelward.sources.csv_records import (
    parse_patient_records,
    filter_quarantined_records,
    filter_valid_records,
)
from modelward.sources.folders import is_write_complete
from modelward.sources.schemas import (
    FEATURES,
    LABEL,
    MEDIAN_IMPUTED_FEATURES,
    MONITORED_FEATURES,
    PATIENT_SCHEMA,
)
from modelward.sources.sinks import write_table
from modelward.sources.tables import read_table
from modelward.sources.versioned_table import VersionedTable
from modelward.streaming.feeds import TableFeed, read_stream
from modelward.workspace import run_concurrently, resolve_output_folder

__all__ = [
    "stream_ingest_patient_files",
    "stream_score_patients",
    "stream_drift_monitor",
]

_BINNING = BinningConfig((*MONITORED_FEATURES, LABEL), MEDIAN_IMPUTED_FEATURES)


def upsert_patient_files(files: DataFrame, folder: str) -> TableFeed:
    """Upsert the valid records of delivered files into ``current_patients``.

    Duplicates are resolved by latest delivery time, then highest file ID, then highest line number.
    Invalid records are appended to the versioned table ``patient_quarantine``.
    """
    order_cols = ["delivered_at", "file_id", "line_no"]
    quarantine = VersionedTable(files.sparkSession, f"{folder}/patient_quarantine")

    def validate_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        quarantine.commit(filter_quarantined_records(batch_df), batch_id)
        return filter_valid_records(batch_df).select(*PATIENT_SCHEMA, *order_cols)

    def deduplicate_patients(records: DataFrame) -> DataFrame:
        return latest_per_group(records, ["patient_id"], order_cols)

    parsed = parse_patient_records(files)
    return TableFeed(
        parsed,
        folder,
        "current_patients",
        validate_batch,
        deduplicate_patients,
        cache=True,
    )


def stream_ingest_patient_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest patient CSV files as they are delivered, keeping the latest record per patient."""
    folder = resolve_output_folder(spark, output_dir, "stream_ingest_patient_files")
    filter_patient_files = partial(delivered, suffix="patients.csv")
    files = read_stream(
        spark, data_dir, "dataset_files", folder, wanted=filter_patient_files
    )
    return (
        upsert_patient_files(files, folder)
        .catch_up()
        .select(*PATIENT_SCHEMA, "file_id")
    )


def score_patient_stream(
    patients: DataFrame, models: DataFrame, folder: str
) -> TableFeed:
    """Score incoming patients with each model and append the predictions to ``patient_scores``."""
    scored = apply_threshold(score(patients, models, FEATURES, by=["model_name"]))
    predictions = scored.selectExpr(
        "model_name",
        "patient_id",
        "date(discharged_at) AS discharge_date",
        "y_score",
        "y_pred",
    )
    return TableFeed(predictions, folder, "patient_scores")


def stream_score_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score patients with the saved models as their discharge records arrive."""
    folder = resolve_output_folder(spark, output_dir, "stream_score_patients")
    models = read_table(spark, data_dir, "saved_models")
    return score_patient_stream(
        _read_discharge_stream(spark, data_dir, folder), models, folder
    ).catch_up()


def compute_drift_baseline(reference_df: DataFrame) -> DataFrame:
    """Compute the baseline bin edges, counts and proportions of each monitored feature.

    The result also has a row for the label, whose bin edges only separate 0 from 1.
    """
    edges_expr = f"array_repeat(0.5D, {_BINNING.n_bins - 1}) AS edges"
    label_edges = reference_df.sparkSession.sql(
        f"SELECT '{LABEL}' AS feature, {edges_expr}"
    )
    label_stats = compute_bin_stats(
        _nullify_invalid_labels(reference_df), label_edges, BinningConfig([LABEL])
    )
    bins = union_by_name(
        baseline_bins(
            reference_df, BinningConfig(MONITORED_FEATURES, MEDIAN_IMPUTED_FEATURES)
        ).bins,
        with_bin_counts(label_edges, label_stats, _BINNING, "baseline"),
    )
    shares_expr = (
        "transform(baseline_counts, n -> try_divide(n, n_baseline)) AS baseline_shares"
    )
    return bins.selectExpr("*", shares_expr)


def track_drift(patients: DataFrame, baseline: DataFrame, folder: str) -> TableFeed:
    """Maintain ``weekly_drift``: each week's PSI and label KL divergence against ``baseline``.

    ``baseline`` comes from ``compute_drift_baseline``. The state holds one small aggregate per
    week, feature and bin, so late data can update any week.
    """

    def label_rate_expr(prefix: str) -> str:
        negatives = f"{prefix}_counts[0]"
        positives = f"element_at({prefix}_counts, -1)"
        return f"max(if(feature = '{LABEL}', try_divide({positives}, {negatives} + {positives}), NULL))"

    def compute_weekly_drift(bin_stats: DataFrame, batch_id: int) -> DataFrame:
        by_week = bin_stats.repartition("week_start")
        bins = with_bin_counts(
            baseline, by_week, _BINNING, "current", per=["week_start"]
        )
        rates = named(
            baseline_rate=label_rate_expr("baseline"),
            current_rate=label_rate_expr("current"),
        )
        return (
            with_psi(bins)
            .groupBy("week_start")
            .agg(
                *named(n_rows="max(n_current)", **psi_pivot_exprs(MONITORED_FEATURES)),
                *rates,
            )
            .withColumn("kl_label", bernoulli_kl("current_rate", "baseline_rate"))
            .drop("baseline_rate", "current_rate")
        )

    weekly = _nullify_invalid_labels(patients).withColumn(
        "week_start", week_start("discharged_at")
    )
    bin_stats = compute_bin_stats(weekly, baseline, _BINNING, per=["week_start"])
    return TableFeed(
        bin_stats, folder, "weekly_drift", compute_weekly_drift, output_mode="complete"
    )


def stream_drift_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor weekly drift of incoming patients, updating past weeks when late data arrives.

    The first run saves the baseline to ``baseline_bins``; later runs reuse it.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_drift_monitor")
    patients, baseline = run_concurrently(
        spark,
        lambda: _read_discharge_stream(spark, data_dir, folder),
        lambda: _get_or_create_baseline(spark, data_dir, f"{folder}/baseline_bins"),
    )
    return track_drift(patients, baseline, folder).catch_up()


def _get_or_create_baseline(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    if is_write_complete(spark, path):
        return spark.read.parquet(path)
    reference_df = read_table(spark, data_dir, "patients", [*MONITORED_FEATURES, LABEL])
    return write_table(compute_drift_baseline(reference_df), path)


def _nullify_invalid_labels(patients: DataFrame) -> DataFrame:
    return patients.withColumn(LABEL, F.expr(f"if({LABEL} IN (0, 1), {LABEL}, NULL)"))


def _read_discharge_stream(
    spark: SparkSession, data_dir: str, folder: str
) -> DataFrame:
    columns = ["patient_id", *FEATURES, LABEL, "discharged_at"]
    return read_stream(spark, data_dir, "patients_shifted", folder, columns)
