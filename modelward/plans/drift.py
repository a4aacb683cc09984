"""Jobs that measure drift between production and baseline data, and retrain in response."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelward.functions.measures import MIN_BIN_SHARE, SIGNIFICANT_PSI, bernoulli_kl
from modelward.functions.periods import month_start, week_start
from modelward.functions.sql import to_sql_literals, named
from modelward.operators import drift
from modelward.operators.classifier import fit_logistic
from modelward.operators.drift import (
    BinningConfig,
    compare_bins,
    with_psi_band,
    with_psi,
)
from modelward.operators.joins import lookup_join, union_by_name
from modelward.operators.metrics import label_summary, roc_auc
from modelward.operators.quantiles import column_quantiles, feature_profile
from modelward.operators.score_log import filter_valid_scores
from modelward.operators.scoring import INTERCEPT, score
from modelward.plans.inputs import read_snapshots
from modelward.sources.schemas import (
    FEATURES,
    LABEL,
    MEDIAN_IMPUTED_FEATURES,
    MODEL_NAME,
    MONITORED_FEATURES,
)
from modelward.sources.sinks import to_saved_model_schema, write_report
from modelward.sources.tables import read_table
from modelward.sources.versioned_table import VersionedTable
from modelward.workspace import checkpoint, run_concurrently, resolve_output_folder

__all__ = [
    "drift_report",
    "snapshot_feature_profile",
    "feature_quantile_shift",
    "drift_histograms",
    "feature_psi_bands",
    "approx_feature_drift",
    "site_feature_drift",
    "site_label_drift",
    "score_drift",
    "drift_classifier",
    "retrain_on_drift",
]

BASELINE_WEEKS = 4
COMPARED_FRACTIONS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def drift_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    binned_only: bool = False,
    n_bins: int = 10,
    eps: float = MIN_BIN_SHARE,
) -> DataFrame:
    """Report the PSI of the monitored features and the KL divergence of the label.

    Writes the ``drift`` report. With ``binned_only``, PSI bin shares exclude missing values.
    """
    folder = resolve_output_folder(spark, output_dir, "drift_report")
    baseline, current = read_snapshots(spark, data_dir, *MONITORED_FEATURES, LABEL)
    psi_args = MEDIAN_IMPUTED_FEATURES, binned_only, n_bins, eps
    report = drift.drift_report(baseline, current, MONITORED_FEATURES, LABEL, *psi_args)
    return write_report(report, f"{folder}/drift")


def snapshot_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature in both snapshots: missing count, exact median, mean, stddev, range."""
    baseline, current = read_snapshots(spark, data_dir, *FEATURES)

    def profile_snapshot(snapshot: DataFrame, name: str) -> DataFrame:
        return feature_profile(snapshot, FEATURES).selectExpr(
            f"'{name}' AS snapshot", "*"
        )

    return union_by_name(
        *run_concurrently(
            spark,
            lambda: profile_snapshot(baseline, "baseline"),
            lambda: profile_snapshot(current, "shifted"),
        )
    )


def feature_quantile_shift(
    spark: SparkSession, data_dir: str, fractions: Sequence[float] = COMPARED_FRACTIONS
) -> DataFrame:
    """Compute the shift in each feature's exact quantiles, tails included, in the feature's units.

    This complements PSI, which puts each tail in a single bin and does not show direction.
    """
    baseline, current = read_snapshots(spark, data_dir, *FEATURES)
    baseline_quantiles, current_quantiles = run_concurrently(
        spark,
        lambda: column_quantiles(baseline, FEATURES, fractions).toDF(
            "feature", "n_baseline", "old"
        ),
        lambda: column_quantiles(current, FEATURES, fractions).toDF(
            "feature", "n_current", "new"
        ),
    )
    fractions_expr = f"posexplode(array({to_sql_literals(map(float, fractions))})) AS (place, fraction)"
    quantiles_df = baseline_quantiles.join(current_quantiles, "feature").selectExpr(
        "*", fractions_expr
    )
    return quantiles_df.selectExpr(
        "feature",
        "fraction",
        "n_baseline",
        "n_current",
        "old[place] AS baseline_value",
        "new[place] AS current_value",
        "new[place] - old[place] AS shift",
    )


def drift_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monitored feature's decile edges and its bin counts in both snapshots."""
    bins = compare_bins(
        *read_snapshots(spark, data_dir, *MONITORED_FEATURES),
        BinningConfig(MONITORED_FEATURES, MEDIAN_IMPUTED_FEATURES),
    )
    return (
        bins.filter("edges IS NOT NULL")
        .selectExpr("*", "posexplode(baseline_counts) AS (bin, in_bin)")
        .selectExpr(
            "feature",
            "bin",
            "get(edges, bin - 1) AS low_edge",
            "get(edges, bin) AS high_edge",
            "in_bin AS n_baseline",
            "current_counts[bin] AS n_current",
            "in_bin / n_baseline AS baseline_share",
            "current_counts[bin] / n_current AS current_share",
        )
    )


def feature_psi_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each of the ten features by PSI as stable, moderately or significantly drifted."""
    baseline, current = read_snapshots(spark, data_dir, *FEATURES)
    return with_psi_band(
        drift.psi(baseline, current, FEATURES, fill=MEDIAN_IMPUTED_FEATURES)
    )


def approx_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's PSI over approximate baseline deciles, without imputing or sorting."""
    baseline, current = read_snapshots(spark, data_dir, *FEATURES)
    binning = BinningConfig(FEATURES, tolerance=0.0)
    edges = drift.approximate_edges(baseline, binning).filter("edges IS NOT NULL")
    return with_psi_band(
        with_psi(compare_bins(baseline, current, binning, edges=edges))
    ).selectExpr(
        "feature",
        "aggregate(baseline_counts, 0L, (total, n) -> total + n) AS n_values",
        "edges",
        "psi",
        "band",
    )


def site_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's PSI against its own baseline, to locate the source of drift."""
    baseline, current = read_snapshots(spark, data_dir, "site_id", *MONITORED_FEATURES)
    binning = BinningConfig(MONITORED_FEATURES, MEDIAN_IMPUTED_FEATURES, by=["site_id"])
    bins = compare_bins(
        baseline.filter("site_id IS NOT NULL"), current, binning
    ).filter("n_current > 0")
    columns = "site_id", "feature", "n_baseline", "n_current", "psi", "band"
    return with_psi_band(with_psi(bins)).select(*columns)


def site_label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the KL divergence of each site's monthly readmission rate from its baseline rate."""
    baseline = read_table(spark, data_dir, "patients", ["site_id", LABEL])
    current = read_table(
        spark, data_dir, "patients_shifted", ["site_id", LABEL, "discharged_at"]
    )
    monthly = current.withColumn("month_start", month_start("discharged_at"))
    baseline_rates = label_summary(baseline, LABEL, ["site_id"]).selectExpr(
        "site_id AS baseline_site",
        "n_labelled AS n_before",
        "positive_rate AS baseline_rate",
    )
    return (
        label_summary(monthly, LABEL, ["site_id", "month_start"])
        .filter("n_labelled > 0")
        .join(baseline_rates, F.expr("site_id <=> baseline_site"), "left")
        .select(
            "site_id",
            "month_start",
            *named(
                n_baseline="coalesce(n_before, 0)",
                n_current="n_labelled",
                baseline_rate="baseline_rate",
                current_rate="positive_rate",
                kl_label=bernoulli_kl("positive_rate", "baseline_rate"),
            ),
        )
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's weekly score PSI against its first four weeks. Requires no labels."""
    columns = ["score_id", "model_name", "y_score", "scored_at"]
    score_log = filter_valid_scores(read_table(spark, data_dir, "score_log", columns))
    weekly = score_log.withColumn("week_start", week_start("scored_at")).drop(
        "scored_at"
    )
    first_weeks = weekly.groupBy("model_name").agg(*named(first_week="min(week_start)"))
    scores = checkpoint(
        lookup_join(
            weekly.distinct(), checkpoint(first_weeks), ["model_name"]
        ).selectExpr(
            "model_name",
            "week_start",
            "y_score",
            f"datediff(week_start, first_week) < {7 * BASELINE_WEEKS} AS is_early",
        )
    )
    binning = BinningConfig(["y_score"], by=["model_name"])
    baseline = scores.filter("is_early")
    current = scores.filter("NOT is_early")
    bins = compare_bins(baseline, current, binning, per=["week_start"])
    return with_psi_band(with_psi(bins)).select(
        "model_name", "week_start", "n_baseline", "n_current", "psi", "band"
    )


def drift_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect multivariate drift by training a classifier to separate production from baseline rows.

    The ROC-AUC measures how much the snapshots differ; the coefficients show which features drifted.
    """
    baseline, current = read_snapshots(spark, data_dir, *FEATURES)
    labelled_df = union_by_name(
        baseline.selectExpr("*", "0 AS y_true"), current.selectExpr("*", "1 AS y_true")
    )
    params = fit_logistic(labelled_df, FEATURES, "y_true")
    auc = roc_auc(score(labelled_df, params, FEATURES)).collect()[0].roc_auc
    return params.filter(f"term != '{INTERCEPT}'").select(
        *named(feature="term", coefficient="coefficient", roc_auc=F.lit(auc))
    )


def retrain_on_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain on production data if a monitored feature drifted significantly, else on the baseline.

    Commits a new version of the versioned table ``model``, so an interrupted run leaves the
    previous model in place, and then writes the ``decision`` report with the PSI values.
    """
    folder = resolve_output_folder(spark, output_dir, "retrain_on_drift")
    baseline, current = read_snapshots(spark, data_dir, *FEATURES, LABEL)
    decision_aggs = named(
        **drift.psi_pivot_exprs(MONITORED_FEATURES),
        max_psi="max(psi)",
        trained_on=f"if(max(psi) > {SIGNIFICANT_PSI}, 'patients_shifted', 'patients')",
    )
    decision = checkpoint(
        drift.psi(
            baseline, current, MONITORED_FEATURES, fill=MEDIAN_IMPUTED_FEATURES
        ).agg(*decision_aggs)
    )
    max_psi, trained_on = decision.select("max_psi", "trained_on").collect()[0]

    params = fit_logistic(
        baseline if trained_on == "patients" else current, FEATURES, LABEL
    )
    model_table = VersionedTable(spark, f"{folder}/model")
    model_table.replace(to_saved_model_schema(params, MODEL_NAME))
    write_report(decision, f"{folder}/decision")
    decision_cols = named(
        max_psi=F.lit(max_psi).cast("double"), trained_on=F.lit(trained_on)
    )
    return model_table.read().select("term", "coefficient", *decision_cols)
