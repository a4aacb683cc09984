"""Binary classification metrics. Inputs contain ``y_true`` (0 or 1) and ``y_score`` or ``y_pred``.

Metrics accept grouping columns in ``by``, so one job can evaluate any number of models or segments.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelward.functions.measures import THRESHOLD, f1, split_double_sql
from modelward.functions.sql import literal, named, quoted
from modelward.operators.fingerprints import model_digest
from modelward.operators.joins import combine_reports
from modelward.operators.ordering import (
    RANGE_ID_COL,
    running_totals,
    prefix_sums_within_ranges,
)

CONFUSION_COUNTS = {
    "tn": "count_if(y_true = 0 AND y_pred = 0)",
    "fp": "count_if(y_true = 0 AND y_pred = 1)",
    "fn": "count_if(y_true = 1 AND y_pred = 0)",
    "tp": "count_if(y_true = 1 AND y_pred = 1)",
}
SQUARED_ERROR = "(y_score - y_true) * (y_score - y_true)"

# Each label's score distribution is approximated to within 1/(2 * 2,000) + 1/10,000, so an AUC
# computed from two summaries has an error of at most 0.0007.
SUMMARY_POINTS = 2000
SUMMARY_ACCURACY = 10000


def label_summary(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows``, ``n_labelled``, ``n_positive`` and ``positive_rate``.

    Only rows labelled 0 or 1 count towards ``n_labelled`` and the rate.
    """
    n_labelled = f"count_if({quoted(label)} IN (0, 1))"
    n_positive = f"count_if({quoted(label)} = 1)"
    return df.groupBy(*by).agg(
        *named(
            n_rows="count(*)",
            n_labelled=n_labelled,
            n_positive=n_positive,
            positive_rate=f"try_divide({n_positive}, {n_labelled})",
        )
    )


def confusion_matrix(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix counts ``tn, fp, fn, tp``."""
    return predictions.groupBy(*by).agg(*named(**CONFUSION_COUNTS))


def f1_score(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``f1`` for the positive class, returning 0 when it is undefined."""
    return confusion_matrix(predictions, by).select(*by, *named(f1=f1()))


def brier_score(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``brier``, the mean squared error between score and label."""
    return predictions.groupBy(*by).agg(*named(brier=f"avg({SQUARED_ERROR})"))


def roc_auc(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ``roc_auc``, counting ties as half. NULL if only one class is present."""
    return auc_from_score_counts(aggregate_by_score(predictions, by), by).select(
        *by, "roc_auc"
    )


def aggregate_by_score(
    predictions: DataFrame, by: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and any ``extra_aggs`` per distinct ``y_score``."""
    aggs = named(
        positives="count_if(y_true = 1)", negatives="count_if(y_true = 0)", **extra_aggs
    )
    return predictions.groupBy(*by, "y_score").agg(*aggs)


def auc_from_score_counts(
    score_counts: DataFrame, by: Sequence[str], **sum_exprs: str
) -> DataFrame:
    """Compute ``roc_auc``, ``positives``, ``negatives``, ``max_score`` and totals of ``sum_exprs``.

    AUC is the normalised Mann-Whitney U statistic, which counts the pairs where a positive scores
    above a negative (``wins``). Pairs within a range partition are counted with a prefix sum over
    that partition, and pairs across partitions from the per-partition totals.
    """
    sum_exprs = {"positives": "positives", "negatives": "negatives", **sum_exprs}
    # The prefix sum spans the whole partition, so subtract the contribution of earlier groups.
    within_range_u = (
        "sum(positives * (below + negatives / 2)) - double(min(below)) * sum(positives)"
    )
    range_totals = (
        prefix_sums_within_ranges(
            score_counts, by, ["y_score"], "negatives", into="below"
        )
        .groupBy(*by, RANGE_ID_COL)
        .agg(
            *named(wins=within_range_u, max_score="max(y_score)"),
            *named(**{name: f"sum({expr})" for name, expr in sum_exprs.items()}),
        )
    )
    cross_range_u = f"""aggregate(
        sort_array(collect_list(struct({RANGE_ID_COL}, positives, negatives))),
        struct(0D AS wins, 0D AS below),
        (s, r) -> struct(s.wins + s.below * r.positives AS wins, s.below + r.negatives AS below)
    ).wins"""
    n_pairs = "double(sum(positives)) * sum(negatives)"
    return range_totals.groupBy(*by).agg(
        *named(roc_auc=f"try_divide(sum(wins) + {cross_range_u}, {n_pairs})"),
        *named(
            max_score="max(max_score)",
            **{name: f"sum({quoted(name)})" for name in sum_exprs},
        ),
    )


def classification_metrics(
    predictions: DataFrame,
    by: Sequence[str] = (),
    threshold: float = THRESHOLD,
    counts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute all classification metrics from a single aggregation of the scores.

    Returns ``n_rows, positives, negatives, tn, fp, fn, tp, f1, brier, roc_auc, mean_score`` and
    ``max_score``. ``counts`` maps column names to extra additive aggregates to compute with them.
    """
    counts, predicted_positive = counts or {}, f"y_score >= {literal(threshold)}"
    sum_exprs = {
        "errors": "positives * (1 - y_score) * (1 - y_score) + negatives * y_score * y_score",
        "scores": "(positives + negatives) * y_score",
    }
    error_parts, score_parts = (
        {f"{name}_{index}": part for index, part in enumerate(split_double_sql(expr))}
        for name, expr in sum_exprs.items()
    )
    totals = auc_from_score_counts(
        aggregate_by_score(predictions, by, **counts),
        by,
        tp=f"if({predicted_positive}, positives, 0)",
        fp=f"if({predicted_positive}, negatives, 0)",
        **error_parts,
        **score_parts,
        **{name: quoted(name) for name in counts},
    )
    derived_cols = named(
        n_rows="positives + negatives",
        tn="negatives - fp",
        fn="positives - tp",
        f1=f1(fn="positives - tp"),
        brier=f"try_divide({' + '.join(error_parts)}, positives + negatives)",
        mean_score=f"try_divide({' + '.join(score_parts)}, positives + negatives)",
    )
    return totals.select("*", *derived_cols).drop(*error_parts, *score_parts)


def classification_report(
    predictions: DataFrame, n_train: int, params: DataFrame
) -> DataFrame:
    """Return one row with held-out metrics, split sizes and the digest of the model parameters."""
    metrics = classification_metrics(predictions)
    return combine_reports(metrics, model_digest(params).select("sha256")).selectExpr(
        "roc_auc",
        "f1",
        "brier",
        "array(array(tn, fp), array(fn, tp)) AS confusion_matrix",
        f"{n_train:d}L AS n_train",
        "n_rows AS n_test",
        "sha256 AS model_sha256",
    )


def threshold_counts(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``tp`` and ``fp`` using each distinct score as the ``threshold``.

    Also returns the ``positives`` at exactly that score and the group's ``n_positive, n_negative``.
    """
    score_counts = aggregate_by_score(predictions, by)
    totals = running_totals(
        score_counts, by, [F.desc("y_score")], ["positives", "negatives"]
    )
    return totals.selectExpr(
        *map(quoted, by),
        "y_score AS threshold",
        "positives",
        "positives_before + positives AS tp",
        "negatives_before + negatives AS fp",
        "positives_total AS n_positive",
        "negatives_total AS n_negative",
    )


def roc_points(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the full ROC and precision-recall curves as ``threshold, tp, fp, tpr, fpr, ppv``."""
    rates = named(
        tpr="try_divide(tp, n_positive)",
        fpr="try_divide(fp, n_negative)",
        ppv="tp / (tp + fp)",
    )
    return threshold_counts(predictions, by).select(
        *by, "threshold", "tp", "fp", *rates
    )


def best_f1(
    predictions: DataFrame, by: Sequence[str] = (), default_threshold: float = THRESHOLD
) -> DataFrame:
    """Find the ``threshold`` that maximises ``f1``, and report ``f1_at_default`` for comparison.

    Ties are broken by the highest threshold.
    """
    at_or_above_default = f"threshold >= {literal(default_threshold)}"
    return (
        threshold_counts(predictions, by)
        .select("*", *named(fn="n_positive - tp", f1=f1(fn="n_positive - tp")))
        .groupBy(*by)
        .agg(
            *named(
                best="max(struct(f1, threshold, tp, fp, fn))",
                f1_at_default=f"coalesce(min_by(f1, if({at_or_above_default}, threshold, NULL)), 0D)",
            )
        )
        .select(
            *by,
            "best.threshold",
            "best.tp",
            "best.fp",
            "best.fn",
            "best.f1",
            "f1_at_default",
        )
    )


def calibration_bins(
    predictions: DataFrame, by: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute the mean score, label rate and Brier score contribution per non-empty score bin."""
    return (
        predictions.groupBy(
            *by, *named(bin=f"int(least(floor({n_bins} * y_score), {n_bins - 1}))")
        )
        .agg(
            *named(
                n_rows="count(*)",
                mean_score="avg(y_score)",
                label_rate="avg(y_true)",
                errors=f"sum({SQUARED_ERROR})",
            )
        )
        .withColumn(
            "brier_part",
            F.col("errors") / F.sum("n_rows").over(Window.partitionBy(*by)),
        )
        .drop("errors")
    )


def score_summaries(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n_rows`` and ``SUMMARY_POINTS`` evenly spaced score quantiles per group and label.

    The ``points`` are observed scores, so they preserve ties and adapt to tightly clustered
    distributions. Summaries can be merged with a union without losing accuracy.
    """
    grid = ",".join(
        str((index + 0.5) / SUMMARY_POINTS) for index in range(SUMMARY_POINTS)
    )
    fractions = f"CAST(split('{grid}', ',') AS array<double>)"
    quantiles_sql = f"approx_percentile(y_score, {fractions}, {SUMMARY_ACCURACY})"
    return predictions.groupBy(*by, "y_true").agg(
        *named(n_rows="count(*)", points=quantiles_sql)
    )


def auc_from_summaries(summaries: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge score summaries into exact ``n_positive, n_negative`` and ``roc_auc`` within 0.001."""
    points = summaries.selectExpr(
        "*", "n_rows / size(points) AS mass", "posexplode(points) AS (point, y_score)"
    )
    score_counts = points.groupBy(*by, "y_score").agg(
        *named(
            positives="sum(y_true * mass)",
            negatives="sum((1 - y_true) * mass)",
            n_positive="sum(if(point = 0 AND y_true = 1, n_rows, 0))",
            n_negative="sum(if(point = 0 AND y_true = 0, n_rows, 0))",
        )
    )
    auc = auc_from_score_counts(
        score_counts, by, n_positive="n_positive", n_negative="n_negative"
    )
    clamped_auc = named(roc_auc="if(roc_auc > 1, 1D, roc_auc)")
    return auc.select(*by, "n_positive", "n_negative", *clamped_auc)


def pairwise_agreement(
    predictions: DataFrame, model_col: str, id_col: str
) -> DataFrame:
    """Compare each pair of models on the ids both predicted. Expects one row per model and id.

    Ids are first grouped by their pattern of predictions across models. Only distinct patterns are
    exploded into model pairs, so the cost of that step does not grow with the number of ids.
    """
    prediction_sql = f"struct({quoted(model_col)} AS model, y_pred, y_pred = y_true AS is_right) AS verdict"
    entries_sql = (
        f"sort_array(collect_list(struct({prediction_sql}, {SQUARED_ERROR} AS error)))"
    )
    patterns = (
        predictions.groupBy(id_col)
        .agg(*named(entries=entries_sql))
        .selectExpr("entries.verdict AS pattern", "inline(entries)")
        .groupBy("pattern", "verdict")
        .agg(*named(n="count(*)", errors="sum(error)"))
    )
    # Each pair appears as both (a, b) and (b, a); the latter only contributes model b's errors.
    is_model_a = "verdict.model < other.model"
    n_shared = f"sum(if({is_model_a}, n, 0))"
    return (
        patterns.selectExpr("verdict", "n", "errors", "explode(pattern) AS other")
        .filter("verdict.model != other.model")
        .groupBy(
            *named(
                model_a="least(verdict.model, other.model)",
                model_b="greatest(verdict.model, other.model)",
            )
        )
        .agg(
            *named(
                n_shared=n_shared,
                n_disagree=f"sum(if({is_model_a} AND verdict.y_pred != other.y_pred, n, 0))",
                only_a_right=f"sum(if({is_model_a} AND verdict.is_right AND NOT other.is_right, n, 0))",
                only_b_right=f"sum(if({is_model_a} AND other.is_right AND NOT verdict.is_right, n, 0))",
                brier_a=f"sum(if({is_model_a}, errors, 0)) / {n_shared}",
                brier_b=f"sum(if({is_model_a}, 0, errors)) / {n_shared}",
            )
        )
    )
