"""Median imputation, standardisation and class weights, fitted only on the specified rows."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from modelward.functions.sql import finite_or_null_sql, literal, quoted
from modelward.operators.joins import lookup_join
from modelward.operators.quantiles import column_medians, feature_profile
from modelward.workspace import checkpoint

SCALER_COLUMNS = ("term", "train_median", "train_mean", "train_scale")


class Scaler(NamedTuple):
    """Per-feature medians for imputation, and means and scales for standardisation."""

    medians: np.ndarray
    means: np.ndarray
    scales: np.ndarray

    @classmethod
    def identity(cls, n_features: int) -> "Scaler":
        return cls(np.zeros(n_features), np.zeros(n_features), np.ones(n_features))

    @classmethod
    def from_terms(cls, terms: Sequence[Row], features: Sequence[str]) -> "Scaler":
        stats_by_term = {
            row.term: (row.train_median, row.train_mean, row.train_scale)
            for row in terms
        }
        return cls(*np.array([stats_by_term[name] for name in features]).T)


def select_features(
    df: DataFrame,
    id_col: str,
    features: Sequence[str],
    label: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the id, the features in order, the label cast to integer and the ``keep`` columns."""
    extra_cols = [name for name in keep if name not in (id_col, *features, label)]
    missing_cols = [
        name
        for name in (id_col, *features, label, *extra_cols)
        if name not in df.columns
    ]
    if missing_cols:
        raise ValueError(f"the table lacks the columns {', '.join(missing_cols)}")
    label_sql = f"int({quoted(label)}) AS {quoted(label)}"
    return df.selectExpr(
        *map(quoted, (id_col, *features)), label_sql, *map(quoted, extra_cols)
    )


def scaler_terms(profile: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Derive ``SCALER_COLUMNS`` and ``n_rows`` from a feature profile.

    The mean and population standard deviation describe the data after imputation. They are derived
    by pooling the observed and imputed values, which avoids a second scan. A feature with no
    observed values is imputed with 0, and a constant feature gets scale 1.
    """
    missing_rate = "try_divide(n_missing, n_rows)"
    delta = "(median_value - mean_value)"
    variance = (
        f"(1 - {missing_rate}) * (pow(deviation, 2) + {missing_rate} * pow({delta}, 2))"
    )
    return profile.selectExpr(
        *map(quoted, by),
        "feature AS term",
        "coalesce(median_value, 0D) AS train_median",
        f"coalesce(mean_value + {missing_rate} * {delta}, 0D) AS train_mean",
        f"coalesce(nullif(sqrt({variance}), 0D), 1D) AS train_scale",
        "n_rows",
    )


def fit_scaler(
    train: DataFrame, cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each column's median, mean and scale in one scan; see ``scaler_terms``."""
    return scaler_terms(feature_profile(train, cols, by), by)


def apply_scaler(df: DataFrame, cols: Sequence[str], scaler: Scaler) -> DataFrame:
    """Replace each column with its imputed and standardised values."""
    scaled_exprs = (
        f"(coalesce({finite_or_null_sql(name)}, {literal(median)}) - {literal(mean)}) / {literal(scale)}"
        for name, median, mean, scale in zip(cols, *scaler)
    )
    return df.withColumns(dict(zip(cols, map(F.expr, scaled_exprs))))


def standardize(
    df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None
) -> DataFrame:
    """Impute, centre and scale columns using statistics from ``fit_on`` (``df`` by default)."""
    terms = fit_scaler(df if fit_on is None else fit_on, cols).collect()
    return apply_scaler(df, cols, Scaler.from_terms(terms, cols))


def impute_median(
    df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None
) -> DataFrame:
    """Impute missing values with the exact medians of ``fit_on`` (``df`` by default)."""
    terms = fit_scaler(df if fit_on is None else fit_on, cols).collect()
    medians = Scaler.from_terms(terms, cols).medians
    return apply_scaler(df, cols, Scaler.identity(len(cols))._replace(medians=medians))


def impute_group_median(
    df: DataFrame, cols: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Impute missing values with the group median, leaving NULL if the group has no values."""
    keyed = df.withColumn("_group", F.struct(*by))
    medians = column_medians(keyed, cols, ["_group"]).groupBy("_group")
    lookup = medians.agg(
        F.expr("map_from_entries(collect_list((feature, median))) AS _medians")
    )
    imputed_cols = {
        name: F.expr(f"coalesce({finite_or_null_sql(name)}, _medians[{literal(name)}])")
        for name in cols
    }
    joined = lookup_join(keyed, checkpoint(lookup), ["_group"])
    return joined.withColumns(imputed_cols).selectExpr(*map(quoted, df.columns))


def class_weights(class_counts: Sequence[int]) -> list[float]:
    """Compute balanced class weights, with 0 for empty classes.

    Each non-empty class gets the same total weight, and the weights of all rows sum to the row count.
    """
    n_classes = sum(count > 0 for count in class_counts)
    return [
        sum(class_counts) / (n_classes * count) if count else 0.0
        for count in class_counts
    ]


def with_balanced_weights(
    df: DataFrame, label: str, fit_on: DataFrame | None = None
) -> DataFrame:
    """Add a balanced class ``weight`` for labels 0 and 1, fitted on ``fit_on`` (default ``df``)."""
    count_exprs = (f"count_if({quoted(label)} = {value})" for value in (0, 1))
    class_counts = (
        (df if fit_on is None else fit_on).selectExpr(*count_exprs).collect()[0]
    )
    negative_weight, positive_weight = map(literal, class_weights(class_counts))
    weight_sql = f"CASE {quoted(label)} WHEN 0 THEN {negative_weight} WHEN 1 THEN {positive_weight} END"
    return df.withColumn("weight", F.expr(weight_sql))
