"""Score data using parameter tables, which hold one row of ``TERM_COLUMNS`` per model and term."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from modelward.functions.measures import THRESHOLD, sigmoid
from modelward.functions.sql import constant, finite_or_null_sql, literal, named, quoted
from modelward.operators.joins import content_hash, salt_bucket_count, lookup_join
from modelward.operators.preparation import SCALER_COLUMNS
from modelward.workspace import checkpoint

INTERCEPT = "intercept"
TERM_COLUMNS = (*SCALER_COLUMNS, "coefficient")
MAX_INLINED_TERMS = 4096


def score(
    df: DataFrame, params: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Score each row with every model in ``params``, adding the label-1 probability ``y_score``.

    ``by`` lists the model key columns, which are also added. Missing values are imputed with the
    training median, features absent from a model are ignored, and models with non-finite
    parameters are skipped. ``df`` may be a streaming DataFrame.

    Up to ``MAX_INLINED_TERMS`` terms are inlined in the query plan as a literal, so scoring is a
    shuffle-free projection. Above that, a salted join replicates the models to every salt bucket
    and distributes the rows across the buckets by hash.
    """
    terms = params.select(*by, *TERM_COLUMNS).take(MAX_INLINED_TERMS + 1)
    if len(terms) <= MAX_INLINED_TERMS:
        param_fields = [
            StructField(name, DoubleType()) for name in _model_columns(features)
        ]
        schema = ArrayType(
            StructType([*(params.schema[name] for name in by), *param_fields])
        )
        joined_df = df.select(
            "*", F.inline(constant(_model_records(terms, features, by), schema))
        )
    else:
        n_salt_buckets = salt_bucket_count(df.sparkSession)
        models = pivot_model_params(params, features, by)
        salted_df = df.withColumn(
            "_lane", F.expr(f"int(pmod({content_hash(df)}, {n_salt_buckets}))")
        )
        replicated_models = models.withColumn(
            "_lane", F.expr(f"explode(sequence(0, {n_salt_buckets - 1}))")
        )
        joined_df = salted_df.join(replicated_models.hint("merge"), "_lane").drop(
            "_lane"
        )
    return _with_probability(joined_df, features)


def score_by_group(
    df: DataFrame,
    params: DataFrame,
    features: Sequence[str],
    on: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Add ``y_score`` and the ``keep`` columns from the model joined ``on``; NULL if unmatched."""
    models = checkpoint(pivot_model_params(params, features, [*on, *keep]))
    return _with_probability(lookup_join(df, models, on, "left"), features)


def pivot_model_params(
    params: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Pivot to one row per model, with its bias and each feature's fill value, mean and weight.

    Models with non-finite parameters are dropped.
    """

    def pivot_expr(term: str, value: str) -> str:
        return f"coalesce(max(if(term = {literal(term)}, {value}, NULL)), 0D)"

    value_exprs = (
        "train_median",
        "train_mean",
        "coefficient / if(train_scale = 0, 1D, train_scale)",
    )
    feature_exprs = [
        pivot_expr(name, value) for name in features for value in value_exprs
    ]
    columns = dict(
        zip(
            _model_columns(features),
            [*feature_exprs, pivot_expr(INTERCEPT, "coefficient")],
        )
    )
    is_finite = " AND ".join(
        f"{finite_or_null_sql(name)} IS NOT NULL" for name in TERM_COLUMNS[1:]
    )
    models = params.groupBy(*by).agg(*named(**columns, _sound=f"every({is_finite})"))
    return models.filter("_sound").drop("_sound")


def contribution_exprs(features: Sequence[str]) -> dict[str, str]:
    """Build SQL for each feature's log-odds contribution, using ``pivot_model_params`` columns."""
    return {
        name: f"(coalesce({finite_or_null_sql(name)}, _fill_{index}) - _mean_{index}) * _weight_{index}"
        for index, name in enumerate(features)
    }


def _model_columns(features: Sequence[str]) -> list[str]:
    prefixes = "fill", "mean", "weight"
    return [
        *(
            f"_{prefix}_{index}"
            for index in range(len(features))
            for prefix in prefixes
        ),
        "_bias",
    ]


def _model_records(
    terms: Sequence[Row], features: Sequence[str], by: Sequence[str]
) -> list[dict]:
    """Pivot collected terms on the driver, mirroring ``pivot_model_params``."""
    models = defaultdict(dict)
    for *key, term, median, mean, scale, coefficient in terms:
        is_finite = all(map(math.isfinite, (median, mean, scale, coefficient)))
        weight = coefficient / scale if scale and term != INTERCEPT else coefficient
        models[tuple(key)][term] = (median, mean, weight) if is_finite else None
    columns = [*by, *_model_columns(features)]
    defaults = (0.0, 0.0, 0.0)
    records = []
    for key, model in models.items():
        if all(model.values()):
            values = [value for name in features for value in model.get(name, defaults)]
            records.append(
                dict(zip(columns, [*key, *values, model.get(INTERCEPT, defaults)[2]]))
            )
    return records


def _with_probability(joined_df: DataFrame, features: Sequence[str]) -> DataFrame:
    log_odds = " + ".join([*contribution_exprs(features).values(), "_bias"])
    return joined_df.withColumn("y_score", sigmoid(log_odds)).drop(
        *_model_columns(features)
    )


def apply_threshold(
    df: DataFrame, score_col: str = "y_score", threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``y_pred``: 1 if the score is at least ``threshold``, 0 if lower, NULL if missing."""
    is_positive = f"nanvl({quoted(score_col)}, NULL) >= {literal(threshold)}"
    return df.withColumn("y_pred", F.expr(f"int({is_positive})"))


def prediction_table(
    scored_df: DataFrame,
    id_col: str,
    label: str = "y_true",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the id, ``y_true``, ``y_score`` and ``y_pred``. Sorting is left to the writer."""
    columns = quoted(id_col), f"{quoted(label)} AS y_true", "y_score", "y_pred"
    return apply_threshold(scored_df, threshold=threshold).selectExpr(*columns)
