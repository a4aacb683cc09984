"""Fit the imputation, scaling and logistic regression pipeline. Models are parameter tables."""

from collections.abc import Mapping, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelward.functions.measures import THRESHOLD
from modelward.functions.sql import named, quoted
from modelward.operators.joins import lookup_join, union_by_name
from modelward.operators.logistic import (
    MAX_ITER,
    FitState,
    LogisticConfig,
    to_training_block,
    run_fits,
    training_blocks,
    training_columns,
)
from modelward.operators.preparation import (
    Scaler,
    fit_scaler,
    scaler_terms,
    select_features,
)
from modelward.operators.quantiles import profile_counts, value_counts
from modelward.operators.scoring import (
    INTERCEPT,
    TERM_COLUMNS,
    contribution_exprs,
    pivot_model_params,
    prediction_table,
    score,
)
from modelward.operators.split import SEED, TEST_SIZE, labelled, split_and_count
from modelward.workspace import block_bytes, checkpoint, run_concurrently

LARGE_GROUPS_PER_WAVE = 4096


class HoldoutResult(NamedTuple):
    """A model trained on ``n_train`` rows, its test predictions, and all rows with their ``split``."""

    params: DataFrame
    predictions: DataFrame
    rows: DataFrame
    n_train: int


def fit_logistic(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    class_weight: str | None = "balanced",
    C: float = 1.0,
    max_iter: int = MAX_ITER,
) -> DataFrame:
    """Fit one model on the rows labelled 0 or 1 and return its ``TERM_COLUMNS``."""
    variants = {"only": LogisticConfig(class_weight, C, max_iter)}
    return fit_variants(train_df, features, label, variants).drop("variant")


def fit_variants(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    variants: Mapping[str, LogisticConfig] | Mapping[int, LogisticConfig],
) -> DataFrame:
    """Fit one model per ``variant`` on the same rows, sharing each pass over the data."""
    spark, train_df = train_df.sparkSession, labelled(train_df, label)
    with training_blocks(train_df, features, label) as blocks:
        terms, _ = run_concurrently(
            spark,
            lambda: fit_scaler(train_df, [*features, label]).collect(),
            blocks.count,
        )
        fits = {
            name: _init_fit(terms, features, label, config)
            for name, config in variants.items()
        }
        run_fits(blocks, list(fits.values()))
    return _parameter_table(spark, features, "variant", fits)


def fit_folds(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    n_folds: int,
    config: LogisticConfig = LogisticConfig(),
) -> DataFrame:
    """Fit one model per ``fold`` of ``stratified_folds``, holding out that fold's rows."""
    other_folds_expr = (
        f"explode(array_remove(sequence(0, {n_folds - 1}), fold)) AS fold"
    )
    counts = (
        value_counts(rows, [*features, label], ["fold"])
        .selectExpr(other_folds_expr, "feature", "value", "n")
        .groupBy("fold", "feature", "value")
        .agg(*named(n="sum(n)"))
    )
    terms = scaler_terms(profile_counts(counts, ["fold"]), ["fold"]).collect()
    fits = {}
    for fold in range(n_folds):
        fold_terms = [row for row in terms if row.fold == fold]
        train_folds = [
            other_fold for other_fold in range(n_folds) if other_fold != fold
        ]
        fits[fold] = _init_fit(fold_terms, features, label, config, train_folds)
    with training_blocks(rows, features, label, part="fold") as blocks:
        run_fits(blocks, list(fits.values()))
    params = _parameter_table(rows.sparkSession, features, "fold", fits)
    return params.withColumn("fold", F.expr("int(fold)"))


def train_predict(
    df: DataFrame,
    id_col: str,
    features: Sequence[str],
    label: str,
    class_weight: str | None = "balanced",
    test_size: float = TEST_SIZE,
    seed: int = SEED,
    threshold: float = THRESHOLD,
) -> HoldoutResult:
    """Split the labelled rows, fit on the training set and predict on the test set."""
    selected = select_features(labelled(df, label), id_col, features, label)
    rows, n_train = split_and_count(selected, id_col, label, test_size, seed)
    params = fit_logistic(rows.where("split = 'train'"), features, label, class_weight)
    scored = score(rows.where("split = 'test'"), params, features)
    return HoldoutResult(
        params, prediction_table(scored, id_col, label, threshold), rows, n_train
    )


def fit_per_group(
    df: DataFrame,
    group: str,
    features: Sequence[str],
    label: str,
    config: LogisticConfig = LogisticConfig(),
) -> DataFrame:
    """Fit a model for each non-null group that has both classes, and include its ``n_train``."""
    rows = (
        labelled(df, label)
        .where(f"{quoted(group)} IS NOT NULL")
        .select(group, *features, label)
    )
    scalers = checkpoint(fit_scaler(rows, features, [group]).drop("n_rows"))
    # With all coefficients set to 1, a feature's contribution is its standardised value.
    lookup = pivot_model_params(
        scalers.withColumn("coefficient", F.lit(1.0)), features, [group]
    )
    standardised = lookup_join(rows, checkpoint(lookup), [group], "left").select(
        group, label, *named(**contribution_exprs(features))
    )
    coefficients = group_coefficients(standardised, group, features, label, config)
    scaler_defaults = {"train_median": 0.0, "train_mean": 0.0, "train_scale": 1.0}
    params = coefficients.join(scalers, [group, "term"], "left").fillna(scaler_defaults)
    return params.select(group, "n_train", *TERM_COLUMNS)


def group_coefficients(
    rows: DataFrame,
    group: str,
    features: Sequence[str],
    label: str,
    config: LogisticConfig,
) -> DataFrame:
    """Return ``n_train, term, coefficient`` for each group with both classes, without rescaling.

    A group that fits in one block is solved in a single task. Larger groups stay distributed and
    share passes over the data, in batches of ``LARGE_GROUPS_PER_WAVE`` groups.
    """
    spark = rows.sparkSession
    rows = labelled(rows, label).selectExpr(
        f"{quoted(group)} AS _group", *training_columns(features, label)
    )
    class_counts = rows.groupBy("_group").agg(
        *named(
            zeros=f"count_if({quoted(label)} = 0)",
            ones=f"count_if({quoted(label)} = 1)",
        )
    )
    group_sizes = checkpoint(
        class_counts.where("_group IS NOT NULL AND zeros > 0 AND ones > 0")
    )
    is_small = f"zeros + ones <= {block_bytes(spark) // (8 * (len(features) + 1))}"
    schema = StructType([group_sizes.schema["_group"]]).toNullable()
    schema.add("n_train", "long").add("term", "string").add("coefficient", "double")
    arrow_schema = to_arrow_schema(schema)
    identity_scaler = Scaler.identity(len(features))

    def to_coefficient_table(key: object, n_train: int, fit: FitState) -> pa.Table:
        terms = [*features, INTERCEPT]
        columns = [[key] * len(terms), [n_train] * len(terms), terms, fit.weights]
        return pa.table(columns, schema=arrow_schema)

    def fit_small_group(group_table: pa.Table) -> pa.Table:
        block = to_training_block(group_table.columns[1:])
        fit = FitState(
            features, identity_scaler, np.bincount(block[-1].astype(int)), config
        )
        while not fit.converged:
            fit.advance(fit.sums(block))
        return to_coefficient_table(
            group_table["_group"][0].as_py(), len(group_table), fit
        )

    def fit_large_groups(batch: Sequence[Row]) -> DataFrame:
        keys = pa.array([key for key, _, _ in batch], arrow_schema.field("_group").type)
        slots = spark.createDataFrame(
            pa.table({"_group": keys, "_slot": range(len(batch))})
        )
        batch_df = rows.join(F.broadcast(slots), "_group").sortWithinPartitions("_slot")
        fits = [
            FitState(features, identity_scaler, row[1:], config, [slot])
            for slot, row in enumerate(batch)
        ]
        with training_blocks(batch_df, features, label, part="_slot") as blocks:
            run_fits(blocks, fits)
        tables = [
            to_coefficient_table(row[0], sum(row[1:]), fit)
            for row, fit in zip(batch, fits)
        ]
        return spark.createDataFrame(pa.concat_tables(tables).combine_chunks())

    small_groups_df = lookup_join(
        rows, group_sizes.where(is_small).select("_group"), ["_group"], "left_semi"
    )
    coefficient_dfs = [
        small_groups_df.groupBy("_group").applyInArrow(fit_small_group, schema)
    ]
    large_groups = group_sizes.where(f"NOT ({is_small})").toLocalIterator()
    while batch := list(islice(large_groups, LARGE_GROUPS_PER_WAVE)):
        coefficient_dfs.append(fit_large_groups(batch))
    return union_by_name(*coefficient_dfs).withColumnRenamed("_group", group)


def _init_fit(
    terms: Sequence[Row],
    features: Sequence[str],
    label: str,
    config: LogisticConfig,
    parts: Sequence[int] = (0,),
) -> FitState:
    """Initialise a fit from scaler terms that include the label, whose mean gives the class counts."""
    label_stats = next((row for row in terms if row.term == label), None)
    if label_stats is None:
        raise ValueError("training needs both classes, but has no rows")
    n_positive = round(label_stats.train_mean * label_stats.n_rows)
    scaler = Scaler.from_terms(terms, features)
    return FitState(
        features, scaler, (label_stats.n_rows - n_positive, n_positive), config, parts
    )


def _parameter_table(
    spark: SparkSession,
    features: Sequence[str],
    key: str,
    fits: Mapping[str | int, FitState],
) -> DataFrame:
    rows = []
    for name, fit in fits.items():
        terms = zip(features, *fit.scaler, fit.weights)
        rows += [(name, *term) for term, used in zip(terms, fit.used) if used]
        rows.append((name, INTERCEPT, 0.0, 0.0, 1.0, fit.weights[-1]))
    return spark.createDataFrame(pa.table(dict(zip((key, *TERM_COLUMNS), zip(*rows)))))
