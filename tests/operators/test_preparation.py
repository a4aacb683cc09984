"""Test train/test splitting, imputation, scaling, class weighting and fitting on synthetic data."""

from collections import Counter
from math import inf, nan

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from modelward.operators import classifier, logistic, scoring
from modelward.operators.classifier import fit_per_group, fit_logistic
from modelward.operators.logistic import FitState, LogisticConfig
from modelward.operators.preparation import (
    Scaler,
    with_balanced_weights,
    impute_group_median,
    impute_median,
    select_features,
    standardize,
)
from modelward.operators.scoring import apply_threshold, score
from modelward.operators.split import stratified_split, training_quotas
from modelward.operators.vector_sums import collect_sums
from tests.support.compare import assert_same_rows


def column(df, name: str) -> list:
    return [row[name] for row in df.orderBy("id").collect()]


def make_df_with_ids(spark, schema: str, *columns):
    rows = [(row_id, *values) for row_id, values in enumerate(zip(*columns))]
    return spark.createDataFrame(rows, f"id long, {schema}")


@pytest.fixture(scope="module")
def examples(spark):
    rng = np.random.default_rng(0)
    a = rng.normal(5, 2, 300)
    b = rng.exponential(size=300)
    labels = (a - 2 * b + rng.logistic(size=300) > 5).astype(int)
    return make_df_with_ids(
        spark, "a double, b double, y int", a.tolist(), b.tolist(), labels.tolist()
    )


def test_split_has_exact_quotas_regardless_of_partitioning(spark):
    df = spark.range(10_000).selectExpr("id", "int(id < 1847) AS y")
    split_rows = stratified_split(df, "id", "y").collect()
    assert Counter(row.y for row in split_rows if row.split == "test") == {
        0: 1631,
        1: 369,
    }
    assert sorted(stratified_split(df.repartition(5), "id", "y").collect()) == sorted(
        split_rows
    )
    assert sorted(stratified_split(df, "id", "y", seed=1).collect()) != sorted(
        split_rows
    )


@given(st.integers(1, 10**13), st.integers(1, 10**13))
def test_quotas_are_proportional_and_sum_to_training_size(n_negative, n_positive):
    quotas = training_quotas({0: n_negative, 1: n_positive}, 0.2)
    total = n_negative + n_positive
    assert sum(quotas.values()) == total * 4 // 5
    assert abs(quotas[1] * total - n_positive * (total * 4 // 5)) < total


def test_quota_ties_are_broken_by_lowest_label():
    assert training_quotas({1: 2, 0: 2}, 0.2) == {0: 2, 1: 1}


def test_select_features_orders_columns_and_reports_missing_columns(examples):
    assert select_features(examples, "id", ["b", "a"], "y").columns == [
        "id",
        "b",
        "a",
        "y",
    ]
    with pytest.raises(ValueError, match="lacks the columns c, d"):
        select_features(examples, "id", ["c"], "y", keep=["d"])


def test_imputation_uses_exact_median_of_fit_on_rows(session):
    df = make_df_with_ids(
        session, "x double", [1.0, 2.0, 3.0, 10.0, None, nan, inf, 99.0]
    )
    imputed_df = impute_median(df, ["x"], fit_on=df.filter("id < 7"))
    assert column(imputed_df, "x") == [1, 2, 3, 10, 2.5, 2.5, 2.5, 99]


def test_scaling_uses_population_standard_deviation(session):
    df = make_df_with_ids(session, "x int, constant double", [1, 2, 3, 10], [0.1] * 4)
    scaled_df = standardize(df, ["x", "constant"])
    assert column(scaled_df, "x") == pytest.approx(
        [(x - 4) / 3.535534 for x in (1, 2, 3, 10)]
    )
    assert column(scaled_df, "constant") == [0] * 4


def test_imputes_median_per_group(session):
    group_keys = ["a", "a", "a", None, None, None, "c"]
    df = make_df_with_ids(
        session, "side string, x int", group_keys, [1, 3, None, 10, 30, None, None]
    )
    assert column(impute_group_median(df, ["x"], ["side"]), "x") == [
        1,
        3,
        2,
        10,
        30,
        20,
        None,
    ]


def test_balanced_weights(spark):
    df = make_df_with_ids(spark, "y int", [0] * 8 + [1] * 2)
    assert column(with_balanced_weights(df, "y"), "weight") == [0.625] * 8 + [2.5] * 2
    assert column(with_balanced_weights(df.filter("y = 1"), "y"), "weight") == [1, 1]


def test_threshold_is_inclusive(spark):
    df = make_df_with_ids(
        spark, "y_score double", [np.nextafter(0.5, 0).item(), 0.5, nan, None]
    )
    assert column(apply_threshold(df), "y_pred") == [0, 1, None, None]


def test_fit_matches_mllib(examples):
    prepared_df = with_balanced_weights(standardize(examples, ["a", "b"]), "y")
    expected = LogisticRegression(
        labelCol="y",
        weightCol="weight",
        regParam=1 / (0.5 * 300),
        standardization=False,
        tol=1e-12,
    ).fit(
        VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
            prepared_df
        )
    )
    actual = [
        row.coefficient
        for row in fit_logistic(examples, ["a", "b"], "y", C=0.5).collect()
    ]
    assert actual == pytest.approx(
        [*expected.coefficients, expected.intercept], abs=1e-5
    )


def test_fit_recovers_from_overshooting_step():
    block = np.array([[-1.0, -1, 1, 1], [0, 1, 0, 1]])
    state = FitState(["x"], Scaler.identity(1), (2, 2), LogisticConfig(C=1000))
    state.weights[:] = 0, 6
    while not state.converged:
        state.advance(state.sums(block))
    assert state.weights.tolist() == [0, 0]


def test_fit_raises_when_not_converged(examples):
    with pytest.raises(ArithmeticError, match="did not converge"):
        fit_logistic(examples, ["a", "b"], "y", max_iter=2)


def test_fit_is_unaffected_by_cache_eviction(spark, examples, monkeypatch):
    def clear_cache_and_collect_sums(*args):
        spark.catalog.clearCache()
        return collect_sums(*args)

    expected = fit_logistic(examples, ["a", "b"], "y").collect()
    monkeypatch.setattr(logistic, "collect_sums", clear_cache_and_collect_sums)
    assert fit_logistic(examples, ["a", "b"], "y").collect() == expected


def test_fit_raises_on_variance_overflow(examples):
    with pytest.raises(ValueError, match="too large"):
        fit_logistic(examples.selectExpr("a * 1e300 AS a", "y"), ["a"], "y")


def test_large_group_fit_matches_single_task_fit(examples, monkeypatch):
    df = examples.selectExpr("*", "id % 3 AS ward")
    single_task_models = fit_per_group(df, "ward", ["a", "b"], "y").toArrow()
    monkeypatch.setattr(classifier, "block_bytes", lambda spark: 100)
    monkeypatch.setattr(classifier, "LARGE_GROUPS_PER_WAVE", 2)
    assert_same_rows(fit_per_group(df, "ward", ["a", "b"], "y"), single_task_models)


def test_scoring_above_inline_limit_matches_inlined_scoring(
    spark, examples, monkeypatch
):
    params_df = spark.createDataFrame(
        [
            (n, term, 0.0, 1.0, 2.0, n / 10)
            for n in range(5)
            for term in ("a", "intercept")
        ],
        ["model", *scoring.TERM_COLUMNS],
    )
    inlined_scores = score(examples, params_df, ["a", "b"], by=["model"]).toArrow()
    monkeypatch.setattr(scoring, "MAX_INLINED_TERMS", 2)
    assert len(inlined_scores) == 5 * 300
    assert_same_rows(
        score(examples, params_df, ["a", "b"], by=["model"]), inlined_scores
    )
