"""Test model quality and fairness metrics against hand-computed values."""

from math import nan

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from modelward.operators import bootstrap, fairness, metrics
from modelward.operators.fingerprints import fingerprint
from tests.support.compare import assert_same_rows

# True negatives, false positives, false negatives and true positives in each smoker group.
CONFUSION_COUNTS_BY_GROUP = {0: (845, 462, 133, 141), 1: (144, 180, 24, 71)}


@pytest.fixture(scope="module")
def predictions(spark):
    rows = [
        (smoker, *divmod(cell, 2))
        for smoker, counts in CONFUSION_COUNTS_BY_GROUP.items()
        for cell, count in enumerate(counts)
        for _ in range(count)
    ]
    rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows)]
    return spark.createDataFrame(
        rows_with_ids, "id long, smoker int, y_true int, y_pred int"
    )


def make_noisy_scores(spark, n_rows: int):
    label_expr = "int(id % 4 = 0)"
    score_expr = f"(pmod(xxhash64(id), 1000000) / 1e6 + 0.3 * {label_expr}) / 1.3"
    columns = f"{label_expr} AS y_true", f"if(id % 3 = 0, 0.5, {score_expr}) AS y_score"
    return spark.range(n_rows).selectExpr(*columns)


def test_confusion_matrix_and_f1(predictions):
    assert metrics.confusion_matrix(predictions).head() == (989, 642, 157, 212)
    assert metrics.f1_score(predictions).head().f1 == 424 / 1223
    assert metrics.f1_score(predictions.filter("y_true + y_pred = 0")).head().f1 == 0


def test_fairness_report_joins_attributes_by_id(predictions):
    attributes_df = predictions.orderBy("id", ascending=False)
    report_df = fairness.fairness_report(
        predictions.drop("smoker"), attributes_df, "id", "smoker"
    )
    rates = 603 / 1581, 251 / 419, 141 / 274, 71 / 95
    assert report_df.head() == (rates[1] - rates[0], rates[3] - rates[2], *rates)
    assert (
        fairness.demographic_parity_diff(predictions, "smoker").head()
        == report_df.head()[:1]
    )
    assert (
        fairness.equal_opportunity_diff(predictions, "smoker").head()
        == report_df.head()[1:2]
    )


def test_group_without_rows_or_positives_has_zero_rate(predictions):
    df = predictions.filter("smoker = 1 AND y_true = 0")
    assert fairness.positive_rate(df, "smoker").collect() == [(0, 0), (1, 180 / 324)]
    assert fairness.true_positive_rate(df, "smoker").collect() == [(0, 0), (1, 0)]
    assert fairness.fairness_gaps(df.limit(0), "smoker").head() == (0,) * 6


def test_cohort_counts(predictions):
    counts_df = fairness.cohort_counts(predictions, "smoker", "y_true")
    actual = sorted(counts_df.select("smoker", "n_rows", "n_positive").collect())
    assert actual == [(0, 1581, 274), (1, 419, 95)]


def test_auc_gives_half_credit_to_tied_scores(session):
    df = session.createDataFrame(
        zip([0, 0, 1, 1], [0.1, 0.5, 0.5, 0.9]), ["y_true", "y_score"]
    )
    assert metrics.roc_auc(df).head().roc_auc == 0.875
    assert metrics.brier_score(df).head().brier == pytest.approx(0.13)
    assert metrics.roc_auc(df.filter("y_true = 1")).head().roc_auc is None


def test_auc_is_invariant_to_monotonic_score_transform(spark, cramped):
    transformed_df = make_noisy_scores(cramped, 5000).selectExpr(
        "y_true", "exp(9 * y_score) - 50 AS y_score"
    )
    assert_same_rows(
        metrics.roc_auc(transformed_df),
        metrics.roc_auc(make_noisy_scores(spark, 5000)),
        1e-14,
    )


def test_summaries_stay_small_and_accurate_for_narrow_score_range(spark):
    df = make_noisy_scores(spark, 200_000).selectExpr(
        "y_true", "0.4 + y_score / 1e7 AS y_score", "y_score > 0.7 AS part"
    )
    summaries_df = metrics.score_summaries(df, ["part"])
    assert {len(row.points) for row in summaries_df.collect()} == {
        metrics.SUMMARY_POINTS
    }
    expected_auc = pytest.approx(metrics.roc_auc(df).head().roc_auc, abs=7e-4)
    assert metrics.auc_from_summaries(summaries_df, []).head() == (
        50_000,
        150_000,
        expected_auc,
    )


@given(st.integers(1, 10**12), st.lists(st.floats(0, 1), max_size=4))
def test_bootstrap_draws_across_blocks_sum_to_row_count(n_rows, split_fractions):
    ranks = sorted(
        [0, n_rows, *(int(fraction * n_rows) for fraction in split_fractions)]
    )
    draws = np.diff(
        [bootstrap.count_draws_below(rank, n_rows, 5, seed=1) for rank in ranks], axis=0
    )
    assert (draws >= 0).all() and (draws.sum(axis=0) == n_rows).all()


def test_multi_block_bootstrap_is_deterministic_and_approximates_closed_form(
    spark, cramped
):
    df = make_noisy_scores(spark, 5 * bootstrap.SCORES_PER_BLOCK)
    errors = bootstrap.bootstrap_errors(df).toArrow()
    repartitioned_errors = bootstrap.bootstrap_errors(
        make_noisy_scores(cramped, df.count()).repartition(3)
    )
    assert_same_rows(errors, repartitioned_errors, 1e-12)
    expected = df.selectExpr(
        f"stddev({metrics.SQUARED_ERROR}) / sqrt(count(*))"
    ).head()[0]
    assert errors["brier_se"][0].as_py() == pytest.approx(expected, rel=0.2)
    assert_same_rows(errors.select(["roc_auc"]), metrics.roc_auc(df))


def test_fingerprint_depends_on_multiset_of_rounded_rows(spark):
    tables = {
        "plain": [(1, 0.25), (2, 0.0)],
        "same": [(2, -0.0), (1, 0.2500001)],
        "changed": [(1, 0.250001), (2, 0.0)],
        "swapped": [(2, 0.25), (1, 0.0)],
        "null": [(1, 0.25), (2, None)],
        "nan": [(1, 0.25), (2, nan)],
        "two more": [(1, 0.25), (2, 0.0), (3, 1.0), (3, 1.0)],
        "two others": [(1, 0.25), (2, 0.0), (4, 1.0), (4, 1.0)],
    }
    rows = [(name, *row) for name, table in tables.items() for row in table]
    df = spark.createDataFrame(rows, ["name", "id", "x"])
    fingerprints_df = fingerprint(df, ["id", "x"], by=["name"])
    digests = {row.name: row.sha256 for row in fingerprints_df.collect()}
    assert digests.pop("same") == digests["plain"]
    assert len(set(digests.values())) == len(digests)
