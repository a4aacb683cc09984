"""Test quantiles, histograms and drift metrics against hand-computed values and NumPy."""

import math
import random

import numpy as np
import pytest

from modelward.operators import drift
from modelward.operators.drift import BinningConfig
from modelward.operators.latency import latency_summary
from modelward.operators.quantiles import column_medians


def values(spark, numbers):
    return spark.createDataFrame(
        [(None if x is None else float(x),) for x in numbers], "x double"
    )


@pytest.mark.parametrize(
    ("base", "current", "expected"),
    [
        pytest.param(
            [1, 2, 3, 4], [1, 2.5, 3, 4], 0.274653, id="a value on an edge goes up"
        ),
        pytest.param(
            [1, 2, 3, 4], [9, 9], 6.907742, id="a bin empty on one side counts"
        ),
        pytest.param([5, 5, 5], [9, 9], 0, id="a constant baseline hides a rise"),
        pytest.param([1, 2, None], [1, 2, None], 0, id="equal tables"),
        pytest.param(
            [1, 2], [1, 2, None, None], math.log(2) / 2, id="missing rows lower shares"
        ),
        pytest.param([None], [1], None, id="no baseline values"),
    ],
)
def test_psi_over_two_bins(spark, base, current, expected):
    (row,) = drift.psi(
        values(spark, base), values(spark, current), ["x"], n_bins=2
    ).collect()
    assert row == ("x", pytest.approx(expected, abs=1e-6))


@pytest.mark.parametrize(
    ("current", "expected"), [([1, 2, None, None], 0), ([None], None)]
)
def test_psi_over_binned_rows_only(spark, current, expected):
    psi_df = drift.psi(
        values(spark, [1, 2]), values(spark, current), ["x"], 2, binned_only=True
    )
    assert psi_df.head().psi == expected


def test_median_imputed_bins_match_numpy_on_many_small_groups(session):
    rng = random.Random(0)
    population = [None, None, 1.0, 2.0, 2.0, 3.5, 7.0, 8.0, 20.0]
    datasets = [
        {g: [5.0, *rng.choices(population, k=rng.randrange(9))] for g in range(300)}
        for _ in "ab"
    ]
    baseline_df, current_df = (
        session.createDataFrame(
            [(g, x) for g in dataset for x in dataset[g]], "g int, x double"
        )
        for dataset in datasets
    )
    bins = drift.compare_bins(
        baseline_df, current_df, BinningConfig(["x"], fill=["x"], by=["g"])
    ).collect()
    assert len(bins) == 300
    for row in bins:
        raw = [np.array(dataset[row.g], float) for dataset in datasets]
        imputed = [np.nan_to_num(sample, nan=np.nanmedian(sample)) for sample in raw]
        edges = np.quantile(imputed[0], np.arange(1, 10) / 10)
        counts = [
            np.bincount(np.digitize(sample, edges - 1e-9), minlength=10)
            for sample in imputed
        ]
        assert row.edges == pytest.approx(edges)
        np.testing.assert_array_equal([row.baseline_counts, row.current_counts], counts)


def test_histogram_keeps_empty_bins_and_counts_nulls_in_denominator(spark):
    binning = BinningConfig(["x"], n_bins=4)
    edges_df = drift.quantile_edges(values(spark, [1, 1, 1, 5, 9]), binning)
    assert edges_df.collect() == [("x", [1, 1, 5])]
    bins = drift.histogram(
        values(spark, [-7, 1, 4.9, None]), edges_df, binning
    ).collect()
    assert [row[1:] for row in bins] == [
        (0, 1, 0.25),
        (1, 0, 0),
        (2, 2, 0.5),
        (3, 0, 0),
    ]


def test_psi_band_boundaries(spark):
    banded_df = drift.with_psi_band(values(spark, [0.099, 0.1, 0.2, 0.201, None]), "x")
    expected = ["stable", "moderate", "moderate", "significant", None]
    assert [row.band for row in banded_df.collect()] == expected


def test_label_kl_measures_divergence_of_current_from_baseline(spark):
    def make_labels(n_positive: int):
        return spark.range(1000).selectExpr(f"int(id < {n_positive}) AS y")

    expected = 0.3 * math.log(0.3 / 0.2) + 0.7 * math.log(0.7 / 0.8)
    divergence = drift.label_kl(make_labels(200), make_labels(300), "y").head()
    assert divergence == (pytest.approx(expected), 0.2, 0.3)
    assert drift.label_kl(make_labels(0), make_labels(0), "y").head() == (0, 0, 0)
    assert drift.label_kl(make_labels(0), make_labels(1000), "y").head()[
        0
    ] == pytest.approx(-math.log(1e-9))
    assert drift.label_kl(make_labels(5), make_labels(5).limit(0), "y").head() == (
        None,
        0.005,
        None,
    )


def test_median_of_column_with_hot_value(session):
    df = session.range(30_000).selectExpr("if(id % 3 = 0, -1, id * id) AS x")
    expected = np.median([-1 if i % 3 == 0 else i**2 for i in range(30_000)])
    assert column_medians(df, ["x"]).collect() == [("x", expected)]


def test_latency_percentile_is_interpolated_across_batches(session):
    batches = [
        (30.0, 30),
        (60.0, 30),
        (90.0, 30),
        (120.0, 30),
        (5.0, 0),
        (-1.0, 30),
        (None, 30),
    ]
    summary_df = latency_summary(
        session.createDataFrame(batches, ["ms", "n"]), "ms", "n"
    )
    assert summary_df.head() == pytest.approx((4, 2.5, 3.85, 400))
