"""Test that quantile selection within sketch-based brackets matches counting every value."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from modelward.operators import brackets, quantiles
from modelward.operators.drift import BinningConfig, baseline_bins, quantile_edges
from modelward.operators.latency import latency_summary
from modelward.operators.quantiles import (
    column_medians,
    even_positions,
    feature_profile,
    rank_near_positions,
)
from modelward.workspace import BLOCK_SETTING
from tests.support.compare import assert_same_rows

N_ROWS = 60_000
COLUMNS = ["smooth", "tied", "gappy", "crowded", "void"]


@pytest.fixture(scope="module")
def values() -> pa.Table:
    rng = np.random.default_rng(0)
    lognormal = rng.lognormal(size=N_ROWS)
    uniform = rng.random(N_ROWS)
    site = np.where(uniform < 0.9, 0, rng.integers(1, 4, N_ROWS))
    site[0] = 9
    return pa.table(
        {
            "site": site,
            "ward": pa.array(site, mask=site == 0),
            "smooth": lognormal,
            "tied": np.where(uniform < 1 / 3, 1.0, lognormal.round(2)),
            "gappy": np.select(
                [uniform < 0.3, uniform < 0.31], [np.nan, np.inf], lognormal
            ),
            # Thousands of distinct values lie within the tolerance of every bin edge.
            "crowded": 5 + 1e-8 * uniform,
            "void": pa.nulls(N_ROWS, pa.float64()),
        }
    )


@pytest.fixture(scope="module")
def sides(spark, values, tmp_path_factory):
    """Read the same table in a default session and in one that forces the large-input plan."""
    path = tmp_path_factory.mktemp("brackets") / "values.parquet"
    pq.write_table(values, path, row_group_size=10_000)
    session = spark.newSession()
    session.conf.set(BLOCK_SETTING, 16 << 10)
    session.conf.set("spark.sql.files.maxPartitionBytes", 256 << 10)
    return spark.read.parquet(str(path)), session.read.parquet(str(path))


@pytest.mark.parametrize("by", [[], ["ward"]])
def test_profiles_are_identical_across_plans(sides, by, monkeypatch):
    monkeypatch.setattr(brackets, "_SKETCHES_PER_MERGE", 2)
    # Sums are reproducible only down to 2^-52, and the squares for "crowded" fall below that.
    columns = [name for name in COLUMNS if name != "crowded"]
    assert_same_rows(*(feature_profile(df, columns, by) for df in sides), tolerance=0)


@pytest.mark.parametrize("by", [[], ["site"]])
def test_edges_and_bin_counts_are_identical_across_plans(sides, by):
    binning = BinningConfig(COLUMNS, fill=["gappy", "void"], by=by)
    assert_same_rows(*(baseline_bins(df, binning).bins for df in sides), tolerance=0)


def test_bin_edges_match_numpy(sides, values):
    raw = values["gappy"].to_numpy()
    imputed = np.where(np.isfinite(raw), raw, np.median(raw[np.isfinite(raw)]))
    [(_, edges)] = quantile_edges(
        sides[1], BinningConfig(["gappy"], ["gappy"], n_bins=7)
    ).collect()
    np.testing.assert_allclose(
        edges, np.quantile(imputed, np.arange(1, 7) / 7), rtol=1e-14
    )


def test_arbitrary_quantiles_match_numpy(sides, values):
    probabilities = [1, 0.999, 0.123456, 0.001, 0]
    pdf = values.to_pandas().replace(np.inf, np.nan)
    for row in quantiles.column_quantiles(
        sides[1], COLUMNS, probabilities, ["site"]
    ).collect():
        group_values = pdf[row.feature][pdf.site == row.site].dropna()
        np.testing.assert_allclose(
            np.float64(row.quantiles), group_values.quantile(probabilities), rtol=1e-12
        )
        assert row.n_values == len(group_values)
    with pytest.raises(ValueError, match="from 0 to 1"):
        quantiles.column_quantiles(sides[0], COLUMNS, [50])


@pytest.mark.parametrize("elapsed_ms", ["tied", "gappy", "void"])
def test_latency_summary_uses_brackets_for_large_input(sides, elapsed_ms, monkeypatch):
    def spy_sketch_columns(*args):
        calls.append(args)
        return original_sketch_columns(*args)

    original_sketch_columns = brackets.sketch_columns
    calls = []
    monkeypatch.setattr(brackets, "sketch_columns", spy_sketch_columns)
    log_dfs = (df.selectExpr("*", "site + 1 AS n_queries") for df in sides)
    assert_same_rows(
        *(latency_summary(log_df, elapsed_ms) for log_df in log_dfs), tolerance=1e-9
    )
    assert len(calls) == 1


def test_only_values_within_brackets_are_ranked(sides):
    ranked_df = rank_near_positions(sides[1], ["smooth"], [], even_positions(10))
    n_ranked, n_values = ranked_df.selectExpr("count(*)", "sum(n)").head()
    assert n_values == N_ROWS and n_ranked < 0.06 * N_ROWS


def test_brackets_are_widened_when_target_rank_is_outside(sides, values, monkeypatch):
    def biased_sketch_columns(*args):
        sketches_df = original_sketch_columns(*args)
        shifted_grid_expr = (
            "transform(grid, (_, step) -> grid[greatest(step - 40, 0)]) AS grid"
        )
        attempts.append(sketches_df)
        return sketches_df.selectExpr("* EXCEPT (grid)", shifted_grid_expr)

    original_sketch_columns = brackets.sketch_columns
    attempts = []
    monkeypatch.setattr(quantiles.brackets, "sketch_columns", biased_sketch_columns)
    [(_, median)] = column_medians(sides[1], ["smooth"]).collect()
    assert (
        median == pytest.approx(np.median(values["smooth"]), rel=1e-15)
        and len(attempts) == 3
    )
