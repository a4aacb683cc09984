"""Feature drift (PSI) and label drift (KL divergence) of a current table against a baseline.

Bins are half-open, cut at the baseline's quantiles and unbounded at both ends; duplicate edges are
kept. Missing values are not binned, except for the features listed in ``fill``, which are first
imputed with the median of their own dataset (baseline or current).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelward.functions.measures import (
    RATE_EPSILON,
    MIN_BIN_SHARE,
    bernoulli_kl,
    classify_psi,
    population_stability_index,
)
from modelward.functions.sql import (
    finite_or_null_sql,
    literal,
    to_sql_literals,
    named,
    quoted,
)
from modelward.operators.joins import (
    can_broadcast,
    lookup_join,
    salted_join,
    combine_reports,
)
from modelward.operators.metrics import label_summary
from modelward.operators.quantiles import (
    even_positions,
    even_quantiles,
    melt,
    with_feature_names,
    rank_near_positions,
)
from modelward.workspace import checkpoint


@dataclass(frozen=True)
class BinningConfig:
    """The columns to bin and the binning options.

    ``by`` lists non-null grouping columns; each group is binned by its own baseline. A value within
    ``tolerance`` below an edge is treated as equal to it, so that interpolation error does not
    shift tied values into another bin.
    """

    cols: Sequence[str]
    fill: Sequence[str] = ()
    by: Sequence[str] = ()
    n_bins: int = 10
    tolerance: float = 1e-9

    def __post_init__(self) -> None:
        if self.n_bins < 2:
            raise ValueError(f"n_bins must be at least 2, not {self.n_bins}")

    @property
    def keys(self) -> list[str]:
        return [*self.by, "feature"]

    @property
    def is_filled(self) -> str:
        return f"feature IN ({to_sql_literals(self.fill)})" if self.fill else "false"

    @property
    def n_filled(self) -> str:
        return f"if({self.is_filled}, n_missing, 0)"


class Baseline(NamedTuple):
    """A baseline's checkpointed ``edges``, and its ``bins``: the same rows with bin counts added."""

    edges: DataFrame
    bins: DataFrame


def quantile_edges(baseline_df: DataFrame, binning: BinningConfig) -> DataFrame:
    """Compute each feature's exact interior ``edges``, or NULL if it has no baseline values."""
    return _exact_edges(_rank_baseline(baseline_df, binning), binning)


def approximate_edges(
    baseline_df: DataFrame, binning: BinningConfig, sketch_size: int = 16384
) -> DataFrame:
    """Estimate ``edges`` with a KLL sketch per feature, in a single scan and without sorting.

    At the default size, an edge's rank error is below 0.02% of the rows with 99% confidence.
    """
    sketches = {
        name: f"kll_sketch_agg_double({finite_or_null_sql(name)}, {sketch_size:d})"
        for name in binning.cols
    }
    fractions = to_sql_literals(
        step / binning.n_bins for step in range(1, binning.n_bins)
    )
    quantiles_expr = f"kll_sketch_get_quantile_double(sketch, array({fractions}))"
    return (
        baseline_df.groupBy(*binning.by)
        .agg(*named(**sketches))
        .unpivot(list(binning.by), list(binning.cols), "feature", "sketch")
        .withColumn(
            "edges",
            F.expr(f"if(kll_sketch_get_n_double(sketch) > 0, {quantiles_expr}, NULL)"),
        )
        .drop("sketch")
    )


def baseline_bins(
    baseline_df: DataFrame, binning: BinningConfig, edges: DataFrame | None = None
) -> Baseline:
    """Bin the baseline at ``edges``, by default its exact quantiles, and count the rows per bin.

    The value counts computed for exact quantiles are reused for the bin counts, which avoids an
    extra scan.
    """
    if edges is None:
        ranked = _rank_baseline(baseline_df, binning)
        edges = checkpoint(_exact_edges(ranked, binning))
        bin_stats = _aggregate_bins(
            ranked.select(*binning.by, "slot", "value", "n"), edges, binning, ()
        )
    else:
        edges = checkpoint(edges)
        bin_stats = compute_bin_stats(baseline_df, edges, binning)
    return Baseline(edges, with_bin_counts(edges, bin_stats, binning, "baseline"))


def compare_bins(
    baseline_df: DataFrame,
    current_df: DataFrame,
    binning: BinningConfig,
    per: Sequence[str] = (),
    edges: DataFrame | None = None,
) -> DataFrame:
    """Return ``edges, n_baseline, baseline_counts, n_current, current_counts`` for each feature.

    The row count of an empty dataset is NULL. ``per`` groups the current rows, for example by
    week, giving one row for each group present in the data.
    """
    baseline = baseline_bins(baseline_df, binning, edges)
    bin_stats = compute_bin_stats(current_df, baseline.edges, binning, per)
    return with_bin_counts(baseline.bins, bin_stats, binning, "current", per)


def histogram(df: DataFrame, edges: DataFrame, binning: BinningConfig) -> DataFrame:
    """Return the count ``n`` and ``share`` of all rows for every ``bin``, including empty bins."""
    bins = baseline_bins(df, binning, edges.filter("edges IS NOT NULL")).bins
    exploded = bins.selectExpr("*", "posexplode(baseline_counts) AS (bin, n)")
    return exploded.select(*binning.keys, "bin", "n", *named(share="n / n_baseline"))


def compute_bin_stats(
    df: DataFrame, edges: DataFrame, binning: BinningConfig, per: Sequence[str] = ()
) -> DataFrame:
    """Compute the count ``n``, minimum ``low`` and maximum ``high`` per ``bin``.

    Missing values have a NULL ``bin``. This is a single aggregation with a few rows per feature
    and group, so ``df`` may be a streaming DataFrame.
    """
    long_df = melt(df, binning.cols, [*binning.by, *per])
    return _aggregate_bins(long_df.selectExpr("*", "1 AS n"), edges, binning, per)


def with_bin_counts(
    edges: DataFrame,
    bin_stats: DataFrame,
    binning: BinningConfig,
    side: str,
    per: Sequence[str] = (),
) -> DataFrame:
    """Add the row count ``n_<side>`` and the array of bin counts ``<side>_counts`` to ``edges``.

    Imputation needs only the median's bin, which can be derived from ``bin_stats``: either both
    middle values are in one bin, or they are the maximum of one bin and the minimum of the next.
    """
    keys = [*binning.keys, *per]
    n_binned = "sum(if(bin IS NULL, 0, n))"
    partition_by = f"PARTITION BY {', '.join(map(quoted, keys))}"
    median_offset = f"2 * {n_binned} OVER ({partition_by} ORDER BY bin) - {n_binned} OVER ({partition_by})"
    feature_stats = (
        bin_stats.selectExpr("*", f"{median_offset} AS past")
        .groupBy(*keys)
        .agg(
            *named(
                **{f"n_{side}": "sum(n)"},
                _sizes="map_from_entries(collect_list((coalesce(bin, -1), n)))",
                _middle="(min(if(past >= 0, high, NULL)) + min(if(past > 0, low, NULL))) / 2",
            )
        )
    )
    is_median_bin = (
        f"b = size(filter(edges, e -> _middle >= e - {literal(binning.tolerance)}))"
    )
    n_imputed = f"if({binning.is_filled} AND _middle IS NOT NULL AND {is_median_bin}, _sizes[-1], 0)"
    bin_count = f"coalesce(_sizes[b], 0) + coalesce({n_imputed}, 0)"
    counts_expr = f"transform(sequence(0, {binning.n_bins - 1}), b -> {bin_count}) AS {side}_counts"
    if not per:
        joined = edges.join(feature_stats, binning.keys, "left")
    elif binning.by:
        joined = lookup_join(feature_stats, checkpoint(edges), binning.keys)
    else:
        joined = feature_stats.join(F.broadcast(edges), "feature")
    return joined.selectExpr("*", counts_expr).drop("_sizes", "_middle")


def _rank_baseline(baseline_df: DataFrame, binning: BinningConfig) -> DataFrame:
    positions = even_positions(binning.n_bins, binning.n_filled)
    return rank_near_positions(
        baseline_df, binning.cols, binning.by, positions, binning.tolerance
    )


def _exact_edges(ranked: DataFrame, binning: BinningConfig) -> DataFrame:
    quantiles = even_quantiles(ranked, binning.keys, binning.n_bins, binning.n_filled)
    return quantiles.withColumnRenamed("quantiles", "edges")


def _aggregate_bins(
    long_df: DataFrame, edges: DataFrame, binning: BinningConfig, per: Sequence[str]
) -> DataFrame:
    slot_expr = f"int(array_position(array({to_sql_literals(binning.cols)}), feature) - 1) AS slot"
    edges = edges.selectExpr(*map(quoted, binning.by), slot_expr, "edges")
    # Without groups, edges has one row per column regardless of data size, so it is safe to broadcast.
    if not binning.by or can_broadcast(edges):
        long_df = long_df.join(F.broadcast(edges), [*binning.by, "slot"])
    else:
        counts = long_df.groupBy(*binning.by, *per, "slot", "value").agg(
            *named(n="sum(n)")
        )
        long_df = salted_join(counts, edges, [*binning.by, "slot"], key_source=long_df)
    adjusted_edges = (
        f"edges[{i}] - {literal(binning.tolerance)}" for i in range(binning.n_bins - 1)
    )
    bin_index = " + ".join(f"int(value >= {edge})" for edge in adjusted_edges)
    bin_stats = long_df.groupBy(*binning.by, *per, "slot", *named(bin=bin_index)).agg(
        *named(n="sum(n)", low="min(value)", high="max(value)")
    )
    return with_feature_names(bin_stats, binning.cols)


def with_psi(
    bins: DataFrame, eps: float = MIN_BIN_SHARE, binned_only: bool = False
) -> DataFrame:
    """Add ``psi`` to the output of ``compare_bins``; NULL without baseline values or current rows.

    Bin shares are relative to each dataset's total row count or, with ``binned_only``, to its
    number of binned rows.
    """

    def bin_shares_sql(side: str) -> str:
        n_binned = f"aggregate({side}_counts, 0L, (total, n) -> total + n)"
        denominator = n_binned if binned_only else f"n_{side}"
        is_defined = f"edges IS NOT NULL AND {denominator} > 0"
        return f"if({is_defined}, transform({side}_counts, part -> try_divide(part, {denominator})), NULL)"

    return bins.withColumn(
        "psi",
        population_stability_index(
            bin_shares_sql("baseline"), bin_shares_sql("current"), eps
        ),
    )


def with_psi_band(df: DataFrame, col: str = "psi") -> DataFrame:
    """Add ``band``: 'stable', 'moderate' or 'significant'."""
    return df.withColumn("band", classify_psi(quoted(col)))


def psi(
    baseline_df: DataFrame,
    current_df: DataFrame,
    cols: Sequence[str],
    n_bins: int = 10,
    eps: float = MIN_BIN_SHARE,
    fill: Sequence[str] = (),
    binned_only: bool = False,
) -> DataFrame:
    """Compute the population stability index ``psi`` of each ``feature``, using shared scans."""
    bins = compare_bins(
        baseline_df, current_df, BinningConfig(cols, fill, n_bins=n_bins)
    )
    return with_psi(bins, eps, binned_only).select("feature", "psi")


def psi_pivot_exprs(cols: Sequence[str]) -> dict[str, str]:
    """Build aggregate expressions that pivot ``feature, psi`` rows into ``psi_<feature>`` columns."""
    return {
        f"psi_{name}": f"max(if(feature = {literal(name)}, psi, NULL))" for name in cols
    }


def label_kl(
    baseline_df: DataFrame, current_df: DataFrame, label: str, eps: float = RATE_EPSILON
) -> DataFrame:
    """Return both positive rates and ``kl_label``, the KL divergence of current from baseline."""
    rates = combine_reports(
        label_summary(baseline_df, label).selectExpr(
            "positive_rate AS baseline_positive_rate"
        ),
        label_summary(current_df, label).selectExpr(
            "positive_rate AS shifted_positive_rate"
        ),
    )
    divergence = bernoulli_kl("shifted_positive_rate", "baseline_positive_rate", eps)
    return rates.select(*named(kl_label=divergence), "*")


def drift_report(
    baseline_df: DataFrame,
    current_df: DataFrame,
    cols: Sequence[str],
    label: str,
    fill: Sequence[str] = (),
    binned_only: bool = False,
    n_bins: int = 10,
    eps: float = MIN_BIN_SHARE,
) -> DataFrame:
    """Return one row with ``psi_<feature>`` for each column, then the columns of ``label_kl``."""
    psi_df = psi(baseline_df, current_df, cols, n_bins, eps, fill, binned_only)
    return combine_reports(
        psi_df.agg(*named(**psi_pivot_exprs(cols))),
        label_kl(baseline_df, current_df, label),
    )
