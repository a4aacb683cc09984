"""Exact quantiles and moments, computed without collecting a group's values in a single task.

Values are counted first, which collapses duplicates before the shuffle. Cumulative counts then
give the sorted positions that each distinct value occupies. For large tables, only values near
the target positions are counted individually; see ``brackets``.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelward.functions.measures import split_double_sql
from modelward.functions.sql import finite_or_null_sql, to_sql_literals, named, quoted
from modelward.operators import brackets
from modelward.operators.joins import can_broadcast, checkpoint_with_size
from modelward.operators.ordering import running_totals
from modelward.workspace import block_bytes, estimate_size_bytes, release

HALF = Fraction(1, 2)
# SQL for the sorted position of the median.
MEDIAN_POSITION_SQL = "(n_values - 1) / 2"


def melt(df: DataFrame, cols: Sequence[str], id_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot to one ``slot, value`` row per input row and column; non-finite values become NULL.

    ``slot`` is the column's index in ``cols``, which is much cheaper to group by than its name.
    """
    id_exprs = list(map(quoted, id_cols))
    values_sql = ", ".join(f"double({quoted(name)})" for name in cols)
    exploded_df = df.selectExpr(
        *id_exprs, f"posexplode(array({values_sql})) AS (slot, value)"
    )
    return exploded_df.selectExpr(
        *id_exprs, "slot", f"{finite_or_null_sql('value')} AS value"
    )


def with_feature_names(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add the name of each ``slot`` as ``feature``."""
    return df.withColumn("feature", F.expr(f"array({to_sql_literals(cols)})[slot]"))


def value_counts(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences (``n``) of each ``value`` per ``feature``; missing values are NULL.

    Without ``by``, each feature also gets a NULL row with a count of 0, so that it appears even
    when the table is empty.
    """
    counts = melt(df, cols, by).groupBy(*by, "slot", "value").agg(*named(n="count(*)"))
    if not by:
        slots = df.sparkSession.range(0, len(cols), 1, 1)
        counts = counts.union(slots.selectExpr("int(id)", "double(NULL)", "0L"))
    return with_feature_names(counts, cols)


def rank_values(
    counts: DataFrame, by: Sequence[str], with_mean: bool = False
) -> DataFrame:
    """Prepare counts of distinct values (``value, n``) for the ``quantile`` aggregate.

    Adds ``reached``, the group's cumulative count up to and including this value, and the
    group's ``n_values``, ``n_missing`` and, if ``with_mean`` is set, ``mean``.
    """
    value_parts = enumerate(split_double_sql("value") if with_mean else ())
    weighted_parts = {f"mass_{index}": f"n * {part}" for index, part in value_parts}
    summands = {
        "present": "if(value IS NULL, 0, n)",
        "absent": "if(value IS NULL, n, 0)",
        **weighted_parts,
    }
    totals = running_totals(
        counts.select("*", *named(**summands)), by, ["value"], list(summands)
    )
    sum_sql = " + ".join(f"{name}_total" for name in weighted_parts)
    return totals.selectExpr(
        *map(quoted, counts.columns),
        "present_before + present AS reached",
        "present_total AS n_values",
        "absent_total AS n_missing",
        *([f"try_divide({sum_sql}, present_total) AS mean"] if with_mean else []),
    )


def rank_near_positions(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str],
    positions: Sequence[str],
    tolerance: float = 0.0,
) -> DataFrame:
    """Apply ``rank_values`` to ``value_counts``, at full resolution at least near ``positions``.

    Positions are SQL expressions over a group's ``feature``, ``n_values`` and ``n_missing``.
    Values within ``tolerance`` below them also keep their own rows. Elsewhere, a row may
    aggregate a range of values.
    """
    ranked = _rank_in_brackets(df, cols, by, positions, tolerance)
    return (
        rank_values(value_counts(df, cols, by), [*by, "feature"])
        if ranked is None
        else ranked
    )


def _rank_in_brackets(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str],
    positions: Sequence[str],
    tolerance: float,
) -> DataFrame | None:
    """Rank ``count_in_brackets``; return None if the table is too small or has too many groups."""
    spark = df.sparkSession
    df = df.selectExpr(*map(quoted, dict.fromkeys([*by, *cols])))
    if estimate_size_bytes(df) <= block_bytes(spark):
        return None
    melted_df = melt(df, cols, by).select(
        *named(group=brackets.group_key(by)), "slot", "value"
    )
    margin = brackets.MARGIN_STEPS
    while True:
        sketches = with_feature_names(brackets.sketch_columns(df, cols, by), cols)
        bounds = checkpoint_with_size(
            brackets.build_brackets(sketches, positions, margin)
        )
        # Without groups there is one row of brackets per column, regardless of the data size.
        if bounds.isEmpty() or (by and not can_broadcast(bounds)):
            release(bounds)
            return None
        counts = brackets.count_in_brackets(
            melted_df, bounds, len(positions), tolerance
        )
        ranked = rank_values(counts, ["group", "slot"])
        ranked_with_bounds = ranked.join(
            F.broadcast(bounds.drop("mean")), ["group", "slot"]
        )
        is_exact = ranked_with_bounds.filter(brackets.BRACKET_MISS_SQL).isEmpty()
        release(bounds)
        if is_exact:
            group_exprs = (f"group.{quoted(name)}" for name in by)
            return with_feature_names(
                ranked.selectExpr(*group_exprs, "* EXCEPT (group)"), cols
            )
        margin *= 8


def quantile(fraction: Fraction) -> str:
    """Build a SQL aggregate over ``rank_values`` for one linearly interpolated quantile."""
    step, n_steps = fraction.as_integer_ratio()
    low, high = (
        _value_at_expr(position) for position in _neighbours(step, n_steps, "n_values")
    )
    return _interpolation_expr(low, high, step, n_steps, "max(n_values)")


def even_positions(n_steps: int, n_imputed: str = "0") -> list[str]:
    """Return the positions that ``even_quantiles`` reads, for use with ``rank_near_positions``."""
    positions = (
        f"{step} * (n_values + {n_imputed} - 1) / {n_steps}"
        for step in range(1, n_steps)
    )
    return [
        MEDIAN_POSITION_SQL,
        *(
            f"least({pos}, greatest({pos} - {n_imputed}, {MEDIAN_POSITION_SQL}))"
            for pos in positions
        ),
    ]


def even_quantiles(
    ranked: DataFrame, by: Sequence[str], n_steps: int, n_imputed: str = "0"
) -> DataFrame:
    """Compute the ``quantiles`` that split each ``rank_values`` group into ``n_steps`` equal parts.

    ``n_imputed`` is SQL for the number of additional values equal to the median. They fall in
    the middle of the sort order, so median imputation does not require a second sort.
    """
    imputed_df = ranked.selectExpr(
        "*",
        f"n_values + {n_imputed} AS n_all",
        f"reached + if(reached > n_values div 2, {n_imputed}, 0) AS reached_all",
    )
    lows, highs = (
        ", ".join(_value_at_expr(position, "reached_all") for position in positions)
        for positions in zip(
            *(_neighbours(step, n_steps, "n_all") for step in range(1, n_steps))
        )
    )
    neighbours_df = imputed_df.groupBy(*by, "n_values", "n_all").agg(
        *named(lows=f"array({lows})", highs=f"array({highs})", median=quantile(HALF))
    )
    low, high = (
        f"if({pos} - n_values div 2 BETWEEN 0 AND n_all - n_values - 1, median, {array_col}[step - 1])"
        for pos, array_col in zip(
            _neighbours("step", n_steps, "n_all"), ("lows", "highs")
        )
    )
    quantile_sql = _interpolation_expr(low, high, "step", n_steps, "n_all")
    array_sql = f"if(n_values > 0, transform(sequence(1, {n_steps - 1}), step -> {quantile_sql}), NULL)"
    return neighbours_df.selectExpr(*map(quoted, by), f"{array_sql} AS quantiles")


def _neighbours(step: int | str, n_steps: int, size: str) -> tuple[str, str]:
    """Build SQL for the floor and ceiling of a quantile's position, in exact integer arithmetic."""
    numerator = f"{step} * ({size} - 1)"
    return (
        f"({numerator}) div {n_steps}",
        f"({numerator} + {n_steps - 1}) div {n_steps}",
    )


def _value_at_expr(position: str, cumulative_col: str = "reached") -> str:
    return f"min(if({cumulative_col} > {position}, value, NULL))"


def _interpolation_expr(
    low: str, high: str, step: int | str, n_steps: int, size: str
) -> str:
    return f"{low} + {step} * ({size} - 1) % {n_steps} / {n_steps} * ({high} - {low})"


def profile_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute summary statistics from ``value_counts``.

    Returns the row count, missing count, median, mean, population standard deviation and range.
    """
    squared_deviations = [
        f"n * {part}" for part in split_double_sql("(value - mean) * (value - mean)")
    ]
    return _aggregate_profile(
        rank_values(counts, [*by, "feature"], with_mean=True),
        by,
        "value",
        squared_deviations,
    )


def feature_profile(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Profile several numeric columns in shared scans, one row per group and ``feature``."""
    ranked = _rank_in_brackets(df, cols, by, [MEDIAN_POSITION_SQL], 0.0)
    if ranked is None:
        return profile_counts(value_counts(df, cols, by), by)
    return _aggregate_profile(
        ranked, by, "high", [f"scatter[{index}]" for index in brackets.SUMMAND_INDICES]
    )


def _aggregate_profile(
    ranked: DataFrame, by: Sequence[str], max_col: str, squared_deviations: list[str]
) -> DataFrame:
    is_constant = f"min(value) = max({max_col})"
    variance = f"try_divide({' + '.join(f'sum({part})' for part in squared_deviations)}, max(n_values))"
    return ranked.groupBy(*by, "feature").agg(
        *named(
            n_rows="sum(n)",
            n_missing="max(n_missing)",
            median_value=quantile(HALF),
            mean_value=f"if({is_constant}, min(value), max(mean))",
            deviation=f"if({is_constant}, 0D, sqrt({variance}))",
            min_value="min(value)",
            max_value=f"max({max_col})",
        )
    )


def column_medians(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ``median`` of each ``feature``, ignoring missing values."""
    return feature_profile(df, cols, by).select(
        *by, "feature", *named(median="median_value")
    )


def column_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    fractions: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute each ``feature``'s exact, linearly interpolated ``quantiles`` and its ``n_values``.

    Missing values are ignored. A feature with no valid values gets NULL for each fraction.
    """
    ratios = [Fraction(str(fraction)) for fraction in fractions]
    if not ratios or not all(
        0 <= ratio <= 1 and ratio.denominator <= 10**6 for ratio in ratios
    ):
        raise ValueError(
            f"quantiles need fractions from 0 to 1 in millionths, not {fractions}"
        )
    positions = [
        f"{ratio.numerator} * (n_values - 1) / {ratio.denominator}" for ratio in ratios
    ]
    agg_exprs = named(
        n_values="max(n_values)", quantiles=f"array({', '.join(map(quantile, ratios))})"
    )
    return (
        rank_near_positions(df, cols, by, positions)
        .groupBy(*by, "feature")
        .agg(*agg_exprs)
    )
