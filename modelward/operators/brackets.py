"""Restrict exact selection to the few values near the target ranks.

The first pass sketches each column to get a bracket of values around every target rank (Floyd and
Rivest, 1975). The second pass counts each distinct value inside a bracket, and aggregates each gap
between brackets into one row. Ranks remain exact, but only about 1% of the values are shuffled per
rank. The sketch is randomised, so callers that rank the counts must check ``BRACKET_MISS_SQL``; the
randomness never affects the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelward.functions.measures import split_double_sql
from modelward.functions.sql import (
    finite_or_null_sql,
    literal,
    to_sql_literals,
    named,
    quoted,
)

# A sketch of this size has a rank error below 0.1% with 99% confidence.
SKETCH_SIZE = 4096
# Bracket bounds are quantiles on this grid, a margin of steps either side of the target rank.
GRID_STEPS, MARGIN_STEPS = 1024, 2

# Predicate on a ranked count joined to its brackets: true if the row holds a value adjacent to a
# target position but is not contained in that position's bracket.
BRACKET_MISS_SQL = """exists(brackets, b ->
    reached >= floor(b.position) AND reached - n <= ceil(b.position) + 1
    AND NOT (value >= b.low AND high <= b.high))"""

# Indices into an array of the terms returned by ``split_double_sql``.
SUMMAND_INDICES = range(len(split_double_sql("value")))

# Maximum fan-in: no task merges the sketches of more than this many other tasks.
_SKETCHES_PER_MERGE = 1024


def sketch_columns(df: DataFrame, cols: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Compute ``n_values, n_missing, mean`` and a quantile ``grid`` per ``group`` and ``slot``."""

    def summary_sql(value: str) -> str:
        partial_sums = ", ".join(f"sum({part})" for part in split_double_sql(value))
        sketch = f"kll_sketch_agg_double({value}, {SKETCH_SIZE})"
        return f"struct({sketch} AS sketch, count({value}) AS n_values, array({partial_sums}) AS mass)"

    merge_bucket = f"spark_partition_id() div {_SKETCHES_PER_MERGE}"
    values = {
        f"value_{slot}": finite_or_null_sql(name) for slot, name in enumerate(cols)
    }
    summaries = f"array({', '.join(map(summary_sql, values))})"
    fractions = to_sql_literals(step / GRID_STEPS for step in range(GRID_STEPS + 1))
    grid = f"kll_sketch_get_quantile_double(sketch, array({fractions}))"
    total = " + ".join(f"sum(mass[{i}])" for i in SUMMAND_INDICES)
    return (
        df.select(*named(group=group_key(by), lane=merge_bucket, **values))
        .groupBy("group", "lane")
        .agg(*named(n_rows="count(*)", summaries=summaries))
        .selectExpr("group", "n_rows", "posexplode(summaries) AS (slot, summary)")
        .select("group", "slot", "n_rows", "summary.*")
        .groupBy("group", "slot")
        .agg(
            *named(
                sketch=f"kll_merge_agg_double(sketch, {SKETCH_SIZE})",
                n_values="sum(n_values)",
                n_missing="sum(n_rows - n_values)",
                mean=f"try_divide({total}, sum(n_values))",
            )
        )
        .selectExpr("* EXCEPT (sketch)", f"if(n_values > 0, {grid}, NULL) AS grid")
    )


def group_key(by: Sequence[str]) -> str:
    """Return SQL that combines the grouping columns into a single null-safe key."""
    return f"struct({', '.join(map(quoted, by))})" if by else "0"


def build_brackets(
    sketches: DataFrame, positions: Sequence[str], margin_steps: int
) -> DataFrame:
    """Return the ``mean`` and ``brackets`` for sorted positions, given as SQL over the sketches."""

    def bound_sql(round_fn: str, margin: int, fallback: str) -> str:
        step = (
            f"{round_fn}({GRID_STEPS} * (p + 3 * sign({margin})) / n_values) + {margin}"
        )
        return f"if({step} BETWEEN 1 AND {GRID_STEPS - 1}, grid[{step}], double('{fallback}'))"

    low = bound_sql("floor", -margin_steps, "-inf")
    high = bound_sql("ceil", margin_steps, "inf")
    bracket = f"struct(p AS position, {low} AS low, {high} AS high)"
    brackets = f"if(n_values > 0, transform(array({', '.join(positions)}), p -> {bracket}), NULL)"
    return sketches.selectExpr("group", "slot", "mean", f"{brackets} AS brackets")


def count_in_brackets(
    cells: DataFrame, brackets: DataFrame, n_brackets: int, tolerance: float
) -> DataFrame:
    """Count ``group, slot, value`` rows, collapsing each gap between broadcast brackets to one row.

    An output row represents ``n`` values from ``value`` to ``high``. Values within ``tolerance``
    below a bracket are also counted separately. ``scatter`` holds the sum of squared deviations
    from the group's ``mean``, as an array of ``split_double_sql`` terms.
    """
    n_started = " + ".join(
        f"int(value >= brackets[{i}].low - {literal(tolerance)})"
        for i in range(n_brackets)
    )
    n_ended = " + ".join(f"int(value > brackets[{i}].high)" for i in range(n_brackets))
    scatter = ", ".join(f"sum({part})" for part in split_double_sql("square"))
    aggregates = named(
        value="min(value)", high="max(value)", n="count(*)", mean="max(mean)"
    )
    return (
        cells.join(F.broadcast(brackets), ["group", "slot"])
        .selectExpr(
            "*", f"{n_ended} AS gap", "(value - mean) * (value - mean) AS square"
        )
        .groupBy(
            "group", "slot", "gap", *named(apart=f"if({n_started} > gap, value, NULL)")
        )
        .agg(*aggregates, *named(scatter=f"array({scatter})"))
        .drop("gap", "apart")
    )
