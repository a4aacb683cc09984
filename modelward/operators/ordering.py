"""Running totals and top-k rows within groups that may be far too large for a single task."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from modelward.functions.sql import named, quoted
from modelward.workspace import checkpoint, checkpoint_measuring

RANGE_ID_COL = "_range"


def partition_by_range(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Split rows into evenly sized range partitions and add the partition id as ``RANGE_ID_COL``.

    Ids follow the sort order, and a large group spans many partitions. Spark resamples the range
    boundaries for each plan, so checkpoint the result if it is read more than once.
    """
    return df.repartitionByRange(*by, *order_by).withColumn(
        RANGE_ID_COL, F.spark_partition_id()
    )


def prefix_sums_within_ranges(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str | Column],
    column: str,
    into: str,
) -> DataFrame:
    """Partition like ``partition_by_range`` and add ``into``, an exclusive prefix sum of ``column``.

    The sum covers the whole partition and does not reset between groups. A window function would
    add a shuffle, because Spark cannot tell that each range id maps to a single partition.
    """

    def append_prefix_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in filter(len, batches):
            values = batch[column].fill_null(0).to_numpy()
            cumulative = offset + values.cumsum()
            offset = cumulative[-1]
            yield batch.append_column(into, pa.array(cumulative - values))

    partitioned = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    summed = partitioned.mapInArrow(
        append_prefix_sum, partitioned.withColumn(into, F.col(column)).schema
    )
    return summed.withColumn(RANGE_ID_COL, F.spark_partition_id())


def exclusive_prefix_sum(column: str, window: WindowSpec) -> Column:
    """Sum a column over the preceding rows of an ordered window, returning 0 for the first row."""
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(column).over(preceding), F.lit(0))


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str | Column],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``<column>_before``, the sum over a group's preceding rows, and ``<column>_total``.

    ``order_by`` must be unique within each group. Each range partition is summed independently and
    then offset by the totals of the preceding ones, so no task processes more than one range of
    a group.
    """
    partitioned = checkpoint(partition_by_range(df, by, order_by))
    n_ranges = partitioned.rdd.getNumPartitions()
    if n_ranges <= 1:
        # coalesce(1) tells Spark there is one partition, so windows and aggregates skip the shuffle.
        return _windowed_totals(
            partitioned.coalesce(1), by or [RANGE_ID_COL], order_by, columns
        ).drop(RANGE_ID_COL)

    # Only groups that cross a partition boundary need an offset, so there are at most two per range.
    # Wrap the keys in a struct to make the join null-safe.
    join_key = F.struct(*by, RANGE_ID_COL).alias("_slice")
    range_sums = partitioned.groupBy(*by, RANGE_ID_COL).agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    cross_range_totals = _windowed_totals(
        range_sums.withColumn("_span", F.lit(1)),
        by,
        [RANGE_ID_COL],
        [*columns, "_span"],
    )
    total_cols = [
        f"{name}_{suffix}" for name in columns for suffix in ("before", "total")
    ]
    offsets = cross_range_totals.filter("_span_total > 1").select(
        join_key, F.struct(*total_cols).alias("_offset")
    )

    adjusted_cols = {}
    for name in columns:
        adjusted_cols[f"{name}_before"] = F.expr(
            f"{name}_before + coalesce(_offset.{name}_before, 0)"
        )
        adjusted_cols[f"{name}_total"] = F.expr(
            f"coalesce(_offset.{name}_total, {name}_total)"
        )
    return (
        _windowed_totals(
            partitioned.repartitionById(n_ranges, RANGE_ID_COL),
            [*by, RANGE_ID_COL],
            order_by,
            columns,
        )
        .select("*", join_key)
        .join(F.broadcast(offsets), "_slice", "left")
        .withColumns(adjusted_cols)
        .drop("_slice", "_offset", RANGE_ID_COL)
    )


def _windowed_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str | Column],
    columns: Sequence[str],
) -> DataFrame:
    ordered_window = Window.partitionBy(*by).orderBy(*order_by)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            f"{name}_before": exclusive_prefix_sum(name, ordered_window)
            for name in columns
        }
        | {f"{name}_total": F.sum(name).over(unbounded_window) for name in columns}
    )


def with_position(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str | Column],
    run: str | None = None,
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the ``group_size``.

    If the rows are already in ascending ``order_by`` order, pass ``run`` to avoid sorting again.
    It names a column identifying contiguous runs of a group that are read sequentially, such as
    the splits of sorted files. Only the runs are sorted, and each row's position is its run's
    offset plus its index within the run.
    """
    if run is None:
        counted = running_totals(
            df.withColumn("_one", F.lit(1)), by, order_by, ["_one"]
        ).drop("_one")
        return counted.withColumnsRenamed(
            {"_one_before": "position", "_one_total": "group_size"}
        )

    indexed = checkpoint(df.withColumn("position", F.monotonically_increasing_id()))
    run_bounds = {f"_first_{name}": F.min_by(name, "position") for name in order_by}
    run_bounds |= {f"_last_{name}": F.max_by(name, "position") for name in order_by}
    runs = indexed.groupBy(*by, run).agg(
        *named(_n="count(*)", _start="min(position)", **run_bounds)
    )
    totals = running_totals(runs, by, [*run_bounds, run], ["_n"])
    offsets = totals.select(
        run, *named(_shift="_n_before - _start", group_size="_n_total")
    )
    joined = indexed.join(F.broadcast(offsets), run)
    return joined.withColumn("position", F.expr("position + _shift")).drop("_shift")


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Add a one-based global row number as ``output_col``; return the result and its row count.

    Suited to wide rows: they are shuffled only once, and each partition holds consecutive numbers.
    """
    partitioned = partition_by_range(df, [], order_by).sortWithinPartitions(*order_by)
    partitioned = partitioned.withColumn(output_col, F.monotonically_increasing_id())
    partitioned, metrics = checkpoint_measuring(partitioned, n_rows="count(*)")
    # This has only one row per range partition, so the global window and broadcast are cheap.
    range_sizes = partitioned.groupBy(RANGE_ID_COL).agg(
        *named(n="count(*)", first=f"min({quoted(output_col)})")
    )
    offset = (
        exclusive_prefix_sum("n", Window.partitionBy(F.lit(0)).orderBy(RANGE_ID_COL))
        + 1
        - F.col("first")
    )
    joined = partitioned.join(
        F.broadcast(range_sizes.select(RANGE_ID_COL, offset.alias("_shift"))),
        RANGE_ID_COL,
    )
    numbered = joined.withColumn(output_col, F.expr(f"{quoted(output_col)} + _shift"))
    return numbered.drop(RANGE_ID_COL, "_shift"), metrics.n_rows


def top_rows(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str | Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows per group, with a one-based row number in ``rank_col``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles at most ``k`` rows
    per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{quoted(rank_col)} <= {k}")


def latest_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate to one row per group, keeping the row with the greatest ``order_by`` values."""
    return top_rows(df, by, [F.desc(name) for name in order_by], 1, "_rank").drop(
        "_rank"
    )
