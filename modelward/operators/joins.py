"""Skew-aware joins that broadcast tables measured to be small and salt hot keys otherwise."""

from collections.abc import Sequence
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    FloatType,
    IntegerType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from modelward.functions.sql import unique_column_name, to_sql_literals, named, quoted
from modelward.workspace import (
    broadcast_bytes,
    checkpoint_measuring,
    get_shuffle_partitions,
)

MAX_SALT_BUCKETS = 2048

_table_size_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row in bytes."""
    size_exprs = (
        _value_bytes_expr(quoted(field.name), field.dataType) for field in df.schema
    )
    return F.expr(" + ".join(["16L", *size_exprs]))


def _value_bytes_expr(value: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8 + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        element_bytes = (
            4 if isinstance(data_type.elementType, (FloatType, IntegerType)) else 8
        )
        return f"16 + {element_bytes}L * coalesce(array_size({value}), 0)"
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return f"16 + 2L * coalesce(octet_length(string({value})), 0)"
    return "8"


def measure_table_bytes(df: DataFrame) -> int:
    """Return a table's approximate size in bytes. Fixed-width columns need only a row count."""
    if df in _table_size_cache:
        return _table_size_cache[df]
    return df.agg(F.sum(estimate_row_bytes(df))).collect()[0][0] or 0


def checkpoint_with_size(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and cache its size on write, so ``measure_table_bytes`` needs no scan."""
    checkpointed, metrics = checkpoint_measuring(
        df, n_bytes=F.sum(estimate_row_bytes(df))
    )
    _table_size_cache[checkpointed] = metrics.n_bytes or 0
    return checkpointed


def can_broadcast(df: DataFrame) -> bool:
    """Measure a table and return whether it is within the broadcast limit."""
    return measure_table_bytes(df) <= broadcast_bytes(df.sparkSession)


def key_hash(on: Sequence[str]) -> str:
    """Build SQL that hashes the join key columns, including NULLs, to a single number."""
    return f"xxhash64({', '.join(map(quoted, on))})"


def content_hash(df: DataFrame) -> str:
    """Build SQL that hashes each row's scalar columns, to distribute rows deterministically."""
    return key_hash([f.name for f in df.schema if isinstance(f.dataType, AtomicType)])


def find_hot_keys(df: DataFrame, on: Sequence[str]) -> list[int]:
    """Return the hashes of all keys whose share of the rows reaches ``hot_key_threshold``.

    The result may include false positives, but is limited to a few keys per salt bucket.
    """
    hashes = df.selectExpr(f"{key_hash(on)} AS key")
    return sorted(
        hashes.freqItems(["key"], hot_key_threshold(df.sparkSession)).collect()[0][0]
    )


def find_frequent_keys(df: DataFrame, on: Sequence[str], min_rows: int) -> list[int]:
    """Like ``find_hot_keys``, but with exact counts and only keys with at least ``min_rows`` rows."""
    threshold = hot_key_threshold(df.sparkSession)
    observation = Observation()
    key_counts = df.groupBy(*named(key=key_hash(on))).agg(*named(n="count(*)"))
    candidates = key_counts.observe(observation, *named(n_rows="sum(n)")).filter(
        F.col("n") >= min_rows
    )
    # At most 1 / threshold keys can reach the threshold.
    top_keys = candidates.orderBy(F.desc("n")).take(round(1 / threshold))
    return sorted(
        row.key for row in top_keys if row.n >= observation.get["n_rows"] * threshold
    )


def hot_key_threshold(spark: SparkSession) -> float:
    """Return the fraction of rows at which a key is salted: a quarter of one bucket's even share."""
    return 1 / (4 * salt_bucket_count(spark))


def salt_bucket_count(spark: SparkSession) -> int:
    """Return the number of salt buckets that a hot key is split across."""
    return min(get_shuffle_partitions(spark), MAX_SALT_BUCKETS)


def add_salt(
    facts: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    hot_keys: Sequence[int],
    n_buckets: int,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Add ``salt_col`` to both sides of a join, so that each matching pair still joins exactly once.

    Fact rows with a hot key are salted by content hash, which is deterministic across task retries.
    Rows of ``other`` with a hot key are replicated to every bucket. All remaining rows get salt 0.
    """
    n_buckets_expr = (
        f"if({key_hash(on)} IN ({to_sql_literals(hot_keys)}), {n_buckets}, 1)"
        if hot_keys
        else "1"
    )
    return (
        facts.withColumn(
            salt_col, F.expr(f"int(pmod({content_hash(facts)}, {n_buckets_expr}))")
        ),
        other.withColumn(
            salt_col, F.expr(f"explode(sequence(0, {n_buckets_expr} - 1))")
        ),
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join a fact table, which may be heavily skewed, to a lookup table with one row per key.

    Measuring the lookup evaluates it, so it should be a table scan or a checkpoint. It is broadcast
    if it is small; otherwise this falls back to ``salted_join``. ``how`` is 'inner', 'left',
    'left_semi' or 'left_anti'.
    """
    if can_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(on), how)
    return salted_join(facts, lookup, on, how, key_source)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Sort-merge join the tables, salting the hot keys of ``facts`` to spread them across tasks.

    Hot keys are detected in ``key_source`` if given: a table with a similar key distribution that
    is cheaper to scan than ``facts``.
    """
    hot_keys = find_hot_keys(facts if key_source is None else key_source, on)
    salt_col = unique_column_name(lookup, unique_column_name(facts, "_lane"))
    facts, lookup = add_salt(
        facts, lookup, on, hot_keys, salt_bucket_count(facts.sparkSession), salt_col
    )
    return facts.join(lookup.hint("merge"), [*on, salt_col], how).drop(salt_col)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with NULL."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_reports(*reports: DataFrame) -> DataFrame:
    """Merge the columns of single-row reports into one row. Spark computes them concurrently."""
    unioned = union_by_name(*reports)
    return unioned.agg(
        *named(**{name: f"first({quoted(name)}, true)" for name in unioned.columns})
    )
