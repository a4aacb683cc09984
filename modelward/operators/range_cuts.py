"""Deterministic range partitioning: sort a table into evenly sized, reproducible partitions.

Spark picks range boundaries by sampling keys, so they vary between runs. This module derives them
from an exact histogram instead. Each row's sort key gets an order-preserving encoding (``code``),
and each histogram bucket (``bar``) is a prefix of those encodings. Oversized buckets are split on
longer prefixes, so bucket sizes are bounded for any key distribution. The histogram stays
distributed: it is aggregated, accumulated and joined back in parallel, and is never collected to
the driver or inlined in the query plan.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from modelward.functions.sql import named, quoted
from modelward.operators.joins import (
    content_hash,
    lookup_join,
    estimate_row_bytes,
    union_by_name,
    measure_table_bytes,
)
from modelward.operators.ordering import running_totals
from modelward.workspace import (
    checkpoint,
    checkpoint_measuring,
    scratch_scope,
    get_split_bytes,
)

_BUCKETS_PER_PARTITION = 2
# A few oversized buckets may be split into this many in total, saving iterations on skewed keys.
_EXTRA_BUCKETS = 16**4
_SIGN_BIT = "shiftleft(1L, 63)"
_AS_BIGINT = {
    DateType: "bigint(unix_date({}))",
    TimestampType: "unix_micros({})",
    # Unlike ``timestampdiff``, this ignores daylight saving time in the session time zone.
    TimestampNTZType: """((unix_date(date({0})) * 1440L + hour({0}) * 60 + minute({0})) * 60000000
        + bigint(extract(SECOND FROM {0}) * 1000000))""",
}


def sort_deterministically(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort like ``orderBy``, but always produce the same partitions and order for the same rows.

    Ties are broken by a hash of the row's content, so a hot key can span partitions. Every
    partition but the last is within 50% of the ``get_split_bytes`` target size, unless exact
    duplicate rows alone take up more.
    """
    sort_keys = [*map(F.expr, map(quoted, order_by)), F.expr(content_hash(df))]
    n_bytes = measure_table_bytes(df)
    partition_bytes = get_split_bytes(df.sparkSession)
    if n_bytes <= partition_bytes:
        return df.repartition(1).sortWithinPartitions(*sort_keys)

    key_cols = named(code=sort_key_expr(df, order_by), bar="''")
    rows_df = df.select(*key_cols, F.struct("*").alias("row"))
    with scratch_scope() as keep:
        keys_df = pending_df = checkpoint(
            df.select(*key_cols, estimate_row_bytes(df).alias("n_bytes"))
        )
        final_buckets = []
        while True:
            buckets = _bucket_stats(
                pending_df, partition_bytes // _BUCKETS_PER_PARTITION
            )
            buckets, metrics = checkpoint_measuring(buckets, n_heavy="count(n_shared)")
            final_buckets.append(
                buckets.filter("n_shared IS NULL").select("bar", "n_bytes")
            )
            if not metrics.n_heavy:
                break
            extra_digits = int(math.log2(_EXTRA_BUCKETS / metrics.n_heavy) / 4)
            depth_sql = f"n_shared + greatest(n_needed, {extra_digits}) AS depth"
            splits_df = (
                keep(buckets)
                .filter("n_shared IS NOT NULL")
                .selectExpr("bar", depth_sql)
            )
            rows_df, refined_df = _split_heavy_buckets(
                rows_df, splits_df, keys_df
            ), checkpoint(_split_heavy_buckets(keys_df, splits_df, keys_df))
            rows_df, keys_df = rows_df.drop("depth"), refined_df.drop("depth")
            pending_df = refined_df.filter("depth IS NOT NULL")
        totals = running_totals(union_by_name(*final_buckets), [], ["bar"], ["n_bytes"])
        partition_ids = totals.selectExpr(
            "bar", f"int(n_bytes_before div {partition_bytes}) AS part"
        )
        rows_df = lookup_join(
            rows_df, keep(checkpoint(partition_ids)), ["bar"], key_source=keys_df
        )
    n_partitions = -(-n_bytes // partition_bytes)
    partitioned_df = rows_df.select("part", "row").repartitionById(n_partitions, "part")
    return partitioned_df.select("row.*").sortWithinPartitions(*sort_keys)


def sort_key_expr(df: DataFrame, order_by: Sequence[str]) -> str:
    """Build SQL for a string key that sorts by ``order_by``, NULLs first, then by row hash."""
    encodings = (
        _encode_sortable(quoted(name), df.schema[name].dataType) for name in order_by
    )
    null_safe = (
        f"if({quoted(name)} IS NULL, '!', {encoding})"
        for name, encoding in zip(order_by, encodings)
    )
    return f"concat({', '.join([*null_safe, _encode_sortable(content_hash(df), LongType())])})"


def _encode_sortable(value: str, data_type: DataType) -> str:
    """Build SQL for an order-preserving, prefix-free string encoding of a value."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"concat(hex({value}), '.')"
    if isinstance(data_type, DecimalType):
        magnitude = f"lpad(translate(format_number(abs({value}), {data_type.scale}), ',.', ''), 39, '0')"
        complement = f"translate({magnitude}, '0123456789', '9876543210')"
        return f"if({value} < 0, concat('0', {complement}), concat('1', {magnitude}))"
    if isinstance(data_type, FractionalType):
        # Adding zero normalises -0.0 to 0.0. The bits of negative numbers sort in reverse order.
        bits = f"bigint(java_method('java.lang.Double', 'doubleToLongBits', nvl({value}, 0) + 0D))"
        bigint_sql = f"{bits} ^ if({value} < 0, ~{_SIGN_BIT}, 0L)"
    else:
        bigint_sql = _AS_BIGINT.get(type(data_type), "bigint({})").format(value)
    return f"lpad(hex({bigint_sql} ^ {_SIGN_BIT}), 16, '0')"


def _bucket_stats(keys_df: DataFrame, max_bytes: int) -> DataFrame:
    """Compute each bucket's ``n_bytes`` and the extra prefix digits (``n_needed``) to split it.

    An oversized bucket with more than one distinct key also gets ``n_shared``, the length of the
    common prefix of its keys.
    """
    prefix_length = (
        "size(filter(sequence(1, length(low)), n -> left(low, n) = left(high, n)))"
    )
    agg_exprs = named(n_bytes="sum(n_bytes)", low="min(code)", high="max(code)")
    return (
        keys_df.groupBy("bar")
        .agg(*agg_exprs)
        .selectExpr(
            "bar",
            "n_bytes",
            f"int(ceil(log(16, n_bytes / {max_bytes}))) AS n_needed",
            f"if(n_bytes > {max_bytes} AND low != high, {prefix_length}, NULL) AS n_shared",
        )
    )


def _split_heavy_buckets(
    df: DataFrame, splits_df: DataFrame, keys_df: DataFrame
) -> DataFrame:
    """Reassign rows in oversized buckets to finer buckets. Other rows get a NULL ``depth``."""
    joined_df = lookup_join(df, splits_df, ["bar"], "left", key_source=keys_df)
    return joined_df.withColumn("bar", F.expr("coalesce(left(code, depth), bar)"))
