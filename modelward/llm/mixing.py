"""Mix sources to target weights using only built-in SQL functions.

Each source's documents are randomly ordered by hash and split into blocks of equal hash range.
Repeating that order until the target is met gives an exact block quota per source. A splitting tree
allocates the quotas to output shards. Each shard takes its share from a permutation of the source's
blocks and then shuffles its rows. A document's shards depend only on its hash and the source and
block tables, so texts are never ranked and a large source does not cause task skew.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelward.functions.sql import unique_column_name, literal, named
from modelward.llm.columns import column
from modelward.llm.splitting_tree import allocate_blocks_to_shards
from modelward.operators.joins import lookup_join
from modelward.operators.ordering import running_totals, exclusive_prefix_sum
from modelward.workspace import (
    checkpoint,
    release,
    get_shuffle_partitions,
    repartition_across_cores,
)

MAX_SOURCES = 100_000
BLOCK_SIZE = 1 << 14
SHARD_BLOCKS = 64

# A prime larger than any quota, so multiplying by it modulo the quota permutes a source's blocks.
_SOURCE_STRIDE = (1 << 31) - 1


class MixPlan(NamedTuple):
    """Sampling plan for ``sample_mix``: one row per source, and the block-to-shard assignments."""

    sources: DataFrame
    blocks: DataFrame
    n_shards: int
    seed: int

    def targets(self) -> DataFrame:
        """Return ``source, weight, source_size, target`` for every source."""
        return self.sources.select(
            "source_key.source", "weight", "source_size", "target"
        )


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    size: Column,
    key: Column,
    source: str = "source",
    total_share: float = 1.0,
    max_repeats: int = 1,
    block_size: int = BLOCK_SIZE,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix whose size is ``total_share`` times the total ``size`` of all rows.

    ``weights`` maps sources to weights; omitted sources get weight 0. If it is a sequence, weights
    are assigned round-robin to the sources in code-point order, NULL last. Each target is capped at
    ``max_repeats`` times the source's size, and the excess is redistributed to the other sources by
    weight. Documents are never split, so a source can miss its target by up to half a document.

    ``key`` identifies a document, and rows with equal keys are sampled together. NULL is treated as
    its own source, and a NULL size counts as 0. At most ``MAX_SOURCES`` sources are allowed because
    the source table is broadcast. The plan is independent of row order and partitioning.
    """
    size = F.coalesce(size.cast("bigint"), F.lit(0))
    columns = named(
        source_key=_source_key(source), draw=_seeded_hash(key, seed), size=size
    )
    doc_sizes = (
        repartition_across_cores(docs).select(*columns).groupBy("source_key", "draw")
    )
    doc_sizes = checkpoint(doc_sizes.agg(F.sum("size").alias("size")))
    source_sizes = checkpoint(
        doc_sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    )
    if source_sizes.count() > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources")

    targets = _allocate_targets(
        _with_source_weights(source_sizes, weights), total_share, max_repeats
    )
    sources = checkpoint(
        _with_block_quotas(_with_epoch_cutoffs(targets, doc_sizes), block_size)
    )
    release(doc_sizes, source_sizes)
    n_blocks = sources.agg(F.sum("quota")).first()[0] or 0
    n_shards = max(round(n_blocks / shard_blocks), 1)
    quotas = sources.select("source_number", "quota")
    allocations = allocate_blocks_to_shards(quotas, n_blocks, n_shards, seed).join(
        F.broadcast(quotas), "source_number"
    )
    allocations = allocations.selectExpr(
        "*", "explode(sequence(first, first + n - 1)) AS turn"
    )
    block_sql = (
        f"pmod(turn * {_SOURCE_STRIDE} + hash({seed}, source_number), quota) AS block"
    )
    blocks = checkpoint(
        allocations.selectExpr(
            f"struct(source_number, {block_sql}) AS block_key", "shard"
        )
    )
    return MixPlan(sources, blocks, n_shards, seed)


def sample_mix(
    docs: DataFrame, plan: MixPlan, key: Column, source: str = "source"
) -> DataFrame:
    """Sample rows according to ``plan``, emitting one row per sampled copy with its ``shard``.

    Each shard's rows are contiguous within one partition, in random order. ``key`` must match the
    key used to build the plan. An existing ``shard`` column is overwritten. Empty input returns no
    rows.
    """
    return _sample_rows(docs.drop("shard"), plan, key, source, "shard")


def resample(
    docs: DataFrame, plan: MixPlan, key: Column, source: str = "source"
) -> DataFrame:
    """Sample rows like ``sample_mix``, but return exactly the columns of ``docs``."""
    shard_col = unique_column_name(docs, "_shard")
    return _sample_rows(docs, plan, key, source, shard_col).drop(shard_col)


def _sample_rows(
    docs: DataFrame, plan: MixPlan, key: Column, source: str, shard: str
) -> DataFrame:
    row_struct = F.struct(*map(column, docs.columns))
    rows = docs.select(
        *named(
            row=row_struct,
            source_key=_source_key(source),
            draw=_seeded_hash(key, plan.seed),
        )
    )
    n_copies_sql = "int(full_epochs + if(draw <= last_draw, 1, 0))"
    rows = rows.join(F.broadcast(plan.sources), "source_key")
    rows = rows.selectExpr(
        "*", f"posexplode(array_repeat(true, {n_copies_sql})) AS (epoch, taken)"
    )
    block_sql = f"epoch * epoch_blocks + {_block_within_epoch('draw')} AS block"
    rows = rows.selectExpr(
        "row",
        "xxhash64(draw, epoch) AS place",
        f"struct(source_number, {block_sql}) AS block_key",
    )
    sharded_rows = lookup_join(rows, plan.blocks, ["block_key"])
    n_partitions = min(plan.n_shards, get_shuffle_partitions(docs.sparkSession))
    partitioned = sharded_rows.repartitionById(n_partitions, F.col("shard").cast("int"))
    shuffled = partitioned.sortWithinPartitions("shard", "place")
    return shuffled.select("row.*", F.col("shard").alias(shard))


def _source_key(source: str) -> Column:
    """Wrap the source in a struct to get a null-safe join key that sorts NULL last."""
    return F.struct(
        *named(is_null=column(source).isNull(), source=column(source).cast("string"))
    )


def _seeded_hash(key: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), key)


def _block_within_epoch(draw: str) -> str:
    return f"least(floor(({draw} / pow(2, 64) + 0.5) * epoch_blocks), epoch_blocks - 1)"


def _with_source_weights(
    source_sizes: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    """Add each source's ``source_number`` and ``weight``."""
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("a mix needs weights, and none may be negative")
    source_number = F.row_number().over(Window.orderBy("source_key")) - 1
    if isinstance(weights, Mapping):
        source = F.col("source_key.source")
        cases = (
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        weight = F.coalesce(*cases, F.lit(0.0))
    else:
        weight = F.lit(list(map(float, values)))[F.col("source_number") % len(values)]
    return source_sizes.withColumn("source_number", source_number).withColumn(
        "weight", weight
    )


def _allocate_targets(
    sources: DataFrame, total_share: float, max_repeats: int
) -> DataFrame:
    """Add each source's ``target`` by water-filling: ``min(weight * level, cap)`` for a shared level.

    Sources reach their caps in ascending order of cap / weight. Assuming that a prefix of this order
    is capped gives a candidate level for the rest. No candidate exceeds the true level, and the
    correct prefix attains it, so the level is the maximum candidate.
    """
    cap = F.col("source_size") * max_repeats
    cap_window = Window.orderBy(
        F.try_divide(cap, "weight").asc_nulls_last(), "source_number"
    )
    full_window = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    uncapped_weight = F.sum("weight").over(full_window) - exclusive_prefix_sum(
        "weight", cap_window
    )
    remaining_budget = total_share * F.sum("source_size").over(full_window)
    remaining_budget -= max_repeats * exclusive_prefix_sum("source_size", cap_window)
    sources = sources.withColumn(
        "level", F.try_divide(remaining_budget, uncapped_weight)
    )
    level = F.coalesce(F.max("level").over(full_window), F.lit(0.0))
    return sources.withColumn("target", F.least(level * F.col("weight"), cap)).drop(
        "level"
    )


def _with_epoch_cutoffs(targets: DataFrame, rows: DataFrame) -> DataFrame:
    """Add each source's ``full_epochs`` and ``last_draw``, the hash cutoff of any partial epoch."""
    full_epochs_sql = "if(source_size = 0, 0, floor(target / source_size))"
    targets = targets.withColumn("full_epochs", F.expr(full_epochs_sql))
    remainders = targets.selectExpr(
        "source_key", "target - full_epochs * source_size AS rest"
    )
    cumulative_sizes = running_totals(rows, ["source_key"], ["draw"], ["size"])
    partial_epoch_rows = cumulative_sizes.join(
        F.broadcast(remainders), "source_key"
    ).filter("size_before + size / 2 < rest")
    cutoffs = partial_epoch_rows.groupBy("source_key").agg(
        F.max("draw").alias("last_draw")
    )
    return targets.join(F.broadcast(cutoffs), "source_key", "left")


def _with_block_quotas(sources: DataFrame, block_size: int) -> DataFrame:
    """Add each source's ``epoch_blocks`` (blocks per epoch) and ``quota`` (total blocks sampled)."""
    epoch_blocks_sql = f"greatest(ceil(source_size / {literal(block_size)}), 1)"
    partial_epoch_blocks_sql = (
        f"if(last_draw IS NULL, 0, {_block_within_epoch('last_draw')} + 1)"
    )
    sources = sources.withColumn("epoch_blocks", F.expr(epoch_blocks_sql))
    return sources.withColumn(
        "quota", F.expr(f"full_epochs * epoch_blocks + {partial_epoch_blocks_sql}")
    )
