"""Scan a corpus against a set of probes block by block, materialising pairs only inside tasks.

A kernel receives a batch of probes and an iterator over corpus blocks, and emits only its results,
such as each probe's top-k documents. The blocks are small, but the probe batch may be as large as
a broadcast, so a kernel should copy or convert only one slice of it at a time.
"""

import math
import tempfile
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from operator import itemgetter
from typing import IO, NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelward.functions.matrices import MAX_SLICE_BYTES, blocks_of, sorted_groups
from modelward.operators.joins import (
    key_hash,
    lookup_join,
    estimate_row_bytes,
    union_by_name,
    measure_table_bytes,
)
from modelward.workspace import (
    block_bytes,
    broadcast,
    broadcast_bytes,
    checkpoint,
    scratch_scope,
    get_shuffle_partitions,
    small_batches,
    get_split_bytes,
    repartition_across_cores,
)

Kernel = Callable[[pa.RecordBatch, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Above this probe size, scoring a corpus row costs more than shuffling it to an idle core.
_COMPUTE_BOUND_BYTES = 1 << 20
_TASKS_PER_PARTITION = 8
_TILES_PER_CORE = 4
# Executors cache every chunk of pre-broadcast probes, although each task loads only one.
_MAX_CACHED_BROADCASTS = 8


class Routing(NamedTuple):
    """Limits a probe's required comparisons to corpus rows whose ``value`` is in its ``listed``.

    Both fields are column names. Routing values are numbered from 0 and must be few enough to
    inline in a query plan. ``order`` maps each value to a sort position, ``place``, such that
    values that are often listed together are close.
    """

    listed: str
    value: str
    order: DataFrame


class BroadcastProbes(NamedTuple):
    """Pre-broadcast probes: ``waves`` holds one broadcast per chunk, ``n_bytes`` the total size."""

    waves: list[Broadcast]
    n_bytes: int


def broadcast_probes(probes: DataFrame) -> DataFrame | BroadcastProbes:
    """Broadcast the probes once for reuse across scans, until the ``scratch_scope`` exits.

    Probes too large to cache are returned unchanged; each scan then broadcasts its smaller side.
    """
    n_bytes = measure_table_bytes(probes)
    if n_bytes >= _MAX_CACHED_BROADCASTS * _max_chunk_bytes(probes):
        return probes
    return BroadcastProbes(
        [*filter(None, map(_broadcast_table, _split_for_broadcast(probes, n_bytes)))],
        n_bytes,
    )


def scan_corpus(
    probes: DataFrame | BroadcastProbes,
    corpus: DataFrame,
    kernel: Kernel,
    schema: str,
    routing: Routing | None = None,
    combine: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Run ``kernel`` so that every (probe, corpus row) pair is processed exactly once.

    Both inputs should be table scans or checkpoints whose first column is an id. The strategy
    depends on the measured size of the probes. Within the broadcast limit, they are broadcast to
    every corpus partition. Above it, the smaller side is broadcast in chunks over the larger one,
    which still avoids a shuffle; no kernel call then sees all probes, and ``combine`` is applied
    to the partial results.

    With ``routing``, probes above the limit are instead shuffled to the corpus rows that match
    their routing values.
    """
    spark = corpus.sparkSession
    is_broadcast = isinstance(probes, BroadcastProbes)
    probe_bytes = probes.n_bytes if is_broadcast else measure_table_bytes(probes)
    if probe_bytes == 0:
        return spark.createDataFrame([], schema)
    if is_broadcast or probe_bytes <= broadcast_bytes(probes.sparkSession):
        corpus = (
            repartition_across_cores(corpus)
            if probe_bytes > _COMPUTE_BOUND_BYTES
            else corpus
        )
        # Sort so that each block holds few routing values and matches only a few probes.
        corpus = (
            corpus if routing is None else corpus.sortWithinPartitions(routing.value)
        )
        if not is_broadcast:
            return _broadcast_scan(probes, corpus, kernel, schema)
        results = union_by_name(
            *(
                _scan_with_broadcast(chunk, corpus, kernel, schema)
                for chunk in probes.waves
            )
        )
    elif routing is not None:
        results = _scan_tiles(probes, corpus, kernel, schema, routing)
    elif probe_bytes <= (corpus_bytes := measure_table_bytes(corpus)):
        results = _broadcast_scan_in_chunks(probes, probe_bytes, corpus, kernel, schema)
    else:
        results = _broadcast_scan_in_chunks(
            corpus, corpus_bytes, probes, _swap_kernel_inputs(kernel), schema
        )
    return results if combine is None else combine(results)


def _broadcast_scan_in_chunks(
    broadcast_df: DataFrame,
    n_bytes: int,
    streamed_df: DataFrame,
    kernel: Kernel,
    schema: str,
) -> DataFrame:
    """Run ``_broadcast_scan`` one chunk at a time, releasing each broadcast before the next."""
    results = []
    for chunk in _split_for_broadcast(broadcast_df, n_bytes):
        with scratch_scope() as retain, small_batches(streamed_df.sparkSession):
            results.append(
                retain(checkpoint(_broadcast_scan(chunk, streamed_df, kernel, schema)))
            )
    return union_by_name(*results)


def _split_for_broadcast(df: DataFrame, n_bytes: int) -> Iterator[DataFrame]:
    n_chunks = n_bytes // _max_chunk_bytes(df) + 1
    for chunk_id in range(n_chunks):
        yield df.filter(f"pmod({key_hash(df.columns[:1])}, {n_chunks}) = {chunk_id}")


def _max_chunk_bytes(side: DataFrame) -> int:
    """Return the broadcast chunk size and minimum shard capacity: the larger of the two limits."""
    return max(block_bytes(side.sparkSession), broadcast_bytes(side.sparkSession))


def _step_bytes(side: DataFrame) -> int:
    return min(block_bytes(side.sparkSession), MAX_SLICE_BYTES)


def _swap_kernel_inputs(kernel: Kernel) -> Kernel:
    """Adapt ``kernel`` to take a batch of corpus rows and an iterator over probe blocks."""

    def swapped_kernel(
        corpus_batch: pa.RecordBatch, blocks: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for probe_batch in blocks:
            yield from kernel(probe_batch, blocks_of([corpus_batch], MAX_SLICE_BYTES))

    return swapped_kernel


def _broadcast_scan(
    broadcast_df: DataFrame, streamed_df: DataFrame, kernel: Kernel, schema: str
) -> DataFrame:
    """Broadcast ``broadcast_df`` and run the kernel on it and each partition of ``streamed_df``."""
    if (broadcast_var := _broadcast_table(broadcast_df)) is None:
        return broadcast_df.sparkSession.createDataFrame([], schema)
    return _scan_with_broadcast(broadcast_var, streamed_df, kernel, schema)


def _broadcast_table(table: DataFrame) -> Broadcast | None:
    """Broadcast an already size-checked table as one Arrow batch, or return None if it is empty."""
    arrow_table = table.toArrow()
    if arrow_table.num_rows == 0:
        return None
    return broadcast(table.sparkSession, pa.concat_batches(arrow_table.to_batches()))


def _scan_with_broadcast(
    broadcast_var: Broadcast, streamed_df: DataFrame, kernel: Kernel, schema: str
) -> DataFrame:
    max_bytes = _step_bytes(streamed_df)
    return streamed_df.mapInArrow(
        lambda batches: kernel(broadcast_var.value, blocks_of(batches, max_bytes)),
        schema,
    )


def _shard_mapping_expr(corpus: DataFrame, routing: Routing, max_bytes: int) -> str:
    """Build a SQL array that maps each routing value to its shard, or to NULL if it has no rows.

    A probe is replicated once per shard it is routed to, so shards are packed with values that are
    consecutive in the routing order. A shard exceeds ``max_bytes`` only if a single value does.
    """
    sizes = corpus.groupBy(routing.value).agg(
        F.sum(estimate_row_bytes(corpus)).alias("n_bytes")
    )
    sizes_with_order = sizes.join(routing.order, routing.value, "left")
    rows = sizes_with_order.selectExpr(
        "coalesce(place, -1)", routing.value, "n_bytes"
    ).collect()
    shard_by_value, shard, shard_bytes = {}, 0, 0
    for _, value, n_bytes in sorted(rows):
        if shard_bytes and shard_bytes + n_bytes > max_bytes:
            shard, shard_bytes = shard + 1, 0
        shard_by_value[value], shard_bytes = shard, shard_bytes + n_bytes
    shard_literals = (
        str(shard_by_value.get(value, "NULL"))
        for value in range(max(shard_by_value, default=0) + 1)
    )
    return f"CAST(array({', '.join(shard_literals)}) AS array<int>)"


def _scan_tiles(
    probes: DataFrame, corpus: DataFrame, kernel: Kernel, schema: str, routing: Routing
) -> DataFrame:
    """Shard the corpus by routing value and scan each shard against the probes routed to it.

    Each side is replicated once per matching split of the other. The core count caps the number of
    splits, so beyond that cap a larger input increases the tile size, not the replication factor.
    """
    spark = probes.sparkSession
    routing_col = routing.value
    n_splits = math.ceil(
        math.sqrt(_TILES_PER_CORE * spark.sparkContext.defaultParallelism)
    )
    corpus_split_bytes = max(
        _max_chunk_bytes(probes), measure_table_bytes(corpus) // n_splits + 1
    )
    probe_split_bytes = max(
        get_split_bytes(spark), measure_table_bytes(probes) // n_splits + 1
    )
    shard_mapping = _shard_mapping_expr(corpus, routing, corpus_split_bytes)
    target_shards = (
        f"array_distinct(transform({routing.listed}, key -> get({shard_mapping}, key)))"
    )
    values_in_shard = (
        f"filter({routing.listed}, key -> get({shard_mapping}, key) = _shard)"
    )
    probes = probes.withColumn("_shard", F.expr(f"explode({target_shards})"))
    probes = probes.withColumn(routing.listed, F.expr(values_in_shard))
    corpus = corpus.withColumn("_shard", F.expr(f"get({shard_mapping}, {routing_col})"))

    def count_splits(side: DataFrame, output_col: str, n_bytes: int) -> DataFrame:
        return side.groupBy("_shard").agg(
            F.ceil(F.sum(estimate_row_bytes(side)) / n_bytes).alias(output_col)
        )

    # Each shard gets its own tile grid, so a shard that is skewed on either side is split further.
    probe_splits = count_splits(probes, "_rows", probe_split_bytes)
    grids = checkpoint(
        probe_splits.join(
            count_splits(corpus, "_columns", corpus_split_bytes), "_shard"
        )
    )
    grid_stats = grids.selectExpr(
        "sum(_rows * _columns)", "max(_rows)", "max(_columns)"
    ).head()
    n_tiles, n_rows, n_columns = (stat or 1 for stat in grid_stats)
    # Tiles are few and expensive, so use enough partitions that two rarely hash to the same one.
    n_tasks = min(4 * n_tiles, _TASKS_PER_PARTITION * get_shuffle_partitions(spark))

    def assign_tiles(
        side: DataFrame, hashed_axis: str, replicated_axis: str, side_index: int
    ) -> DataFrame:
        coordinates = {
            hashed_axis: F.expr(f"pmod({key_hash(side.columns[:1])}, {hashed_axis})"),
            replicated_axis: F.expr(f"explode(sequence(0L, {replicated_axis} - 1))"),
        }
        replicated_df = lookup_join(side, grids, ["_shard"]).withColumns(coordinates)
        tile_id = f"(_shard * {n_rows}L + _rows) * {n_columns} + _columns"
        return replicated_df.withColumn(
            "_turn", F.expr(f"2 * ({tile_id}) + {side_index}")
        ).drop(*grids.columns)

    tiled_df = union_by_name(
        assign_tiles(corpus, "_columns", "_rows", 0),
        assign_tiles(probes, "_rows", "_columns", 1),
    )
    tiled_df = tiled_df.repartition(
        n_tasks, F.expr("_turn div 2")
    ).sortWithinPartitions("_turn", routing_col)
    columns = [side.drop("_shard").columns for side in (corpus, probes)]
    return tiled_df.mapInArrow(
        partial(_run_tile_kernel, kernel=kernel, columns=columns), schema
    )


def _run_tile_kernel(
    batches: Iterator[pa.RecordBatch], kernel: Kernel, columns: list[list[str]]
) -> Iterator[pa.RecordBatch]:
    """Run the kernel on each tile's corpus rows (even ``_turn``) and probes (the next ``_turn``).

    A tile may not fit in memory, so its corpus rows are spilled to a task-local temporary file.
    """
    with tempfile.TemporaryFile() as file:
        spilled_key = None
        for group_key, group_batches in sorted_groups(batches, itemgetter("_turn")):
            side_batches = (
                batch.select(columns[group_key % 2]) for batch in group_batches
            )
            if group_key % 2 == 0:
                _spill_blocks(blocks_of(side_batches, MAX_SLICE_BYTES), file)
                spilled_key = group_key
            elif spilled_key == group_key - 1:
                for probes in blocks_of(side_batches, 4 * MAX_SLICE_BYTES):
                    file.seek(0)
                    yield from kernel(probes, iter(pa.ipc.open_stream(file)))


def _spill_blocks(blocks: Iterator[pa.RecordBatch], file: IO[bytes]) -> None:
    """Write one or more blocks as an Arrow IPC stream at the start of ``file``."""
    first_block = next(blocks)
    file.seek(0)
    with pa.ipc.new_stream(file, first_block.schema) as writer:
        for block in chain([first_block], blocks):
            writer.write_batch(block)
