"""Pack tokenised documents into training sequences with first-fit decreasing bin packing.

A document is split only if it is longer than a sequence. Chunks are hashed into groups, so each
group has the length distribution of the whole corpus, and each group is packed independently. Spark
sorts each group by length, and the chunks are streamed through a tournament tree of free space.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelward.functions.matrices import blocks_of
from modelward.functions.sql import named
from modelward.llm.columns import column, sanitize_text
from modelward.llm.tokenizing import Encoder
from modelward.llm.tokens import (
    CHUNK_BYTES,
    sizes_to_offsets,
    segment_positions,
    release_memory,
)
from modelward.operators.joins import lookup_join
from modelward.operators.ordering import with_position
from modelward.workspace import (
    checkpoint,
    get_shuffle_partitions,
    repartition_across_cores,
)

SEQUENCE_LENGTH = 4096
CHUNKS_PER_GROUP = 4096

_ID_BYTES = 4
# Groups are shuffled in pools; a task assigns duplicate chunks round-robin to a pool's groups.
_GROUPS_PER_POOL = 4


class TournamentTree:
    """Track the free space in a list of bins and find the first bin that fits in O(log n) time.

    The leaves are the bins, and each inner node holds the maximum free space in its subtree.
    """

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._free = [0, capacity]

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin with room; return the bin index and the item's offset."""
        if size > self._capacity:
            raise ValueError(
                f"a piece of {size} tokens exceeds the length {self._capacity}"
            )
        if self._free[1] < size:
            self._double()
        free = self._free
        n_bins = len(self._free) // 2
        node = 1
        while node < n_bins:
            node = 2 * node + (free[2 * node] < size)
        placement = node - n_bins, self._capacity - free[node]
        free[node] -= size
        while node := node // 2:
            free[node] = max(free[2 * node], free[2 * node + 1])
        return placement

    def _double(self) -> None:
        n_bins = len(self._free) // 2
        free = [0] * 2 * n_bins + self._free[n_bins:] + [self._capacity] * n_bins
        for node in range(2 * n_bins - 1, 0, -1):
            free[node] = max(free[2 * node], free[2 * node + 1])
        self._free = free


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    id: str = "doc_id",
    text: str = "text",
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split into chunks of up to ``sequence_length``.

    ``tokenizer`` is the output of ``load_tokenizer_json``. The result has the id, ``start``,
    ``length``, ``doc_tokens``, and ``ids`` as little-endian unsigned 32-bit integers. A NULL or
    empty text yields only ``end_id``. Each row is chunked independently, including duplicate rows
    and rows with a NULL id. Other columns are ignored.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for block in blocks_of(batches, 4 * CHUNK_BYTES):
            encoder = encoder or Encoder(tokenizer)
            ids, offsets = encoder.encode(block["text"])
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
            doc_tokens = np.diff(offsets) + 1
            n_chunks = -(-doc_tokens // sequence_length)
            doc_indices = np.repeat(np.arange(len(block)), n_chunks)
            starts = segment_positions(sizes_to_offsets(n_chunks)) * sequence_length
            lengths = np.minimum(doc_tokens[doc_indices] - starts, sequence_length)
            buffers = [
                None,
                pa.py_buffer(sizes_to_offsets(lengths) * _ID_BYTES),
                pa.py_buffer(ids),
            ]
            token_bytes = pa.Array.from_buffers(
                pa.large_binary(), len(doc_indices), buffers
            )
            columns = [
                block["id"].take(doc_indices),
                starts,
                lengths,
                doc_tokens[doc_indices],
            ]
            yield pa.record_batch(
                [*columns, token_bytes.cast(pa.binary())], names=schema.names
            )
        del encoder
        release_memory()

    rows = repartition_across_cores(
        docs.select(*named(id=column(id), text=sanitize_text(text)))
    )
    placeholder_cols = named(start="0L", length="0L", doc_tokens="0L", ids="X''")
    schema = rows.select(F.col("id").alias(id), *placeholder_cols).schema
    return rows.mapInArrow(chunk_batches, schema)


def pack_chunks(
    chunks: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    group_pieces: int = CHUNKS_PER_GROUP,
    seed: int = 0,
) -> DataFrame:
    """Add each chunk's ``sequence_id`` and ``offset``, replacing any columns with those names.

    ``chunks`` must have a ``length`` column (NULL counts as 0). All columns are passed through, and
    their hash determines a chunk's group and breaks ties between equal lengths, so the result does
    not depend on row order or partitioning. Duplicate chunks go to different groups where possible.
    A group has about ``group_pieces`` chunks and wastes about one sequence's worth of padding.
    Sequence ids are not consecutive. Empty input returns no rows.
    """
    chunks = chunks.drop("sequence_id", "offset")
    hash_col = F.xxhash64(F.lit(seed), *map(column, chunks.columns))
    # Until packing, sequence_id holds the row id (later the pool id) and offset holds the row hash.
    temp_cols = {"sequence_id": F.monotonically_increasing_id(), "offset": hash_col}
    chunks = checkpoint(chunks.withColumns(temp_cols))
    count_exprs = "coalesce(sum(count), 0)", "coalesce(max(count), 1)"
    n_chunks, max_copies = (
        chunks.groupBy("offset").count().selectExpr(*count_exprs).first()
    )
    if max_copies > _GROUPS_PER_POOL:
        chunks = _salt_hot_keys(chunks)
    target_groups = max(round(n_chunks / group_pieces), min(max_copies, 2))
    n_pools = -(-target_groups // _GROUPS_PER_POOL)
    groups_per_pool = round(target_groups / n_pools)
    n_tasks = min(n_pools, get_shuffle_partitions(chunks.sparkSession))
    sorted_chunks = (
        chunks.withColumn("sequence_id", F.pmod("offset", F.lit(n_pools)))
        .repartitionById(n_tasks, F.col("sequence_id").cast("int"))
        .sortWithinPartitions("sequence_id", F.desc("length"), "offset")
    )

    def pack_first_fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = defaultdict(partial(TournamentTree, sequence_length))
        current_pool = previous_hash = group = None
        for batch in filter(len, batches):
            columns = (
                batch[name].fill_null(0) for name in ("sequence_id", "offset", "length")
            )
            placements = []
            for pool, row_hash, length in zip(
                *(values.to_pylist() for values in columns)
            ):
                if pool != current_pool:
                    current_pool = pool
                    trees.clear()
                group = (
                    group + 1 if row_hash == previous_hash else row_hash // n_pools
                ) % groups_per_pool
                (bin_index, offset), previous_hash = (
                    trees[group].place(length),
                    row_hash,
                )
                placements.append(
                    ((bin_index * n_pools + pool) * groups_per_pool + group, offset)
                )
            placement_arrays = map(pa.array, zip(*placements))
            yield pa.record_batch(
                [*batch.columns[:-2], *placement_arrays], names=batch.schema.names
            )

    return sorted_chunks.mapInArrow(pack_first_fit, sorted_chunks.schema)


def _salt_hot_keys(chunks: DataFrame) -> DataFrame:
    """Salt the hashes of duplicate chunks that exceed the number of groups in one pool."""
    numbered = with_position(
        chunks.select("sequence_id", "offset"), ["offset"], ["sequence_id"]
    )
    salt = f"position div {_GROUPS_PER_POOL}"
    overflow = numbered.filter(f"{salt} > 0")
    salted = checkpoint(
        overflow.selectExpr("sequence_id", f"xxhash64(offset, {salt}) AS offset")
    )
    hash_col = F.coalesce(salted["offset"], chunks["offset"]).alias("offset")
    joined = lookup_join(chunks, salted, ["sequence_id"], "left", key_source=salted)
    return joined.select(*map(column, chunks.columns[:-1]), hash_col)


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int = 0, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate packed chunks into rows of ``sequence_id, n_tokens, piece_offsets, ids``.

    A sequence is padded to ``sequence_length`` unless its ``n_tokens`` is a power of two.
    ``piece_offsets`` gives the chunk boundaries for attention masking during training.
    """
    aggs = named(
        n_tokens="sum(length)", parts="sort_array(collect_list(struct(offset, ids)))"
    )
    pad_literal = f"X'{pad_id.to_bytes(_ID_BYTES, 'little').hex()}'"
    padded_size = (
        f"int(if(bit_count(n_tokens) = 1, n_tokens, {sequence_length}) * {_ID_BYTES})"
    )
    concat_expr = "aggregate(parts, X'', (head, part) -> concat(head, part.ids))"
    sequences = packed_chunks.groupBy("sequence_id").agg(*aggs)
    output_cols = named(
        piece_offsets="parts.offset",
        ids=f"rpad({concat_expr}, {padded_size}, {pad_literal})",
    )
    return sequences.select("sequence_id", "n_tokens", *output_cols)
