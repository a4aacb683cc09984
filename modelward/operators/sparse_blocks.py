"""A row-blocked sparse document-term matrix and its products with tables of term vectors.

Each block is serialised once into short byte strings and stored in its own bucket. Per-document
results are stored in matching buckets, so neither is ever shuffled; only term vectors move. These
are float32 vectors keyed by the 64-bit hash of the term. Vectors of the most widely used terms are
broadcast, up to the size of a block. The rest are routed only to the blocks that use them, so the
vocabulary can be of any size. A task holds its block's term vectors in memory and streams the
matrix entries and document vectors in chunks.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelward.functions.matrices import (
    MAX_SLICE_BYTES,
    blocks_of,
    binary_column_to_matrix,
    chunk_indices,
    runs,
    split_batch,
    sorted_groups,
    matrix_to_binary_column,
)
from modelward.functions.sql import named
from modelward.operators.vector_sums import VECTOR_SCHEMA, sum_by_key, vector_rows
from modelward.workspace import (
    block_bytes,
    broadcast,
    broadcast_bytes,
    bucketed_table,
    checkpoint,
    checkpoint_measuring,
    release,
)

# Schema shared by blocks, their results and the term vectors routed to them. ``part`` is the row
# type: a packed block array, a term vector, a document vector, a chunk's entries, or other data.
# Tasks receive rows in that order, except that a chunk's entries, keyed by its last document,
# directly follow that chunk's document vectors.
BLOCK_SCHEMA = f"block bigint, part int, {VECTOR_SCHEMA}"
PACKED, TERM, TEXT, ENTRIES, OTHER = range(5)
# A term vector and the blocks that use the term.
ROUTED_VECTOR_SCHEMA = f"{VECTOR_SCHEMA}, blocks array<bigint>"

# A shared term's vector is shuffled once per block that uses it, so blocks are as large as memory
# allows. These are the estimated sizes of an entry and of a document or term, for sizing blocks.
_ENTRY_BYTES, _ROW_BYTES = 16, 256
# A small matrix is still split into a few blocks, provided each is large enough to justify a task.
_MIN_BLOCKS, _MIN_BLOCK_ENTRIES = 8, 32768
# Above this many blocks, term vectors are aggregated and distributed in two stages.
_MAX_FAN_IN = 4096
_TEXTS_PER_STEP, _ROWS_PER_BATCH = 2048, 512
# Terms with similar block counts are hashed into this many grades (broadcast priority levels), so
# that the broadcast can be filled close to its limit.
_GRADES = 8
_PACKED_DTYPES = np.int64, np.int64, np.bool_
_ENTRY_DTYPE = np.dtype(
    [("row", np.int32), ("column", np.int32), ("weight", np.float64)]
)


class SparseBlock(NamedTuple):
    """The document ids and term keys of one block, both sorted in ascending order.

    ``is_private`` marks the terms that no other block uses.
    """

    item_ids: np.ndarray
    keys: np.ndarray
    is_private: np.ndarray

    @property
    def label(self) -> int:
        """The block's lowest document id, which like all its ids hashes to the block's bucket."""
        return int(self.item_ids[0])

    def as_rows(
        self, part: int, vectors: np.ndarray, keys: np.ndarray | None = None
    ) -> Iterator[pa.RecordBatch]:
        """Yield ``vectors`` as ``BLOCK_SCHEMA`` batches, keyed by ``keys`` or else by row index."""
        keys = np.arange(len(vectors)) if keys is None else keys
        for start in range(0, len(keys), _ROWS_PER_BATCH):
            rows = slice(start, start + _ROWS_PER_BATCH)
            yield _make_block_batch(
                self.label, part, keys[rows], matrix_to_binary_column(vectors[rows])
            )


class RowChunk(NamedTuple):
    """A chunk of L2-normalised document rows in coordinate (COO) format.

    Row indices are local to the chunk and column indices to the block, both starting at 0.
    """

    item_ids: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    def times(self, term_vectors: np.ndarray) -> np.ndarray:
        """Return ``chunk @ term_vectors``, with one row per document."""
        product = np.empty((len(self.item_ids), term_vectors.shape[1]))
        for rows, sums in _sparse_dense_matmul(
            self.rows, self.columns, self.weights, term_vectors
        ):
            product[rows] = sums
        return product

    def add_transposed(
        self, doc_vectors: np.ndarray, wanted: np.ndarray, totals: np.ndarray
    ) -> None:
        """Add ``chunk.T @ doc_vectors`` to ``totals``, which has one row per ``wanted`` term."""
        mask = wanted[self.columns]
        columns = (wanted.cumsum() - 1)[self.columns[mask]]
        for rows, sums in _sparse_dense_matmul(
            columns, self.rows[mask], self.weights[mask], doc_vectors
        ):
            totals[rows] += sums


# A block's chunks in order, each paired with its document vectors.
ChunkIterator = Iterator[tuple[RowChunk, np.ndarray]]
# A kernel takes a block, its term vectors and its chunks, and yields record batches.
BlockKernel = Callable[
    [SparseBlock, np.ndarray, ChunkIterator], Iterable[pa.RecordBatch]
]


class TermVectors(NamedTuple):
    """A ``table`` of term vectors of dimension ``width``, split by how they are distributed.

    ``common`` vectors are broadcast. ``routed`` ones, if any, are shuffled to the blocks that use
    them.
    """

    table: DataFrame
    width: int
    common: DataFrame
    routed: DataFrame | None


class BlockedMatrix(NamedTuple):
    """A sparse matrix whose ``blocks`` are packed ``BLOCK_SCHEMA`` rows in ``n_blocks`` buckets."""

    blocks: DataFrame
    n_texts: int
    n_blocks: int

    @classmethod
    def of(cls, weights: DataFrame) -> "BlockedMatrix":
        """Hash-partition TF-IDF weights into the fewest blocks that each fit in a task."""
        columns = "bigint(item_id) AS item_id", "xxhash64(term) AS key", "weight"
        entries = checkpoint(weights.selectExpr(*columns))
        n_entries, n_texts = entries.selectExpr(
            "count(*)", "count(DISTINCT item_id)"
        ).head()
        n_blocks = _block_count(entries, n_entries, n_texts)
        bucket = _partition_id_expr(n_blocks)
        term_aggs = named(
            item_id="min(item_id)", is_private=f"min({bucket}) = max({bucket})"
        )
        private_terms = (
            entries.groupBy("key")
            .agg(*term_aggs)
            .filter("is_private")
            .drop("is_private")
        )
        rows = entries.unionByName(private_terms, True).repartition(n_blocks, "item_id")
        packed = rows.sortWithinPartitions("item_id", "key").mapInArrow(
            _pack_block, BLOCK_SCHEMA
        )
        blocks = bucketed_table(packed, "block", n_blocks)
        release(entries)
        return cls(blocks, n_texts, n_blocks)

    def apply(
        self,
        kernel: BlockKernel,
        schema: str,
        terms: TermVectors | None = None,
        texts: DataFrame | None = None,
    ) -> DataFrame:
        """Run ``kernel`` on each block without shuffling the blocks.

        ``texts`` is an earlier result from ``store``. Its ``TEXT`` rows are always used, and its
        ``TERM`` rows only if ``terms`` is also given. Missing term vectors are filled with zeros.
        If ``terms`` or ``texts`` is omitted, the corresponding matrix has no columns.
        """
        rows, width, broadcast_vectors = self.blocks, 0, None
        if texts is not None:
            row_types = [TEXT] if terms is None else [TERM, TEXT]
            rows = rows.union(texts.filter(F.col("part").isin(row_types)))
        if terms is not None:
            width, collected = terms.width, terms.common.toArrow()
            broadcast_vectors = broadcast(rows.sparkSession, collected.to_batches())
            if terms.routed is not None:
                rows = rows.union(self._sent_to_blocks(terms.routed))

        def run_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            groups = sorted_groups(
                batches, lambda batch: np.minimum(batch["part"], TEXT)
            )
            block = _unpack_block(next(groups)[1])
            term_vectors = np.zeros((len(block.keys), width), np.float32)
            _gather_rows(
                term_vectors,
                block.keys,
                broadcast_vectors.value if broadcast_vectors else [],
            )
            part, part_batches = next(groups, (None, []))
            if part == TERM:
                _gather_rows(term_vectors, block.keys, part_batches)
                part, part_batches = next(groups, (None, []))
            yield from kernel(block, term_vectors, _iter_chunks(block, part_batches))

        # Spark plans no shuffle here, because all rows are already partitioned by block.
        partitioned = rows.repartition(self.n_blocks, "block")
        sorted_rows = partitioned.sortWithinPartitions(
            "block", F.least("part", F.lit(TEXT)), "key", "part"
        )
        return sorted_rows.groupBy("block").applyInArrow(run_kernel, schema)

    def store(self, results: DataFrame) -> DataFrame:
        """Write ``BLOCK_SCHEMA`` results from ``apply`` to a table bucketed by block."""
        return bucketed_table(results, "block", self.n_blocks)

    def shared_rows(self, texts: DataFrame, width: int) -> TermVectors:
        """Multiply the transposed matrix by stored document vectors, for shared terms only.

        Per-block partial sums are added in a fixed order, so results are deterministic. Each sum
        records its source blocks, so it can be routed back to them without a join.
        """

        def compute_partial_sums(
            block: SparseBlock, _: np.ndarray, chunks: ChunkIterator
        ) -> Iterator[pa.RecordBatch]:
            is_shared = ~block.is_private
            totals = np.zeros((is_shared.sum(), width), np.float32)
            for chunk, doc_vectors in chunks:
                chunk.add_transposed(doc_vectors, is_shared, totals)
            return block.as_rows(TERM, totals, block.keys[is_shared])

        def sum_by_term(rows: DataFrame, *salt_exprs: str) -> DataFrame:
            by_term = rows.repartition(self.n_blocks, "key", *map(F.expr, salt_exprs))
            sorted_rows = by_term.sortWithinPartitions("key", F.expr("blocks[0]"))
            return sorted_rows.mapInArrow(_sum_routed_vectors, ROUTED_VECTOR_SCHEMA)

        rows = self.apply(compute_partial_sums, BLOCK_SCHEMA, texts=texts)
        rows = rows.selectExpr("key", "vector", "array(block) AS blocks")
        if self.n_blocks > _MAX_FAN_IN:
            rows = sum_by_term(
                rows, f"pmod(xxhash64(blocks), {math.isqrt(self.n_blocks)})"
            )
        return self._by_reach(sum_by_term(rows), width)

    def term_rows(self, vectors: DataFrame, n_rows: int, width: int) -> TermVectors:
        """Prepare a ``VECTOR_SCHEMA`` table of known shape, one row per term, for ``apply``."""

        def emit_term_keys(block: SparseBlock, *_: object) -> Iterator[pa.RecordBatch]:
            labels = np.full(len(block.keys), block.label)
            yield pa.record_batch({"key": block.keys, "block": labels})

        if n_rows <= _max_broadcast_rows(vectors, width):
            return TermVectors(vectors, width, vectors, None)
        term_block_pairs = self.apply(emit_term_keys, "key bigint, block bigint")
        blocks_by_term = term_block_pairs.groupBy("key").agg(
            *named(blocks="collect_list(block)")
        )
        return self._by_reach(vectors.join(blocks_by_term, "key"), width)

    def _by_reach(self, routed_vectors: DataFrame, width: int) -> TermVectors:
        """Checkpoint vectors and select those used by the most blocks, up to the broadcast limit."""
        grade_expr = f"(length(bin(size(blocks))) - 1) * {_GRADES} + pmod(key, {_GRADES}) AS grade"
        grades = range(self.n_blocks.bit_length() * _GRADES + 1)
        count_exprs = ", ".join(f"count_if(grade >= {grade})" for grade in grades)
        graded = routed_vectors.selectExpr("*", grade_expr)
        table, (n_rows,) = checkpoint_measuring(graded, n_rows=f"array({count_exprs})")
        max_rows = _max_broadcast_rows(table, width)
        min_grade = next(grade for grade in grades if n_rows[grade] <= max_rows)
        common = table.filter(f"grade >= {min_grade}").select("key", "vector")
        routed = (
            table.filter(f"grade < {min_grade}")
            if n_rows[min_grade] < n_rows[0]
            else None
        )
        return TermVectors(table, width, common, routed)

    def _sent_to_blocks(self, routed_vectors: DataFrame) -> DataFrame:
        """Replicate each vector to the partition of every block in its ``blocks`` list."""
        if self.n_blocks > _MAX_FAN_IN:
            start_expr = f"explode(sequence(1, size(blocks), {_MAX_FAN_IN})) AS start"
            sliced = routed_vectors.selectExpr("*", start_expr)
            sliced = sliced.withColumn(
                "blocks", F.expr(f"slice(blocks, start, {_MAX_FAN_IN})")
            )
            routed_vectors = sliced.repartition(self.n_blocks, "key", "start")
        replicated = routed_vectors.selectExpr(
            "explode(blocks) AS block", str(TERM), "key", "vector"
        )
        return replicated.repartition(self.n_blocks, "block")


def _partition_id_expr(n_blocks: int) -> str:
    """Return the SQL expression for the partition that Spark hashes a document to."""
    return f"pmod(hash(item_id), {n_blocks})"


def _block_count(entries: DataFrame, n_entries: int, n_texts: int) -> int:
    max_block_bytes = block_bytes(entries.sparkSession)
    min_blocks = min(n_entries // _MIN_BLOCK_ENTRIES, _MIN_BLOCKS)
    n_blocks = max(n_entries * _ENTRY_BYTES // max_block_bytes + 1, min_blocks)
    while n_blocks < n_texts:
        max_term_rows = n_blocks * max_block_bytes // _ROW_BYTES - n_texts
        term_rows_expr = (
            f"approx_count_distinct(xxhash64(key, {_partition_id_expr(n_blocks)}))"
        )
        if (
            n_entries <= max_term_rows
            or entries.selectExpr(term_rows_expr).head()[0] <= max_term_rows
        ):
            break
        n_blocks *= 2
    return n_blocks


def _max_broadcast_rows(table: DataFrame, width: int) -> int:
    """Return how many vectors may be collected to the driver and broadcast in each pass."""
    spark = table.sparkSession
    return min(broadcast_bytes(spark), block_bytes(spark)) // (4 * width + 16)


def _make_block_batch(
    label: int, part: int, keys: np.ndarray, vectors: pa.Array
) -> pa.RecordBatch:
    constant_cols = {
        "block": np.full(len(keys), label),
        "part": np.full(len(keys), part, np.int32),
    }
    return pa.record_batch({**constant_cols, "key": keys, "vector": vectors})


def _pack_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialise a block's sorted entries, one row per chunk. Null weights mark private terms."""
    buffers = {name: bytearray() for name in ("item_id", "key", "weight")}
    private_keys = bytearray()
    for batch in batches:
        private_keys += (
            batch["key"].filter(batch["weight"].is_null()).to_numpy().tobytes()
        )
        weighted = batch.drop_null()
        for name, values in buffers.items():
            values += weighted[name].to_numpy().tobytes()
    if not buffers["item_id"]:
        return
    item_ids, rows = _factorize(buffers.pop("item_id"))
    keys, columns = _factorize(buffers.pop("key"))
    weights = np.frombuffer(buffers.pop("weight"))
    weights /= np.sqrt(np.bincount(rows, weights**2))[rows]
    is_private = np.isin(keys, np.frombuffer(private_keys, np.int64))
    block = SparseBlock(item_ids, keys, is_private)
    for index, (values, dtype) in enumerate(zip(block, _PACKED_DTYPES)):
        yield from block.as_rows(
            PACKED, np.asarray(values, dtype)[None], np.int64([index])
        )
    for start in range(0, len(item_ids), _TEXTS_PER_STEP):
        end = start + _TEXTS_PER_STEP
        span = slice(*np.searchsorted(rows, np.int32([start, end])))
        chunk = np.rec.fromarrays(
            [rows[span] - start, columns[span], weights[span]], _ENTRY_DTYPE
        )
        yield from block.as_rows(ENTRIES, chunk[None], item_ids[:end][-1:])


def _factorize(packed: bytearray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of an int64 buffer and each value's index among them."""
    values = np.frombuffer(packed, np.int64)
    distinct = np.sort(pc.unique(values))
    return distinct, np.int32(np.searchsorted(distinct, values))


def _unpack_block(batches: Iterable[pa.RecordBatch]) -> SparseBlock:
    arrays = [array for batch in batches for array in batch["vector"].to_pylist()]
    return SparseBlock(*map(np.frombuffer, arrays, _PACKED_DTYPES))


def _iter_chunks(
    block: SparseBlock, batches: Iterable[pa.RecordBatch]
) -> ChunkIterator:
    """Deserialise a block's chunks, pairing each with the document vectors that precede it."""
    id_chunks = chunk_indices(block.item_ids, _TEXTS_PER_STEP)
    doc_buffer = bytearray()
    for batch in batches:
        for part, packed in zip(batch["part"].to_numpy(), batch["vector"].to_pylist()):
            if part == TEXT:
                doc_buffer += packed
                continue
            entries = np.frombuffer(packed, _ENTRY_DTYPE)
            chunk = RowChunk(
                next(id_chunks), *(entries[name] for name in _ENTRY_DTYPE.names)
            )
            yield chunk, np.frombuffer(doc_buffer, np.float32).reshape(
                len(chunk.item_ids), -1
            )
            doc_buffer = bytearray()


def _sum_routed_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum key-sorted ``ROUTED_VECTOR_SCHEMA`` rows by key and concatenate their block lists."""

    def aggregate(rows: pa.RecordBatch) -> pa.RecordBatch:
        row_keys = rows["key"].to_numpy()
        keys, sums = sum_by_key(
            row_keys, binary_column_to_matrix(rows["vector"], np.float32)
        )
        parent_keys = row_keys[pc.list_parent_indices(rows["blocks"]).to_numpy()]
        offsets = np.int32([*np.searchsorted(parent_keys, keys), len(parent_keys)])
        blocks = pa.ListArray.from_arrays(offsets, rows["blocks"].flatten())
        return vector_rows(keys, np.float32(sums)).append_column("blocks", blocks)

    pending = []
    for batch in blocks_of(batches, MAX_SLICE_BYTES):
        rows = pa.concat_batches([*pending, batch])
        last_key_start = np.searchsorted(rows["key"], rows["key"][-1].as_py())
        pending = [rows[last_key_start:]]
        if last_key_start:
            yield aggregate(rows[:last_key_start])
    if pending:
        yield aggregate(pa.concat_batches(pending))


def _gather_rows(
    matrix: np.ndarray, keys: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> None:
    """Copy vectors from ``batches`` into the rows of ``matrix`` that match the sorted ``keys``."""
    for sub_batch in (
        sub_batch for batch in batches for sub_batch in split_batch(batch)
    ):
        indices = np.searchsorted(keys, sub_batch["key"]).clip(max=len(keys) - 1)
        matched = keys[indices] == sub_batch["key"].to_numpy()
        matrix[indices[matched]] = binary_column_to_matrix(
            sub_batch["vector"], np.float32
        )[matched]


def _sparse_dense_matmul(
    row_indices: np.ndarray,
    col_indices: np.ndarray,
    weights: np.ndarray,
    dense: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Multiply a sparse matrix by a dense one, yielding row indices and values in batches.

    Rows with the same number of entries are batched together, and empty rows are skipped.
    """
    order = np.argsort(row_indices, kind="stable")
    sizes = np.bincount(row_indices)
    starts = sizes.cumsum() - sizes
    nonempty_rows = np.flatnonzero(sizes)
    for size, group in runs(sizes[nonempty_rows]):
        for rows in chunk_indices(nonempty_rows[group], 128 // size):
            positions = order[starts[rows, None] + np.arange(size)]
            yield rows, (weights[positions][:, None] @ dense[col_indices[positions]])[
                :, 0
            ]
