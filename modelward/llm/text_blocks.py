"""Store a corpus as bucketed blocks of dictionary-encoded words that are never reshuffled.

Rows are hash-partitioned into shards by content, so the blocks do not depend on the input's order
or partitioning. Each text is shuffled and tokenized once. A block has a dictionary of its distinct
words, keyed by 64-bit hash, and stores its texts as indices into that dictionary.

A block is stored as many small rows, since large ones bloat Spark's buffers. Its dictionary is
split into one message per *page* (a hash range), ready to be sent to a vocabulary table.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelward.functions.matrices import runs
from modelward.functions.sql import named
from modelward.llm.columns import column, sanitize_text
from modelward.llm.tokens import chunks, hash_strings, release_memory, split
from modelward.operators.joins import content_hash
from modelward.workspace import bucketed_table

# A word's row is shuffled once per block that uses it, so blocks are as large as a task can hold.
BLOCK_BYTES = 24 << 20
WORD_COUNT_DTYPE = np.dtype([("key", "<u8"), ("count", "<u4")])
# Serialized records exchanged between a block and a page.
MESSAGES_SCHEMA = "shard bigint, block int, page int, payload binary"

# A small corpus is still split into several blocks, provided each is large enough for a task.
_MIN_BLOCKS, _MIN_BLOCK_BYTES = 12, 1 << 20
_BLOCKS_PER_PAGE = 2
_ROW_BYTES = 64
_WORDS, _TEXTS, _REPLIES = range(3)


class TextBlock(NamedTuple):
    """A block of dictionary-encoded texts.

    ``words`` holds one ``WORD_COUNT_DTYPE`` record per code, and text ``i`` is
    ``codes[bounds[i]:bounds[i + 1]]``.
    """

    words: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray
    carried: list[pa.Array]


class TextBlocks(NamedTuple):
    """A ``table`` of blocks in ``n_shards`` buckets; ``carried`` is the passthrough schema."""

    table: DataFrame
    n_shards: int
    n_pages: int
    carried: StructType

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        text: str,
        passthrough_cols: Sequence[str],
        block_bytes: int = BLOCK_BYTES,
        n_pages: int | None = None,
    ) -> "TextBlocks":
        """Partition documents into blocks.

        Each shard is one block, unless duplicate or very large rows make it overflow.
        """
        aliased_cols = {
            f"carried_{i}": column(name) for i, name in enumerate(passthrough_cols)
        }
        rows = docs.select(
            *named(shard=content_hash(docs), text=sanitize_text(text), **aliased_cols)
        )
        n_bytes = rows.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
        min_shards = min(n_bytes // _MIN_BLOCK_BYTES, _MIN_BLOCKS)
        n_shards = max(n_bytes // block_bytes + 1, min_shards)
        n_pages = n_pages or max(
            n_shards // _BLOCKS_PER_PAGE, min(n_shards, _MIN_BLOCKS)
        )
        pack = partial(_pack_blocks, max_bytes=2 * block_bytes, n_pages=n_pages)
        partitioned = rows.repartition(n_shards, "shard").sortWithinPartitions("shard")
        packed = partitioned.mapInArrow(
            pack, f"{MESSAGES_SCHEMA}, part int, number int"
        )
        schema = docs.select(*map(column, passthrough_cols)).schema
        return cls(bucketed_table(packed, "shard", n_shards), n_shards, n_pages, schema)

    def part(self, index: int, n_parts: int) -> "TextBlocks":
        """Return one of ``n_parts`` disjoint subsets of the blocks."""
        return self._replace(
            table=self.table.filter(f"number % {n_parts:d} = {index:d}")
        )

    def tallies(self) -> DataFrame:
        """Return each block's word counts as ``MESSAGES_SCHEMA`` rows of ``WORD_COUNT_DTYPE``."""
        return self.table.filter(f"part = {_WORDS}").drop("part", "number")

    def apply(
        self,
        kernel: Callable[[TextBlock, np.ndarray], Iterable[pa.RecordBatch]],
        schema: StructType | str,
        responses: DataFrame,
        dtype: np.dtype,
    ) -> DataFrame:
        """Run ``kernel`` on each block and its vocabulary lookup results, one record per code.

        Only ``responses``, which has ``MESSAGES_SCHEMA``, is shuffled.
        """

        def process_block(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block, entries = _unpack_block(pa.Table.from_batches(batches), dtype)
            release_memory()
            yield from kernel(block, entries)

        partitioned = responses.withColumn("part", F.lit(_REPLIES)).repartition(
            self.n_shards, "shard"
        )
        # Spark only detects that both sides are co-partitioned if no projection follows the first.
        rows = partitioned.union(self.table.drop("number"))
        return rows.groupBy("shard", "block").applyInArrow(process_block, schema)


def decode_payloads(payloads: pa.Array, dtype: np.dtype) -> np.ndarray:
    """Decode binary payloads into one concatenated array of records."""
    return np.frombuffer(b"".join(payloads.to_pylist()), dtype)


def encode_payloads(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode the records between each pair of consecutive offsets as one binary payload."""
    buffers = map(
        pa.py_buffer, (np.int32(offsets * records.itemsize), records.view(np.uint8))
    )
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, *buffers])


def partition_by_page(records: np.ndarray, n_pages: int) -> tuple[np.ndarray, pa.Array]:
    """Partition records sorted by ``key`` into pages; return the page IDs and their payloads."""
    pages = np.int32((records["key"] >> 32) * n_pages >> 32)
    starts = np.flatnonzero(np.diff(pages, prepend=-1))
    return pages[starts], encode_payloads(records, np.append(starts, len(records)))


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], max_bytes: int, n_pages: int
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    for block_id, group in groupby(
        _split_into_blocks(batches, max_bytes), itemgetter(0)
    ):
        word_counts, encoded_batches = _dictionary_encode(batch for _, batch in group)
        texts = pa.array(
            _serialize_batch(batch.drop_columns("shard")) for batch in encoded_batches
        )
        contents = {
            _WORDS: partition_by_page(word_counts, n_pages),
            _TEXTS: (np.arange(len(texts)), texts),
        }
        for part, (pages, payloads) in contents.items():
            # The hash of any text in the block maps to the block's bucket.
            shard = pa.repeat(encoded_batches[0]["shard"][0], len(pages))
            id_columns = (
                np.int32([block_id, part, partition_id])
                .repeat(len(pages))
                .reshape(3, -1)
            )
            columns = [shard, id_columns[0], np.int32(pages), payloads, *id_columns[1:]]
            rows = pa.table(
                columns, ["shard", "block", "page", "payload", "part", "number"]
            )
            yield from rows.to_batches(len(rows) // 8 + 1)


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield ``(block_id, batch_slice)`` pairs. Block IDs do not depend on batch boundaries."""
    n_bytes = 0
    for batch in filter(len, batches):
        sizes = np.int64(pc.binary_length(batch["text"])) + _ROW_BYTES
        for block_id, row_indices in runs(
            (n_bytes + sizes.cumsum() - sizes) // max_bytes
        ):
            yield block_id, batch.slice(row_indices[0], len(row_indices))
        n_bytes += sizes.sum()


def _dictionary_encode(
    batches: Iterable[pa.RecordBatch],
) -> tuple[np.ndarray, list[pa.RecordBatch]]:
    """Return a block's word counts sorted by key, and its rows with texts replaced by codes."""
    tokenized = []
    for batch in batches:
        other_cols = batch.drop_columns("text")
        for words in map(split, chunks(batch["text"])):
            # Copy the other columns so that the buffer they share with the texts can be freed.
            chunk_cols = other_cols.take(np.arange(len(words.counts)))
            other_cols = other_cols[len(words.counts) :]
            tokenized.append(
                (hash_strings(words.vocabulary), words.codes, words.bounds, chunk_cols)
            )
    keys = np.sort(np.concatenate([chunk_keys for chunk_keys, *_ in tokenized]))
    keys = keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]
    word_counts = np.zeros(len(keys), WORD_COUNT_DTYPE)
    encoded_batches = []
    word_counts["key"] = keys
    for chunk_keys, codes, offsets, other_cols in tokenized:
        code_map = np.int32(np.searchsorted(keys, chunk_keys))
        np.add.at(word_counts["count"], code_map, np.uint32(np.bincount(codes)))
        encoded_texts = pa.ListArray.from_arrays(np.int32(offsets), code_map[codes])
        encoded_batches.append(other_cols.add_column(0, "codes", encoded_texts))
    return word_counts, encoded_batches


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(
        sink := pa.BufferOutputStream(), batch.schema, options=options
    ) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpack_block(rows: pa.Table, dtype: np.dtype) -> tuple[TextBlock, np.ndarray]:
    def get_payloads(part: int) -> pa.ChunkedArray:
        return rows.filter(pc.equal(rows["part"], part)).sort_by("page")["payload"]

    options = pa.ipc.IpcReadOptions(use_threads=False)
    streams = (
        pa.ipc.open_stream(payload.as_py(), options=options)
        for payload in get_payloads(_TEXTS)
    )
    encoded_texts, *passthrough_cols = pa.concat_batches(
        [stream.read_next_batch() for stream in streams]
    ).columns
    word_counts = decode_payloads(get_payloads(_WORDS), WORD_COUNT_DTYPE)
    entries = decode_payloads(get_payloads(_REPLIES), dtype)
    return (
        TextBlock(
            word_counts,
            encoded_texts.values.to_numpy(),
            encoded_texts.offsets.to_numpy(),
            passthrough_cols,
        ),
        entries,
    )
