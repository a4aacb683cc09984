"""A vocabulary of any size, stored as a Spark table of word counts and learned embeddings.

Words are partitioned into pages by key, and the table is bucketed by page. A text block sends each
page one message with the words to look up and receives their entries in response; updates are
routed the same way. A task therefore holds one page or one block, and the driver holds neither.

Embeddings (the ``row`` field) are fixed-point. Their sums are exact, so results do not depend on
the order in which messages arrive.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from modelward.functions.matrices import blocks_of
from modelward.llm.text_blocks import (
    MESSAGES_SCHEMA,
    WORD_COUNT_DTYPE,
    TextBlocks,
    encode_payloads,
    decode_payloads,
)
from modelward.llm.tokens import CHUNK_BYTES, sizes_to_offsets, release_memory
from modelward.llm.window_network import N_ROLES, N_TRAITS
from modelward.workspace import bucketed_table

QUANTIZATION_STEP = 1 / 32
# After this many occurrences in a block, a word's embedding has roughly converged for that block.
SETTLED_COUNT = 16

_EMBEDDING_FIELD = "row", "i1", (N_TRAITS + N_ROLES,)
ENTRY_DTYPE = np.dtype([("key", "<u8"), ("count", "<i8"), _EMBEDDING_FIELD])
RESPONSE_DTYPE = np.dtype([("count", "<i8"), _EMBEDDING_FIELD])
UPDATE_DTYPE = np.dtype([("key", "<u8"), ("weight", "u1"), _EMBEDDING_FIELD])

# A page is stored in chunks. Each records the chunk count (n_pieces) and its own index (place).
_PAGE_SCHEMA = "page int, payload binary, n_pieces int, place int"
_ENTRIES_PER_CHUNK = 8192

# Called with the page number, the page's entries, and the messages sent to it.
_PageHandler = Callable[
    [int, np.ndarray, Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]
]


class WordTable(NamedTuple):
    """A vocabulary. ``pages`` holds each non-empty page's ``ENTRY_DTYPE`` records, sorted by key."""

    pages: DataFrame
    n_pages: int

    @classmethod
    def count(cls, blocks: TextBlocks) -> "WordTable":
        """Build a table of exact word counts, with all embeddings initialised to zero."""
        word_counts = blocks.tallies().repartition(blocks.n_pages, "page")
        pages = word_counts.groupBy("page").applyInArrow(_merge_counts, _PAGE_SCHEMA)
        return cls(bucketed_table(pages, "page", blocks.n_pages), blocks.n_pages)

    def look_up(self, blocks: TextBlocks) -> DataFrame:
        """Return ``MESSAGES_SCHEMA`` rows with a ``RESPONSE_DTYPE`` record per word of each block.

        Unknown words get an all-zero record.
        """
        return self._deliver(blocks.tallies(), _serve_lookups, MESSAGES_SCHEMA)

    def updated(self, updates: DataFrame) -> "WordTable":
        """Return a new table with ``page, payload`` rows of ``UPDATE_DTYPE`` records applied.

        A word's updates are summed while they are based on few occurrences, as if the blocks had
        been trained sequentially. Beyond ``SETTLED_COUNT`` occurrences they are averaged.
        """
        pages = self._deliver(updates, _apply_updates, _PAGE_SCHEMA)
        return self._replace(pages=bucketed_table(pages, "page", self.n_pages))

    def scan(
        self, summarise: Callable[[np.ndarray], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Apply ``summarise`` to the entries in batches and return the results."""

        def summarise_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunks in blocks_of(batches, 4 * CHUNK_BYTES):
                yield summarise(decode_payloads(chunks["payload"], ENTRY_DTYPE))

        return self.pages.select("payload").mapInArrow(summarise_partition, schema)

    def _deliver(
        self, messages: DataFrame, handler: _PageHandler, schema: str
    ) -> DataFrame:
        def process_page(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            buffered, chunks = [], {}
            for batch in batches:
                buffered.append(batch.filter(batch["place"].is_null()))
                page_rows = batch.filter(batch["place"].is_valid())
                chunks.update(
                    zip(
                        page_rows["place"].to_pylist(), page_rows["payload"].to_pylist()
                    )
                )
                if len(page_rows) and len(chunks) == page_rows["n_pieces"][0].as_py():
                    break
            entries = np.frombuffer(
                b"".join(map(chunks.pop, sorted(chunks))), ENTRY_DTYPE
            )
            release_memory()
            message_batches = blocks_of(chain(buffered, batches), CHUNK_BYTES)
            yield from handler(batch["page"][0].as_py(), entries, message_batches)

        padded = messages.selectExpr("*", "int(NULL) AS n_pieces", "int(NULL) AS place")
        combined = padded.repartition(self.n_pages, "page").unionByName(
            self.pages, True
        )
        # Sort each page's chunks first so that any number of messages can be streamed after them.
        ordered = combined.sortWithinPartitions("page", combined["place"].isNull())
        return ordered.groupBy("page").applyInArrow(process_page, schema)


def find_key_indices(lookup_keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Return the index of each lookup key in ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(lookup_keys), -1)
    indices = np.searchsorted(sorted_keys, lookup_keys).clip(max=len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == lookup_keys, indices, -1)


def quantize(n_steps: np.ndarray) -> np.ndarray:
    """Round and clip values to the int8 range used to store embeddings."""
    return np.rint(n_steps).clip(-127, 127).astype(np.int8)


def _merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys, counts = np.empty(0, np.uint64), np.empty(0)
    for messages in blocks_of(batches, 8 * CHUNK_BYTES):
        word_counts = decode_payloads(messages["payload"], WORD_COUNT_DTYPE)
        keys, inverse = np.unique(
            np.append(keys, word_counts["key"]), return_inverse=True
        )
        counts = np.bincount(inverse, np.append(counts, word_counts["count"]))
    entries = np.zeros(len(keys), ENTRY_DTYPE)
    entries["key"], entries["count"] = keys, counts
    return _serialize_page(messages["page"][0].as_py(), entries)


def _serve_lookups(
    _: int, entries: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    keys = entries["key"].copy()
    records = np.zeros(len(entries) + 1, RESPONSE_DTYPE)
    records[:-1] = entries[list(RESPONSE_DTYPE.names)]
    for messages in batches:
        responses = records[
            find_key_indices(
                decode_payloads(messages["payload"], WORD_COUNT_DTYPE)["key"], keys
            )
        ]
        offsets = sizes_to_offsets(
            pc.binary_length(messages["payload"]).to_numpy()
            // WORD_COUNT_DTYPE.itemsize
        )
        routing_keys = messages.select(["shard", "block", "page"])
        yield routing_keys.append_column("payload", encode_payloads(responses, offsets))


def _apply_updates(
    page: int, entries: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries, keys = entries.copy(), entries["key"].copy()
    sums = np.zeros(entries["row"].T.shape, np.int32)
    weights = np.zeros(len(entries), np.int32)
    for messages in batches:
        updates = decode_payloads(messages["payload"], UPDATE_DTYPE)
        indices = np.searchsorted(keys, updates["key"])
        for totals, values in zip(
            [weights, *sums], [updates["weight"], *updates["row"].T]
        ):
            np.add.at(totals, indices, np.int32(values))
    divisors = np.maximum(weights / SETTLED_COUNT, 1)
    for values, totals in zip(entries["row"].T, sums):
        values[:] = quantize(values + totals / divisors)
    return _serialize_page(page, entries)


def _serialize_page(page: int, entries: np.ndarray) -> Iterator[pa.RecordBatch]:
    chunks = np.array_split(entries, len(entries) // _ENTRIES_PER_CHUNK + 1)
    for chunk_index, chunk in enumerate(chunks):
        metadata = np.int32([[page], [len(chunks)], [chunk_index]])
        columns = [metadata[0], [chunk.tobytes()], *metadata[1:]]
        yield pa.record_batch(columns, ["page", "payload", "n_pieces", "place"])
