"""Splitting and hashing batches of texts inside tasks, without a Python object per word."""

import string
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

CHUNK_BYTES = 1 << 20

# Tables from each byte to its kind. A token is a run of one kind; kind 0 only separates.
WORD_BYTE_CLASSES = bytes(chr(byte) not in string.whitespace for byte in range(256))
WORD_PUNCT_BYTE_CLASSES = bytes(
    WORD_BYTE_CLASSES[byte] + (chr(byte) in string.punctuation) for byte in range(256)
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Tokens(NamedTuple):
    """Some texts' tokens: text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """The number of each token's text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each token, the same in every task."""
        return hash_strings(self.vocabulary)[self.codes]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Each text's sum of values that are given per token."""
        return segment_sums(values, self.bounds)


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of whole texts, which bound the working memory; NULL becomes empty."""
    release_memory()
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    for start, stop in split_by_size(lengths + 64, max_bytes):
        yield texts[start:stop].fill_null("").cast(pa.large_string())


def split_by_size(sizes: np.ndarray, limit: int) -> Iterable[tuple[int, int]]:
    """Cut a sequence into index ranges that exceed ``limit`` by at most their first size."""
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // limit, prepend=-1)).tolist()
    return zip(starts, [*starts[1:], len(sizes)])


def split(
    texts: pa.Array, kinds: bytes = WORD_BYTE_CLASSES, fold_case: bool = False
) -> Tokens:
    """The tokens of texts that are not NULL. ``fold_case`` lowers A to Z and nothing else."""
    data, offsets = _to_utf8_buffer(texts)
    kind = np.frombuffer(data.translate(kinds), np.uint8)
    begins_run = np.ones(len(data) + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=begins_run[1:-1])
    begins_run[offsets] = True
    edges = np.flatnonzero(begins_run)
    content = pa.py_buffer(data.lower() if fold_case else data)
    runs = pa.LargeStringArray.from_buffers(
        len(edges) - 1, pa.py_buffer(edges), content
    )
    wanted = np.flatnonzero(kind[edges[:-1]])
    encoded = runs.take(wanted).dictionary_encode()
    bounds = np.searchsorted(edges[wanted], offsets)
    return Tokens(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def _to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The texts' bytes end to end, and the offsets that delimit them."""
    if len(texts) == 0:
        return b"", np.zeros(1, np.int64)
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def chain(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The hashes of sequences that are one element longer."""
    return mix64(hashes * _GOLDEN_RATIO_64 + following.astype(np.uint64, copy=False))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string: the sum of its scrambled (position, byte) pairs."""
    data, offsets = _to_utf8_buffer(strings)
    pairs = (segment_positions(offsets) + 1 << 8 | np.frombuffer(data, np.uint8)).view(
        np.uint64
    )
    return mix64(segment_sums(mix64(pairs * _GOLDEN_RATIO_64), offsets))


def hash_windows(
    hashes: np.ndarray, owners: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """The start and the hash of every window of ``n`` tokens that lies within one text."""
    count = max(len(hashes) - n + 1, 0)
    windows = hashes[:count]
    for shift in range(1, n):
        windows = chain(windows, hashes[shift : shift + count])
    starts = np.flatnonzero(owners[:count] == owners[n - 1 :])
    return starts, windows[starts]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The offsets that delimit consecutive segments of these sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_positions(bounds: np.ndarray) -> np.ndarray:
    """Each element's position within its segment."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each segment, in 64 bits; 0 for an empty one."""
    dtype = {"f": np.float64, "u": np.uint64}.get(values.dtype.kind, np.int64)
    sums = np.zeros(len(bounds) - 1, dtype)
    filled = np.diff(bounds) > 0
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=dtype)
    return sums


def matches_regex(strings: pa.Array, pattern: str) -> np.ndarray:
    """Whether each string holds a match of a regular expression."""
    return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)


def release_memory() -> None:
    """Hand freed memory back to the system; a reused worker would otherwise keep its peak."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def apply_text_udf(
    measure: Callable[[pa.Array], Mapping],
    fields: Mapping[str, pa.DataType],
    text: Column,
) -> Column:
    """A struct of ``fields``, which ``measure`` computes for one chunk of texts at a time."""
    record = pa.struct(fields.items())

    def measure_batch(texts: pa.Array) -> pa.Array:
        parts = (
            pa.record_batch(measure(chunk), pa.schema(record))
            for chunk in chunks(texts)
        )
        records = [part.to_struct_array() for part in parts]
        release_memory()
        return pa.concat_arrays([pa.array([], record), *records])

    return F.arrow_udf(measure_batch, from_arrow_type(record))(text)
