"""Exact per-language counts of all frequent phrases (n-grams) in a corpus, using suffix sorting.

The first pass counts words. The second truncates each suffix at the maximum phrase length or before
a rare word, aggregates identical suffixes, and partitions them into buckets by their leading words.
Each bucket is then counted by ``suffix_sort``. Suffixes are shuffled as text, so hash collisions
cannot affect the counts.

A suffix's partition key is its first two words, extended by one word while all words so far are
*hot*, that is, too frequent for one bucket. This limits skew: no key is much larger than a bucket,
even if one bigram makes up a third of the corpus. A phrase of only hot words is spread over many
buckets; each emits its partial count, however small, and the partial counts are summed.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelward.functions.matrices import blocks_of
from modelward.functions.sql import named
from modelward.llm.suffix_sort import END, find_frequent_prefixes
from modelward.llm.tokens import (
    sizes_to_offsets,
    chain,
    hash_strings,
    matches_regex,
    mix64,
    release_memory,
    split,
)
from modelward.llm.word_sieve import build_bloom_filter, passes
from modelward.workspace import (
    block_bytes,
    broadcast,
    checkpoint,
    checkpoint_measuring,
    scratch_scope,
    get_shuffle_partitions,
    repartition_across_cores,
)

# BREAKS end a phrase; BLANKS only separate the words within it.
BREAKS, BLANKS = ".,;:!?\n\x0b\x0c\r", " \t"

_BYTE_CLASSES = bytes(
    0 if chr(byte) in BLANKS else 1 + (chr(byte) in BREAKS) for byte in range(256)
)
# Estimated memory per byte of text and per word in a bucket, counted against the block size limit.
_BYTES_PER_BYTE, _BYTES_PER_WORD = 8, 32
_BUCKETS_PER_PARTITION = 8
_COUNTS_SCHEMA = "lang string, phrase string, n_words int, count bigint"
# A message holds suffixes of one language and bucket as break-terminated text, plus their weights.
_MESSAGES_SCHEMA = "bucket int, lang string, text string, weights binary"


class PhraseCounts(NamedTuple):
    """``phrases`` (lang, phrase, n_words, count; includes unigrams) and ``totals`` (lang, n)."""

    phrases: DataFrame
    totals: DataFrame


class _Words(NamedTuple):
    """Texts encoded as one ``text`` array of codes and ``END``s, one code per (language, word)."""

    langs: pa.DictionaryArray
    spellings: pa.Array
    text: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Words":
        tokens = split(batch["text"], _BYTE_CLASSES, fold_case=True)
        langs = batch["lang"].dictionary_encode()
        vocab_size = len(tokens.vocabulary)
        lang_word_keys = (
            np.int64(langs.indices).repeat(tokens.counts) * vocab_size + tokens.codes
        )
        is_break = matches_regex(tokens.vocabulary, f"^[{BREAKS}]")[tokens.codes]
        codes = pa.array(lang_word_keys, mask=is_break).dictionary_encode()
        lang_indices, vocab_indices = np.divmod(codes.dictionary.to_numpy(), vocab_size)
        return cls(
            pa.DictionaryArray.from_arrays(lang_indices, langs.dictionary),
            tokens.vocabulary.take(vocab_indices).cast(pa.string()),
            codes.indices.fill_null(END).to_numpy(),
        )

    def spelled(self, codes: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode code sequences into space-separated words; ``END`` becomes a break character."""
        vocabulary = pa.concat_arrays([self.spellings, pa.array(BREAKS[:1])])
        word_lists = pa.ListArray.from_arrays(
            np.int32(offsets), vocabulary.take(codes % len(vocabulary))
        )
        return pc.binary_join(word_lists, " ")


class _SuffixPartitioner(NamedTuple):
    """Partitioning shared by mappers and reducers.

    ``sieve`` is a broadcast Bloom filter of the frequent words and the hot words.
    """

    sieve: Broadcast
    n_buckets: int
    bucket_words: int
    max_words: int

    def n_leading_hot(self, hashes: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        """Count the leading hot words of each suffix, excluding its last position."""
        is_hot = np.append(passes(self.sieve.value, mix64(hashes)), False)
        return np.logical_and.accumulate(is_hot[suffixes[:-1]]).sum(axis=0)

    def buckets(self, hashes: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        """Return the bucket id of each suffix."""
        n_hot = self.n_leading_hot(hashes, suffixes)
        hashes_with_end = np.append(hashes, np.uint64(0))
        keys = chain(hashes_with_end[suffixes[0]], hashes_with_end[suffixes[1]])
        for depth in range(2, self.max_words):
            hot_indices = np.flatnonzero(n_hot >= depth)
            keys[hot_indices] = chain(
                keys[hot_indices], hashes_with_end[suffixes[depth, hot_indices]]
            )
        return np.int32(keys % self.n_buckets)


def count_phrases(texts: DataFrame, max_words: int, min_count: int) -> PhraseCounts:
    """Count phrases of up to ``max_words`` words seen at least ``min_count`` times in a language.

    ``texts`` must have non-NULL ``lang`` and ``text`` columns. ASCII letters are lowercased,
    phrases do not cross ``BREAKS``, and overlapping occurrences are all counted.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("phrases need at least two words and one occurrence")
    spark = texts.sparkSession
    block_limit = block_bytes(texts.sparkSession)
    texts = repartition_across_cores(
        texts.select("lang", F.concat("text", F.lit(BREAKS[0])).alias("text"))
    )

    def merge_counts(partial_counts: DataFrame) -> DataFrame:
        counts = partial_counts.groupBy("lang", "phrase", "n_words").agg(
            *named(count="sum(count)")
        )
        return counts.filter(f"count >= {min_count:d} OR n_words = 0")

    count_words = partial(_count_words, max_bytes=block_limit // _BYTES_PER_BYTE)
    word_counts, metrics = checkpoint_measuring(
        merge_counts(texts.mapInArrow(count_words, _COUNTS_SCHEMA)),
        n_occurrences="coalesce(sum(if(n_words = 0, count, 0)), 0)",
        n_frequent="count(*)",
    )
    words = word_counts.filter("n_words = 1")
    n_partitions = get_shuffle_partitions(spark)
    n_buckets = max(
        metrics.n_occurrences * _BYTES_PER_WORD // block_limit + 1, n_partitions
    )
    bucket_words = metrics.n_occurrences // n_buckets + 1
    with scratch_scope() as retain:
        hash_fn = partial(_build_filter_hashes, hot_count=bucket_words // 2)
        bloom_filter = build_bloom_filter(
            words, hash_fn, metrics.n_frequent + 2 * n_buckets
        )
        router = _SuffixPartitioner(
            broadcast(spark, bloom_filter), n_buckets, bucket_words, max_words
        )
        emit_suffixes = partial(
            _emit_suffixes, router=router, max_bytes=block_limit // _BYTES_PER_BYTE
        )
        n_tasks = min(n_buckets, _BUCKETS_PER_PARTITION * n_partitions)
        buckets = texts.mapInArrow(emit_suffixes, _MESSAGES_SCHEMA).repartitionById(
            n_tasks, "bucket"
        )

        def count_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _count_suffixes(
                _combine_messages(batches, router), router, min_count
            )

        multiword_counts = checkpoint(
            merge_counts(
                buckets.groupBy("bucket").applyInArrow(count_bucket, _COUNTS_SCHEMA)
            )
        )
        totals = word_counts.filter("n_words = 0").selectExpr("lang", "count AS n")
        return PhraseCounts(words.union(retain(multiword_counts)), totals)


def _count_words(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield per-block word counts in ``_COUNTS_SCHEMA``. Language totals have ``n_words = 0``."""
    for block in blocks_of(batches, max_bytes):
        words = _Words.of(block)
        counts = np.bincount(words.text[words.text != END])
        yield _counts(words.langs, words.spellings, 1, counts)
        langs = words.langs.dictionary
        totals = np.int64(np.bincount(words.langs.indices, counts, len(langs)))
        yield _counts(langs, pa.repeat("", len(langs)), 0, totals)
    release_memory()


def _counts(
    langs: pa.Array, phrases: pa.Array, n_words: int, counts: np.ndarray
) -> pa.RecordBatch:
    columns = [
        langs.cast(pa.string()),
        phrases,
        np.full(len(counts), n_words, np.int32),
        counts,
    ]
    return pa.record_batch(columns, ["lang", "phrase", "n_words", "count"])


def _hash_words(langs: pa.Array, words: pa.Array) -> np.ndarray:
    langs = langs.dictionary_encode()
    return chain(
        hash_strings(langs.dictionary)[langs.indices.to_numpy()], hash_strings(words)
    )


def _build_filter_hashes(words: pa.RecordBatch, hot_count: int) -> np.ndarray:
    """Return the hash of each frequent word, plus a second, remixed hash for each hot word."""
    hashes = _hash_words(words["lang"], words["phrase"])
    return np.append(hashes, mix64(hashes[words["count"].to_numpy() > hot_count]))


def _emit_suffixes(
    batches: Iterator[pa.RecordBatch], router: _SuffixPartitioner, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    for block in blocks_of(batches, max_bytes):
        words = _Words.of(block)
        hashes = _hash_words(words.langs, words.spellings)
        is_frequent = np.append(passes(router.sieve.value, hashes), False)[words.text]
        positions = np.flatnonzero(is_frequent[:-1] & is_frequent[1:])
        if len(positions):
            suffixes = _build_suffix_matrix(
                np.where(is_frequent, words.text, END), positions, router.max_words
            )
            suffixes, weights = _aggregate_suffixes(
                suffixes, np.ones(len(positions), np.int64)
            )
            yield _encode_messages(
                words, suffixes, weights, router.buckets(hashes, suffixes)
            )
    release_memory()


def _build_suffix_matrix(
    text: np.ndarray, positions: np.ndarray, n_words: int
) -> np.ndarray:
    """Return one column of codes per start position, padded with ``END`` after its first one."""
    codes = [text[positions]]
    for _ in range(1, n_words):
        positions = positions + (codes[-1] != END)
        codes.append(text[positions])
    return np.stack(codes)


def _aggregate_suffixes(
    suffixes: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    key_cols = [str(depth) for depth in range(len(suffixes))]
    grouped = pa.table([*suffixes, weights], [*key_cols, "weight"]).group_by(
        key_cols, use_threads=False
    )
    aggregated = grouped.aggregate([("weight", "sum")])
    return (
        np.stack(aggregated.select(key_cols).columns),
        aggregated["weight_sum"].to_numpy(),
    )


def _encode_messages(
    words: _Words, suffixes: np.ndarray, weights: np.ndarray, buckets: np.ndarray
) -> pa.RecordBatch:
    message_keys = np.int64(buckets) << 32 | words.langs.indices.to_numpy()[suffixes[0]]
    order = np.argsort(message_keys)
    offsets = np.append(
        np.flatnonzero(np.diff(message_keys[order], prepend=-1)), len(order)
    )
    first_indices = order[offsets[:-1]]
    terminated = np.pad(suffixes[:, order], [(0, 1), (0, 0)], constant_values=END)
    lengths = (terminated != END).sum(axis=0) + 1
    codes = terminated.T[np.arange(len(terminated)) < lengths[:, None]]
    weight_buffers = [
        None,
        pa.py_buffer(np.int32(offsets * weights.itemsize)),
        pa.py_buffer(weights[order]),
    ]
    return pa.record_batch(
        {
            "bucket": buckets[first_indices],
            "lang": words.langs.take(suffixes[0, first_indices]).cast(pa.string()),
            "text": words.spelled(codes, sizes_to_offsets(lengths)[offsets]),
            "weights": pa.Array.from_buffers(
                pa.binary(), len(first_indices), weight_buffers
            ),
        }
    )


def _decode_messages(messages: pa.RecordBatch) -> tuple[_Words, np.ndarray, np.ndarray]:
    """Decode messages into their words and each suffix's start position and weight."""
    words = _Words.of(messages)
    positions = np.append(0, np.flatnonzero(words.text[:-1] == END) + 1)
    return (
        words,
        positions,
        np.frombuffer(b"".join(messages["weights"].to_pylist()), np.int64),
    )


def _combine_messages(
    batches: Iterator[pa.RecordBatch], router: _SuffixPartitioner
) -> pa.RecordBatch:
    """Concatenate a bucket's messages.

    Every block may emit the same suffix, so suffixes are re-aggregated when the buffer overflows.
    """
    buffered = []
    n_buffered = 0
    capacity = router.bucket_words
    for batch in batches:
        buffered.append(batch)
        n_buffered += pc.sum(pc.binary_length(batch["weights"])).as_py() // 8
        if n_buffered > capacity:
            words, positions, weights = _decode_messages(pa.concat_batches(buffered))
            suffixes, weights = _aggregate_suffixes(
                _build_suffix_matrix(words.text, positions, router.max_words), weights
            )
            merged = _encode_messages(
                words, suffixes, weights, np.zeros(len(weights), np.int32)
            )
            buffered = [merged.cast(batch.schema)]
            n_buffered = len(weights)
            capacity = max(capacity, 2 * n_buffered)
    return pa.concat_batches(buffered)


def _count_suffixes(
    messages: pa.RecordBatch, router: _SuffixPartitioner, min_count: int
) -> Iterator[pa.RecordBatch]:
    words, positions, weights = _decode_messages(messages)
    suffixes = _build_suffix_matrix(words.text, positions, router.max_words)
    n_hot = router.n_leading_hot(_hash_words(words.langs, words.spellings), suffixes)
    frequent_prefixes = find_frequent_prefixes(
        words.text, positions, weights, n_hot, router.max_words, min_count
    )
    for n_words, (starts, counts) in enumerate(frequent_prefixes, 1):
        if n_words > 1:
            codes = _build_suffix_matrix(words.text, starts, n_words)
            phrases = words.spelled(
                codes.T.ravel(), n_words * np.arange(len(starts) + 1)
            )
            yield _counts(words.langs.take(codes[0]), phrases, n_words, counts)
    release_memory()
