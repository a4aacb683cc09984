"""Quality filtering: two heuristic rules, then a likelihood ratio of hashed n-grams.

The ratio follows importance resampling for data selection (Xie et al., 2023): one multinomial
over hashed unigrams and bigrams is fitted on trusted texts and another on the whole raw corpus.
Here documents are filtered by a fixed threshold instead of being resampled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelward.functions.matrices import matrix_to_list_column
from modelward.functions.sql import unique_column_name, named
from modelward.llm.columns import sanitize_text, expand_struct
from modelward.llm.corpus_sums import sum_partition_arrays
from modelward.llm.odd_sketch import Sketcher
from modelward.llm.tokens import (
    WORD_PUNCT_BYTE_CLASSES,
    chain,
    chunks,
    apply_text_udf,
    split,
    hash_windows,
)
from modelward.operators.joins import lookup_join
from modelward.workspace import (
    run_concurrently,
    scratch_scope,
    write_scratch_table,
    repartition_across_cores,
)

N_HASH_BUCKETS = 1 << 17
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOL_PATTERN = r"[#*$%&|<>]"

# Texts that share most of these MinHash samples are treated as near-duplicates.
DUPLICATE_SKETCHER = Sketcher(n_bands=15, band_rows=1)

# In nats per n-gram. Text similar to the trusted corpus scores slightly above 0.
MIN_LOG_RATIO = -0.25

_QUALITY_FIELDS = {
    "n_words": pa.int64(),
    "word_chars": pa.int64(),
    "n_symbols": pa.int64(),
    "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(),
    "base_failed": pa.bool_(),
    "kept": pa.bool_(),
    "log_ratio": pa.float64(),
}


def fit_log_ratios(
    trusted: DataFrame,
    raw: DataFrame,
    text: str = "text",
    n_cells: int = N_HASH_BUCKETS,
    smoothing: float = 2.0,
) -> np.ndarray:
    """Return each hash bucket's log-likelihood ratio of trusted to raw text, using all rows.

    A bucket's trusted count is divided by the count expected from the raw corpus, with
    ``smoothing`` added to both. Rare n-grams therefore carry little weight, and all ratios are 0 if
    either table is empty.

    Each group of exact or near-duplicates, whatever its size, has a total weight of about one text;
    otherwise frequency alone would make it score as low quality. A trusted text has the same weight
    as in the raw corpus, or 1 if it is absent. Texts that are NULL or have no words contribute
    nothing, and long texts are not truncated.
    """

    def count_weighted_ngrams(docs: DataFrame) -> np.ndarray:
        weighted = lookup_join(
            _select_keyed_texts(docs, text),
            duplicate_counts,
            ["key"],
            "left",
            key_source=duplicate_counts,
        )
        weighted = weighted.selectExpr("text", "1 / coalesce(n_copies, 1) AS weight")
        return sum_partition_arrays(
            weighted, partial(_count_ngrams, n_cells=n_cells), n_cells
        )

    with scratch_scope():
        duplicate_counts = _count_near_duplicates(_select_keyed_texts(raw, text))
        trusted_counts, raw_counts = run_concurrently(
            raw.sparkSession,
            partial(count_weighted_ngrams, trusted),
            partial(count_weighted_ngrams, raw),
        )
    if not raw_counts.any():
        return np.zeros(n_cells, np.float32)
    expected_counts = raw_counts * (trusted_counts.sum() / raw_counts.sum())
    return np.log((trusted_counts + smoothing) / (expected_counts + smoothing)).astype(
        np.float32
    )


def score_quality(
    docs: DataFrame,
    log_ratios: np.ndarray,
    text: str = "text",
    threshold: float = MIN_LOG_RATIO,
) -> DataFrame:
    """Add quality metrics and pass/fail flags, replacing any columns with the same names.

    ``n_words`` and ``word_chars`` count words and their code points, ``n_symbols`` the characters
    matching ``SYMBOL_PATTERN``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` the words in trigrams that occur more than once. ``base_failed`` flags
    texts that are too short (including NULL and empty ones) or mostly repetition. The rest are
    ``kept`` if their mean ``log_ratio`` reaches the threshold. Each row is scored independently on
    its full text, so duplicate rows get the same result. Empty input returns no rows.
    """
    compute_metrics = partial(
        _compute_quality_metrics, log_ratios=log_ratios, threshold=threshold
    )
    return expand_struct(
        repartition_across_cores(docs),
        apply_text_udf(compute_metrics, _QUALITY_FIELDS, sanitize_text(text)),
    )


def filter_by_quality(
    docs: DataFrame,
    log_ratios: np.ndarray,
    text: str = "text",
    threshold: float = MIN_LOG_RATIO,
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, with their columns unchanged."""
    compute_metrics = partial(
        _compute_quality_metrics, log_ratios=log_ratios, threshold=threshold
    )
    kept_col = unique_column_name(docs, "_kept")
    flagged = repartition_across_cores(docs).withColumn(
        kept_col,
        apply_text_udf(compute_metrics, _QUALITY_FIELDS, sanitize_text(text))["kept"],
    )
    return flagged.filter(kept_col).drop(kept_col)


def _select_keyed_texts(docs: DataFrame, text: str) -> DataFrame:
    return repartition_across_cores(
        docs.select(sanitize_text(text).alias("text"))
    ).withColumn("key", F.xxhash64("text"))


def _count_near_duplicates(texts: DataFrame) -> DataFrame:
    """Return ``key, n_copies`` for the texts that have exact or near-duplicates.

    ``n_copies`` is the median, over a text's MinHash samples, of the number of rows sharing the
    sample. The median is robust to both a duplicate's edits and an ordinary text's boilerplate.
    """
    sketch = apply_text_udf(
        lambda chunk: {
            "samples": matrix_to_list_column(DUPLICATE_SKETCHER.minhashes(chunk))
        },
        {"samples": pa.list_(pa.int64())},
        F.col("text"),
    )
    signatures = write_scratch_table(
        texts.select("key", sketch["samples"].alias("samples"))
    )
    sample_counts = (
        signatures.selectExpr("explode(samples) AS sample").groupBy("sample").count()
    )
    shared_samples = write_scratch_table(sample_counts.filter("count > 1"))
    samples = signatures.dropDuplicates(["key"]).selectExpr(
        "key", "explode(samples) AS sample"
    )
    # Unshared samples have a count of 1 and would sort last, so the join can safely drop them.
    median = f"get(sort_array(collect_list(count), false), {DUPLICATE_SKETCHER.n_samples // 2})"
    duplicate_counts = (
        lookup_join(samples, shared_samples, ["sample"])
        .groupBy("key")
        .agg(*named(n_copies=median))
    )
    return write_scratch_table(duplicate_counts.dropna())


def _count_ngrams(batches: Iterator[pa.RecordBatch], n_cells: int) -> np.ndarray:
    counts = np.zeros(n_cells)
    for batch in batches:
        weights = batch["weight"].to_numpy()
        for texts in chunks(batch["text"]):
            buckets, doc_indices = _hash_ngrams(texts, n_cells)
            counts += np.bincount(buckets, weights[doc_indices], n_cells)
            weights = weights[len(texts) :]
    return counts


def _hash_ngrams(texts: pa.Array, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and document index of every unigram and bigram.

    Tokens are words and runs of punctuation.
    """
    tokens = split(texts, WORD_PUNCT_BYTE_CLASSES, fold_case=True)
    unigrams = tokens.hashes()
    doc_indices = tokens.owners()
    starts, bigrams = hash_windows(unigrams, doc_indices, 2)
    buckets = np.concatenate([unigrams, bigrams]) % np.uint64(n_cells)
    return buckets.view(np.int64), np.concatenate([doc_indices, doc_indices[starts]])


def _compute_quality_metrics(
    texts: pa.Array, log_ratios: np.ndarray, threshold: float
) -> dict:
    words = split(texts)
    starts, trigrams = hash_windows(words.hashes(), doc_indices := words.owners(), 3)
    trigram_ids = (
        pa.array(chain(trigrams, doc_indices[starts]))
        .dictionary_encode()
        .indices.to_numpy()
    )
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[
        starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
    ] = True
    n_repeat_words = words.totals(is_repeated)
    n_words = words.counts
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )

    buckets, doc_indices = _hash_ngrams(texts, len(log_ratios))
    n_ngrams = np.maximum(np.bincount(doc_indices, minlength=len(texts)), 1)
    log_ratio = np.bincount(doc_indices, log_ratios[buckets], len(texts)) / n_ngrams
    symbol_counts = pc.count_substring_regex(
        words.vocabulary, SYMBOL_PATTERN
    ).to_numpy()
    return {
        "n_words": n_words,
        "word_chars": words.totals(
            pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
        ),
        "n_symbols": words.totals(symbol_counts[words.codes]),
        "n_dup_lines": list(
            map(_count_duplicate_lines, texts.cast(pa.large_binary()).to_pylist())
        ),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (log_ratio >= threshold),
        "log_ratio": log_ratio,
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
