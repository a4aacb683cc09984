"""Test quality metrics against a Python reference, and filtering decisions against labels."""

import math
import re
import statistics
import string
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from modelward.llm import jobs
from modelward.llm.quality import (
    DUPLICATE_SKETCHER,
    N_HASH_BUCKETS,
    fit_log_ratios,
    score_quality,
    filter_by_quality,
)
from modelward.llm.tokens import chain, hash_strings
from tests.llm.support import (
    to_multiset,
    apply_random_edits,
    make_edge_case_documents,
    make_random_text,
    table,
    with_conflicting_columns,
    words,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeat_starts = [i for i, trigram in enumerate(trigrams) if counts[trigram] > 1]
    n_repeat_words = len({start + step for start in repeat_starts for step in range(3)})
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 50 or 100 * n_repeat_words > 50 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def reference_ngram_buckets(text: str) -> list[int]:
    punctuation = re.escape(string.punctuation)
    tokens = re.findall(
        rf"[{punctuation}]+|[^{punctuation}\s]+",
        text.encode().lower().decode(),
        re.ASCII,
    )
    hashes = hash_strings(pa.array(tokens, pa.string()))
    return [
        int(ngram) % N_HASH_BUCKETS
        for ngram in (*hashes, *chain(hashes[:-1], hashes[1:]))
    ]


def reference_log_ratios(trusted: list[str], raw: list[str]) -> dict[str, float]:
    """Return the mean log ratio of each raw text, computed from in-memory n-gram counts."""
    minhashes = {
        text: DUPLICATE_SKETCHER.minhashes(pa.array([text]))[0].tolist() for text in raw
    }
    minhash_counts = Counter(minhash for text in raw for minhash in minhashes[text])
    buckets = {text: reference_ngram_buckets(text) for text in raw}
    trusted_counts = Counter()
    raw_counts = Counter()
    for counts, texts in ((trusted_counts, trusted), (raw_counts, raw)):
        for text in texts:
            weight = 1 / statistics.median(
                minhash_counts[minhash] for minhash in minhashes[text]
            )
            for bucket in buckets[text]:
                counts[bucket] += weight
    trusted_share = trusted_counts.total() / raw_counts.total()
    ratios = {
        bucket: math.log((trusted_counts[bucket] + 2) / (n * trusted_share + 2))
        for bucket, n in raw_counts.items()
    }
    return {
        text: statistics.fmean([ratios[bucket] for bucket in buckets[text]] or [0])
        for text in raw
    }


def test_metrics_match_reference_on_edge_cases(session):
    distinct_words = [f"w{n}" for n in range(100)]
    docs = make_edge_case_documents() + [
        (20, "a a a a"),
        (21, "x y\n\nx y\n \n \nx y \nx y\r\n#*$%&|<>@"),
        (22, " ".join(distinct_words[:49])),
        (23, " ".join(distinct_words[:75] + distinct_words[:25])),
        (24, " ".join(distinct_words[:74] + distinct_words[:25])),
    ]
    docs_df = with_conflicting_columns(
        table(session, docs), "n_words", "kept", "_record"
    )
    scored_df = score_quality(docs_df, np.zeros(8, np.float32))
    expected = [
        (
            n,
            *reference_quality_metrics(text),
            not reference_quality_metrics(text)[-1],
            "own _record",
        )
        for n, text in docs
    ]
    assert to_multiset(
        scored_df.select("doc_id", *METRIC_COLUMNS, "kept", "_record")
    ) == to_multiset(expected)


def test_log_ratio_compares_trusted_and_raw_multinomials(spark):
    trusted_df = table(spark, [(1, "A b")])
    raw_df = table(spark, [(1, "a b"), (2, "a!")])
    ratios = fit_log_ratios(trusted_df, raw_df, smoothing=1.0)
    actual = dict(score_quality(raw_df, ratios).select("doc_id", "log_ratio").collect())
    # Half of all n-grams are trusted: 'a' occurs at the expected frequency, the other four do not.
    assert actual == pytest.approx(
        {1: 2 * np.log(2 / 1.5) / 3, 2: 2 * np.log(1 / 1.5) / 3}
    )


def test_drops_low_quality_texts_and_keeps_unseen_clean_texts(spark):
    clean = [(n, make_random_text(n, 120)) for n in range(80)]
    low_quality = [
        (n, make_random_text(n, 120).replace(" ", sep))
        for n, sep in enumerate(["$$$ ", " | "] * 5, 80)
    ]
    docs_df = with_conflicting_columns(
        table(spark, clean + low_quality), "_kept", "kept"
    )
    filtered_df = filter_by_quality(
        docs_df, fit_log_ratios(table(spark, clean[:30]), docs_df)
    )
    assert to_multiset(filtered_df) == to_multiset(
        (*row, "own _kept", "own kept") for row in clean
    )


@pytest.mark.parametrize("n_trusted_copies", [0, 200])
def test_heavy_duplication_does_not_affect_filtering(spark, n_trusted_copies):
    clean = [(n, make_random_text(n, 120)) for n in range(80)]
    duplicates = [(99, make_random_text(99, 120))] * 200
    docs_df = table(spark, clean + duplicates)
    trusted_df = table(spark, clean[:30] + duplicates[:n_trusted_copies])
    assert (
        filter_by_quality(docs_df, fit_log_ratios(trusted_df, docs_df)).count() == 280
    )


def test_keeps_untrusted_near_duplicates_and_still_drops_low_quality_texts(spark):
    clean = [(n, make_random_text(n, 200)) for n in range(150)]
    near_duplicates = [
        (n, apply_random_edits(make_random_text(999, 200), n, 3))
        for n in range(1000, 1300)
    ]
    separators = enumerate(["$$$ ", " | "] * 5, 200)
    low_quality = [
        (n, make_random_text(n, 120).replace(" ", sep)) for n, sep in separators
    ]
    docs_df = table(spark, clean + near_duplicates + low_quality)
    filtered_df = filter_by_quality(
        docs_df, fit_log_ratios(table(spark, clean[:60]), docs_df)
    )
    assert to_multiset(filtered_df) == to_multiset(clean + near_duplicates)


def test_duplicates_count_once_regardless_of_corpus_size(spark, cramped):
    docs = [(n, make_random_text(n, 120)) for n in range(80)] + [
        (99, make_random_text(99, 120))
    ] * 8
    empty_texts_df = cramped.range(100_000).selectExpr("id", "if(id % 2 = 0, '', NULL)")
    ratios = fit_log_ratios(table(spark, docs[:30]), table(spark, docs))
    padded_ratios = fit_log_ratios(
        table(cramped, docs[:30]), table(cramped, docs).union(empty_texts_df)
    )
    np.testing.assert_array_equal(ratios, padded_ratios)
    assert filter_by_quality(table(spark, docs), padded_ratios).count() == len(docs)


def test_shared_footer_is_not_treated_as_duplication(spark):
    footer = "all rights are reserved by the owners of this site"
    docs = [(n, f"{make_random_text(n, 200)} {footer}") for n in range(50)]
    ratios = fit_log_ratios(
        table(spark, [(1, "owners")]), table(spark, docs), smoothing=1e-9
    )
    actual = score_quality(table(spark, [(1, "owners")]), ratios).first().log_ratio
    # Each text has 419 n-grams, one of which is the only trusted n-gram.
    assert actual == pytest.approx(np.log(419), abs=0.05)


def test_fit_handles_edge_case_rows(session):
    docs_df = table(session, make_edge_case_documents())
    assert np.abs(fit_log_ratios(docs_df, docs_df)).max() < 1e-6


def test_only_base_rules_apply_without_trusted_texts(spark):
    docs_df = table(spark, [(1, make_random_text(1, 80)), (2, None)])
    empty_df = table(spark, [])
    filtered_df = filter_by_quality(docs_df, fit_log_ratios(empty_df, docs_df))
    assert [row.doc_id for row in filtered_df.collect()] == [1]
    assert score_quality(empty_df, fit_log_ratios(empty_df, empty_df)).collect() == []


def test_job_matches_reference_and_held_out_labels(spark, sample_dir, tmp_path):
    docs, labels = (
        pd.read_parquet(f"{sample_dir}/{t}.parquet") for t in ("documents", "labels")
    )
    train_labels = labels[labels.doc_id % 4 > 0]
    held_out_labels = labels[labels.doc_id % 4 == 0]
    docs.to_parquet(tmp_path / "documents.parquet")
    train_labels.to_parquet(tmp_path / "labels.parquet")
    results = jobs.quality_verdicts(spark, str(tmp_path)).toPandas()
    assert list(results)[:8] == ["doc_id", *METRIC_COLUMNS, "kept"]
    expected = [
        (n, *reference_quality_metrics(text)) for n, text in zip(docs.doc_id, docs.text)
    ]
    assert to_multiset(results.iloc[:, :7].itertuples(index=False)) == to_multiset(
        expected
    )

    trusted = docs.merge(train_labels[train_labels.quality == 1]).text
    ratios = results.merge(docs).text.map(
        reference_log_ratios(list(trusted), list(docs.text))
    )
    np.testing.assert_allclose(results.log_ratio, ratios, atol=1e-6)
    assert (results.kept == ~results.base_failed & (ratios >= -0.25)).all()
    held_out_results = results[~results.base_failed].merge(held_out_labels)
    assert (held_out_results.kept == held_out_results.quality).mean() >= 0.99
