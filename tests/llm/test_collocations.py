"""Test collocation mining against brute-force n-gram counting. All texts are synthetic."""

import random
import re
from collections import Counter
from functools import partial

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from modelward.llm import jobs, jobs_sql, phrase_counts
from modelward.llm.collocations import mine_collocations, rank_collocations
from modelward.llm.suffix_sort import END, find_frequent_prefixes
from modelward.llm.word_sieve import build_bloom_filter
from tests.llm.support import (
    to_multiset,
    make_edge_case_documents,
    make_random_text,
    table,
    with_conflicting_columns,
)

TEXT_SCHEMA = "lang string, text string"


def reference_collocations(
    docs, min_count: int, top_k: int, max_words: int = 4
) -> list[tuple]:
    counts_by_lang = {}
    for lang, text in docs:
        ngram_counts = counts_by_lang.setdefault(
            "und" if lang is None else lang, Counter()
        )
        for segment in re.split(rb"[.,;:!?\x0a-\x0d]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", segment)
            for size in range(1, max_words + 1):
                ngram_counts.update(zip(*(words[start:] for start in range(size))))
    rows = []
    for lang, freq in counts_by_lang.items():
        candidates = [
            phrase for phrase in freq if len(phrase) > 1 and freq[phrase] >= min_count
        ]
        subphrases = (
            (p, p[i:j]) for p in candidates for j in range(len(p) + 1) for i in range(j)
        )
        subsumed = {
            sub for p, sub in subphrases if sub != p and 100 * freq[p] >= 80 * freq[sub]
        }
        scored = []
        for p in set(candidates) - subsumed:
            split_counts = [(freq[p[:k]], freq[p[k:]]) for k in range(1, len(p))]
            left, right = min(
                split_counts, key=lambda pair: 2_000_000 * freq[p] // sum(pair)
            )
            scored.append(
                (
                    -(2_000_000 * freq[p] // (left + right)),
                    -freq[p],
                    b" ".join(p),
                    left,
                    right,
                )
            )
        n_tokens = sum(count for phrase, count in freq.items() if len(phrase) == 1)
        for rank, (neg_score, neg_count, phrase, left, right) in enumerate(
            sorted(scored)[:top_k], 1
        ):
            rows.append(
                (
                    lang,
                    rank,
                    phrase.decode(),
                    -neg_count,
                    left,
                    right,
                    n_tokens,
                    -neg_score,
                )
            )
    return rows


def test_edge_cases_match_reference(session):
    rng = random.Random(0)
    tokens = ["a", "A", "b", "É", "é", "😀", "\uffff", "x\xa0y", "\x00"]
    tokens += ["\t", ".", "!?", "\x0b", "\r\n"]
    docs = [
        (
            rng.choice([None, "und", "", "en"]),
            " ".join(rng.choices(tokens, k=rng.randrange(40))),
        )
        for _ in range(150)
    ]
    docs += [
        ("de", "ha " * 40),
        *[("fr", "New York City Hall, New York")] * 5,
        ("xx", None),
    ]
    docs += [("en", text) for _, text in make_edge_case_documents()[:12]]
    df = with_conflicting_columns(
        table(session, docs, TEXT_SCHEMA), "phrase", "count", "a", "bucket", "n"
    )
    assert to_multiset(mine_collocations(df, min_count=3, top=25)) == to_multiset(
        reference_collocations(docs, 3, 25)
    )


def test_scores_and_containment_are_exact_beyond_64_bits(spark):
    base = 5 * 2**59
    # 'x y z' has exactly 80% of the count of 'x y', and just under 80% of that of 'y z'.
    freq = {
        "x": 3 * base,
        "y": 3 * base,
        "z": base + 5,
        "x y": base,
        "y z": base + 1,
        "x y z": base // 5 * 4,
    }
    rows = [
        ("en", phrase, len(phrase.split()), count) for phrase, count in freq.items()
    ]
    phrases_df = table(
        spark, rows, "lang string, phrase string, n_words int, count bigint"
    )
    counts = phrase_counts.PhraseCounts(
        phrases_df, spark.sql("SELECT 'en' AS lang, 0L AS n")
    )
    assert to_multiset(
        rank_collocations(counts, 80, 9).select("rank", "phrase", "l", "score")
    ) == to_multiset([(1, "y z", 3 * base, 499_999), (2, "x y z", 3 * base, 399_999)])


def test_long_texts_and_five_word_phrases_match_reference(spark):
    docs = [(None, text) for _, text in make_edge_case_documents()]
    result_df = mine_collocations(
        table(spark, make_edge_case_documents()), lang=None, max_words=5, min_count=6
    )
    assert to_multiset(result_df) == to_multiset(
        reference_collocations(docs, 6, 2000, max_words=5)
    )


@pytest.mark.parametrize(
    "docs", [[], [(None, None), ("en", ""), ("en", ". ."), ("en", "one")]]
)
def test_input_without_phrases_returns_no_rows(spark, docs):
    assert (
        mine_collocations(table(spark, docs, TEXT_SCHEMA), min_count=1).collect() == []
    )


def test_job_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(jobs_sql.COLLOCATIONS).fetchall()
    result_df = jobs.collocations(spark, sample_dir)
    assert expected and to_multiset(result_df) == to_multiset(expected)
    assert {
        dtype for name, dtype in result_df.dtypes if name not in ("lang", "phrase")
    } == {"bigint"}


@given(st.lists(st.tuples(st.lists(st.integers(0, 3), max_size=4), st.integers(1, 3))))
def test_suffix_sort_returns_exactly_the_frequent_and_exempt_prefixes(suffixes):
    text = np.int32([code for codes, _ in suffixes for code in (*codes, END)])
    offsets = np.cumsum([0, *(len(codes) + 1 for codes, _ in suffixes)])[:-1]
    weights = np.int64([weight for _, weight in suffixes])
    n_exempt = np.int64(
        [len(re.match("0*", "".join(map(str, codes)))[0]) for codes, _ in suffixes]
    )
    actual = [
        (tuple(text[start : start + size]), count)
        for size, pairs in enumerate(
            find_frequent_prefixes(text, offsets, weights, n_exempt, 3, 4), 1
        )
        for start, count in zip(*pairs)
    ]
    counts = Counter()
    for codes, weight in suffixes:
        counts.update(
            {tuple(codes[: size + 1]): weight for size in range(min(len(codes), 3))}
        )
    assert sorted(actual) == sorted(
        (p, n) for p, n in counts.items() if n >= 4 or not any(p)
    )


def test_hot_bigram_is_spread_across_buckets_and_combined_per_bucket(spark):
    text = (
        " ".join(
            f"of the {word}"
            for word in make_random_text(0, 6000, n_kinds=10**9).split()
        )
        + "."
    )
    batch = pa.record_batch({"lang": ["en"], "text": [text]})
    counts = next(phrase_counts._count_words([batch], 1 << 20))
    words_df = spark.createDataFrame(pa.table(counts))
    bloom_filter = build_bloom_filter(
        words_df,
        partial(phrase_counts._build_filter_hashes, hot_count=500),
        len(counts),
    )
    partitioner = phrase_counts._SuffixPartitioner(
        spark.sparkContext.broadcast(bloom_filter), 16, 1000, 4
    )
    [messages] = phrase_counts._emit_suffixes([batch], partitioner, 1 << 20)
    bucket_sizes = [suffixes.count(".") for suffixes in messages["text"].to_pylist()]
    assert len(bucket_sizes) == 16 and max(bucket_sizes) < 1.4 * np.mean(bucket_sizes)

    _, _, weights = phrase_counts._decode_messages(
        phrase_counts._combine_messages([messages[:1]] * 50, partitioner)
    )
    assert len(weights) <= 2 * bucket_sizes[0]
    assert weights.sum() == 50 * phrase_counts._decode_messages(messages[:1])[2].sum()
