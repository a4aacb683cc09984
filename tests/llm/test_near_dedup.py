"""Test near-duplicate detection against a brute-force all-pairs comparison."""

import itertools

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from modelward.llm import jobs, near_dedup
from modelward.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from modelward.llm.odd_sketch import Sketcher
from modelward.llm.prefix_filter import build_rare_shingle_buckets
from tests.llm.support import (
    to_multiset,
    apply_random_edits,
    reference_near_duplicates,
    make_edge_case_documents,
    make_random_text,
    shingles,
    table,
    with_conflicting_columns,
)


def make_numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


def make_hard_cases() -> list[tuple]:
    base_text = make_random_text(1, 200)
    shared_passage = make_random_text(2, 120)
    texts = [
        # Exactly at the similarity threshold (30 of 40 shingles), and just below it (29 of 40).
        *(make_numbered_words("at", 0, stop) for stop in (34, 44)),
        *(make_numbered_words("below", 0, stop) for stop in (33, 44)),
        # A chain in which only adjacent texts are near-duplicates.
        *(
            make_numbered_words("chain", 12 * step, 12 * step + 104)
            for step in range(25)
        ),
        # Edited copies with pairwise similarities on both sides of the threshold; the original is excluded.
        *(apply_random_edits(base_text, seed, 3 + seed % 2) for seed in range(70)),
        # Texts that share a long passage and nothing else.
        *(f"{shared_passage} {make_random_text(seed, 45)}" for seed in range(100, 140)),
    ]
    ids = np.random.default_rng(0).permutation(len(texts)) + 100
    return list(zip(ids.tolist(), texts))


def test_connected_components_match_all_pairs_reference(session):
    docs = make_edge_case_documents() + make_hard_cases()
    docs_df = with_conflicting_columns(table(session, docs), "row_key", "node", "kept")
    assert to_multiset(find_near_duplicates(docs_df, tile_nodes=5)) == to_multiset(
        reference_near_duplicates(docs)
    )


def test_shared_passage_does_not_trigger_pairwise_comparison(spark, monkeypatch):
    docs = [
        (
            n,
            f"{make_numbered_words('shared', 0, 120)} {make_numbered_words(f'own{n}w', 0, 25)}",
        )
        for n in range(3000)
    ]
    docs.append((-1, f"{docs[0][1]} and more"))
    max_heights = []
    original_fn = near_dedup._doubtful_links

    def spy(buckets, *args):
        max_heights.append(buckets.max_height)
        return original_fn(buckets, *args)

    monkeypatch.setattr(near_dedup, "_doubtful_links", spy)
    result_df = find_near_duplicates(table(spark, docs), tile_nodes=100)
    assert max_heights == [0] and [
        row.doc_id for row in result_df.where("NOT kept").collect()
    ] == [0]


def test_every_near_duplicate_pair_shares_a_rare_shingle_bucket(spark):
    text_params = enumerate(
        np.random.default_rng(0).integers([0, 50, 0], [10, 60, 16], size=(150, 3))
    )
    texts = [
        f"{make_numbered_words('w', a, b)} {make_numbered_words(f'own{n}w', 0, c)}"
        for n, (a, b, c) in text_params
    ]
    texts += [text for _, text in make_hard_cases()]
    nodes_df = table(spark, enumerate(texts), "node bigint, text string")
    buckets = (
        build_rare_shingle_buckets(nodes_df, Sketcher())
        .toPandas()
        .groupby("node")
        .bucket.agg(set)
    )
    pairs = itertools.combinations(enumerate(map(shingles, texts)), 2)
    similar_pairs = [
        (m, n) for (m, a), (n, b) in pairs if 4 * len(a & b) >= 3 * len(a | b)
    ]
    assert len(similar_pairs) > 1000 and all(
        buckets[m] & buckets[n] for m, n in similar_pairs
    )


def test_job_matches_all_pairs_reference(spark, sample_dir):
    docs = pd.read_parquet(f"{sample_dir}/documents.parquet")
    expected = reference_near_duplicates(list(zip(docs.doc_id, docs.text)))
    assert to_multiset(jobs.near_duplicate_groups(spark, sample_dir)) == to_multiset(
        expected
    )


def test_deduplication_keeps_one_complete_row_per_group(spark):
    text = make_random_text(1, 200)
    other_text = make_random_text(2, 80)
    docs = [
        (5, text),
        (3, apply_random_edits(text, 0, 1)),
        (3, apply_random_edits(text, 0, 1)),
        (None, text),
    ]
    docs += [(5, other_text), (8, None), (8, None), (9, "")]
    docs_df = with_conflicting_columns(table(spark, docs), "_row_key")
    expected = [docs[1], *docs[4:]]
    assert to_multiset(drop_near_duplicates(docs_df)) == to_multiset(
        (*row, "own _row_key") for row in expected
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []


def test_shingle_set_sizes_match_reference():
    texts = [text or "" for _, text in make_edge_case_documents()] + [
        "a " * 9,
        "A b c d",
        "",
        "a b c d e f",
    ]
    _, offsets = Sketcher().shingle_sets(pa.array(texts))
    assert np.diff(offsets).tolist() == [len(shingles(text)) for text in texts]


def test_pairs_at_threshold_share_an_lsh_band_and_pass_sketch_filter(spark):
    sketcher, n_pairs = Sketcher(), 2000
    short, long = (
        sketcher.sketch(
            pa.array([make_numbered_words(f"p{n}w", 0, stop) for n in range(n_pairs)])
        )
        for stop in (34, 44)
    )
    shared_bands = (
        np.array(short["bands"].tolist()) == np.array(long["bands"].tolist())
    ).sum(axis=1)
    assert shared_bands.min() > 0 and shared_bands.mean() == pytest.approx(
        48 * 0.75**5, rel=0.03
    )
    assert shared_bands.var() == pytest.approx(48 * 0.75**5 * (1 - 0.75**5), rel=0.15)

    pairs_df = spark.createDataFrame(
        pa.table({"a": short["sketch"], "b": long["sketch"]})
    )
    distance = sketcher.distance("a", "b")
    metrics_df = pairs_df.select(distance, sketcher.similarity(distance))
    distances, estimates = np.array(metrics_df.collect()).T
    assert distances.max() <= sketcher.max_distance
    assert (
        estimates.mean() == pytest.approx(0.75, abs=0.005) and estimates.std() < 0.035
    )
