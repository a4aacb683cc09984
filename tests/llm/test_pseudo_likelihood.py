"""Test document scores against a per-word reference model, and network gradients against finite differences."""

import math
import pickle
import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from modelward.llm import jobs
from modelward.llm.pseudo_likelihood import (
    UNSEEN_COUNT,
    MaskedModel,
    TrainingConfig,
    fit_masked_model,
    fit_and_score,
    score_pseudo_likelihood,
)
from modelward.llm.text_blocks import TextBlocks
from modelward.llm.tokens import sizes_to_offsets, hash_strings, mix64
from modelward.llm.window_network import (
    PADDING_CODE,
    MaskedBatch,
    NetworkConfig,
    WindowNetwork,
    WordParams,
    iter_masked_batches,
)
from modelward.llm.word_table import ENTRY_DTYPE, QUANTIZATION_STEP
from tests.llm.support import (
    to_multiset,
    make_edge_case_documents,
    make_random_text,
    table,
    with_conflicting_columns,
    words,
)
from tests.support.plans import get_shuffle_row_counts

SMALL_SHAPE = NetworkConfig(reach=2, width=24, n_groups=4, group_size=7, n_bands=4)


def reference_softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp(np.float64(logits)) / np.exp(np.float64(logits)).sum()


def predict(
    network: WindowNetwork, context: list[tuple]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class and role probabilities, given each context word's class and parameter row."""
    inputs = (
        network.embeddings[class_id] + row[:8] @ network.traits
        for class_id, row in context
    )
    hidden = sum(
        weights * value for weights, value in zip(network.offsets, inputs)
    ).clip(0)
    hidden[-1] = 1
    group_probs = reference_softmax(network.groups @ hidden)
    frequent_probs = [
        prob * reference_softmax(slots @ hidden)
        for prob, slots in zip(group_probs, network.slots)
    ]
    return np.concatenate(
        [*frequent_probs, group_probs[len(frequent_probs) :]]
    ), reference_softmax(network.roles @ hidden)


class ReferenceModel:
    """In-memory reference model that stores the vocabulary in a dictionary and scores one word at a time."""

    def __init__(self, model: MaskedModel, corpus: list[str]) -> None:
        self.training = model.core.training
        self.frequent = model.core.frequent.tolist()
        self.network = WindowNetwork(self.training.shape, model.core.parameters)
        self.counts = Counter(word for text in corpus for word in words(text))
        pages = (
            np.frombuffer(page.payload, ENTRY_DTYPE)
            for page in model.vocabulary.pages.collect()
        )
        self.rows = {
            entry["key"]: entry["row"] * QUANTIZATION_STEP
            for page in pages
            for entry in page
        }
        self.masses = np.zeros((self.training.shape.n_classes, 8))
        self.masses[self.training.shape.n_frequent] = (
            self.training.n_unseen * UNSEEN_COUNT / 8
        )
        for word, count in self.counts.items():
            class_id, row = self.describe(word)
            self.masses[class_id] += count * reference_softmax(row[8:])

    def describe(self, word: str | None) -> tuple[int, np.ndarray]:
        shape, row = self.training.shape, np.zeros(16)
        if word is None:
            return shape.n_classes, row
        key = hash_strings(pa.array([word]))
        count = self.counts[word]
        if key[0] in self.frequent:
            return self.frequent.index(key[0]), row
        if count >= self.training.min_count:
            row = self.rows[key[0]] + np.pad(mix64(key).view(np.int8) / 256, (0, 8))
        return (
            shape.n_frequent
            + sum(count >= 4**band for band in range(1, shape.n_bands)),
            row,
        )

    def chance(self, word: str, context: list[str | None]) -> float:
        class_probs, role_probs = predict(
            self.network, list(map(self.describe, context))
        )
        class_id, row = self.describe(word)
        prob_given_role = (
            (self.counts[word] or UNSEEN_COUNT)
            * reference_softmax(row[8:])
            / self.masses[class_id]
        )
        return class_probs[class_id] * (role_probs @ prob_given_role)

    def score(self, text: str) -> float:
        padded = [None, None, *words(text), None, None]
        windows = (padded[i : i + 5] for i in range(len(padded) - 4))
        return sum(
            math.log(self.chance(window[2], window[:2] + window[3:]))
            for window in windows
        )


def test_scores_match_reference_model_and_probabilities_sum_to_one(session):
    corpus = [make_random_text(n, 90, 600) for n in range(150)] + [
        make_random_text(0, 90, 600)
    ] * 3
    config = TrainingConfig(SMALL_SHAPE, n_unseen=700, block_bytes=20_000)
    model = fit_masked_model(table(session, enumerate(corpus)), training=config)
    reference = ReferenceModel(model, corpus)
    assert sum(row.any() for row in reference.rows.values()) > 200

    texts = [*corpus[:3], make_random_text(-1, 300, 900), "wb", "wb never wc", ""]
    scored = score_pseudo_likelihood(table(session, enumerate(texts)), model).collect()
    actual = {row.text: row.pseudo_log_likelihood for row in scored}
    assert actual == pytest.approx(
        {text: reference.score(text) for text in texts}, rel=1e-5
    )
    context = [None, "wb", "wcde", "never"]
    seen_probability = sum(reference.chance(word, context) for word in reference.counts)
    assert seen_probability + 700 * reference.chance("never", context) == pytest.approx(
        1, abs=1e-6
    )


def test_gradients_match_finite_differences():
    rng, n_words = np.random.default_rng(0), 12
    network = WindowNetwork(SMALL_SHAPE)
    network.parameters[:] = rng.normal(0, 0.5, network.parameters.shape)
    classes = np.array(
        [3, 9, 17, 27, 28, 28, 29, 29, 30, 31, 31, 31, SMALL_SHAPE.n_classes]
    )
    rows = np.float32(rng.normal(0, 0.5, (n_words + 1, 16)))
    codes = np.array([PADDING_CODE, *rng.permutation(n_words), PADDING_CODE])
    batch = MaskedBatch(codes, np.arange(2, n_words))
    dense_grads, row_grads = network.gradients(
        batch, WordParams(classes, rows, classes >= 28)
    )
    float64_network, rows = WindowNetwork(
        SMALL_SHAPE, np.float64(network.parameters)
    ), np.float64(rows)

    def compute_log_likelihood() -> float:
        word_params = [(classes[code], rows[code]) for code in codes]
        total = 0
        mean = np.mean(
            [
                reference_softmax(row[8:])
                for class_id, row in word_params[2:-2]
                if class_id >= 28
            ],
            axis=0,
        )
        for i in batch.masked:
            class_probs, role_probs = predict(
                float64_network, word_params[i - 2 : i] + word_params[i + 1 : i + 3]
            )
            class_id, row = word_params[i]
            total += math.log(
                class_probs[class_id]
                * (class_id < 28 or role_probs @ (reference_softmax(row[8:]) / mean))
            )
        return total

    def estimate_gradient(values: np.ndarray, index: tuple) -> float:
        before, values[index] = compute_log_likelihood(), values[index] + 1e-6
        after, values[index] = compute_log_likelihood(), values[index] - 1e-6
        return (after - before) / 1e-6

    for index in list(np.ndindex(dense_grads.shape))[::5]:
        assert dense_grads[index] == pytest.approx(
            estimate_gradient(float64_network.parameters, index), abs=1e-3
        )
    for i, column in np.ndindex(n_words, 16):
        expected = estimate_gradient(rows, (codes[i + 1], column))
        assert row_grads[i + 1, column] == pytest.approx(expected, abs=1e-3)


@pytest.mark.parametrize("shuffler", [None, np.random.default_rng(0)])
def test_each_word_is_masked_once_and_windows_respect_text_boundaries(shuffler):
    offsets = sizes_to_offsets([3, 0, 1, 9000, 0])
    actual = []
    for codes, masked in iter_masked_batches(
        np.arange(offsets[-1]), offsets, 2, shuffler
    ):
        actual += [codes[i - 2 : i + 3].tolist() for i in masked]
    expected = [
        [j if start <= j < stop else PADDING_CODE for j in range(i - 2, i + 3)]
        for start, stop in zip(offsets, offsets[1:])
        for i in range(start, stop)
    ]
    assert (
        actual if shuffler is None else sorted(actual, key=lambda window: window[2])
    ) == expected


def make_counting_text(seed: int) -> str:
    start = random.Random(seed).randrange(20)
    return " ".join(f"n{(start + step) % 20}" for step in range(100))


@pytest.mark.parametrize("shape", [SMALL_SHAPE, NetworkConfig()])
def test_learns_word_order_and_scores_edge_case_rows(spark, cramped, shape):
    session = cramped if shape == SMALL_SHAPE else spark
    corpus_df = table(
        session, [(n, make_counting_text(n)) for n in range(1500)] + [(None, None)]
    )
    model = fit_masked_model(corpus_df, training=TrainingConfig(shape))
    ordered = make_counting_text(-1)
    shuffled = " ".join(random.Random(0).sample(ordered.split(), 100))
    docs = [(20, ordered), (21, shuffled), *make_edge_case_documents()]
    docs_df = with_conflicting_columns(
        table(session, docs), "n_tokens", "shard", "0", "a.b"
    )
    docs_df = docs_df.selectExpr(
        "*", "timestamp_seconds(7) AS seen", "map(1, array('x')) AS nested"
    )
    scored = score_pseudo_likelihood(docs_df, model).collect()
    assert {str(row[2:7]) for row in scored} == {str(docs_df.first()[3:])}

    perplexity = {row.doc_id: row.pseudo_perplexity for row in scored}
    assert len(scored) == len(docs) and perplexity[20] < 4 and perplexity[21] > 20
    for row in scored:
        assert row.n_tokens == len(words(row.text))
        if row.n_tokens:
            expected = -row.n_tokens * math.log(row.pseudo_perplexity)
            assert row.pseudo_log_likelihood == pytest.approx(expected) and expected < 0
        else:
            assert (row.pseudo_log_likelihood, row.pseudo_perplexity) == (0, None)


def test_distinguishes_many_equally_frequent_words_with_fixed_size_core(spark):
    rng, n_pairs = random.Random(0), 2000
    pairs = [f"a{n} b{n} a{n} b{n}" for n in range(n_pairs)]
    corpus = [(n, " ".join(rng.sample(pairs, n_pairs))) for n in range(200)]
    model = fit_masked_model(table(spark, corpus))
    assert len(pickle.dumps(model.core)) < 600_000

    keys = hash_strings(pa.array(" ".join(pairs).split())).reshape(n_pairs, -1)
    rare_indices = np.flatnonzero(
        ~np.isin(keys, model.core.frequent).any(axis=1)
    ).tolist()
    text = " ".join(pairs[n] for n in rare_indices)
    mismatched = " ".join(
        f"a{n} b{m} a{n} b{m}"
        for n, m in zip(rare_indices, rare_indices[1:] + rare_indices[:1])
    )
    scored_df = score_pseudo_likelihood(
        table(spark, enumerate([text, mismatched])), model
    )
    original_perplexity, mismatched_perplexity = (
        row.pseudo_perplexity for row in sorted(scored_df.collect())
    )
    assert mismatched_perplexity > 1.5 * original_perplexity


def test_scores_are_partition_independent_and_shuffles_have_one_row_per_block_and_page(
    spark, cramped
):
    docs = [(n, make_random_text(n, 200)) for n in range(300)] + [
        (0, make_random_text(0, 200))
    ] * 200
    config = TrainingConfig(SMALL_SHAPE, block_bytes=80_000)
    scored_df = fit_and_score(table(spark, docs, n_partitions=1), training=config)
    assert to_multiset(scored_df) == to_multiset(
        fit_and_score(table(cramped, docs[::-1]), training=config)
    )

    blocks = TextBlocks.of(table(spark, docs), "text", [], config.block_bytes)
    n_blocks = blocks.table.select("shard", "block").distinct().count()
    assert n_blocks > blocks.n_shards > 4
    assert (
        get_shuffle_row_counts(scored_df.select("*")) == [n_blocks * blocks.n_pages] * 2
    )


@pytest.mark.parametrize("corpus", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_yields_uniform_model(spark, corpus):
    model = fit_masked_model(
        table(spark, corpus), training=TrainingConfig(SMALL_SHAPE, n_unseen=100)
    )
    scored_df = score_pseudo_likelihood(table(spark, [(1, "any three words")]), model)
    assert scored_df.first().pseudo_perplexity == pytest.approx(100, rel=1e-3)
    assert score_pseudo_likelihood(table(spark, []), model).collect() == []


def test_low_quality_texts_have_higher_perplexity_than_held_out_high_quality_texts(
    spark, sample_dir
):
    docs_df, labels_df = (
        jobs.read_corpus_table(spark, sample_dir, t) for t in ("documents", "labels")
    )
    labelled_df = docs_df.join(labels_df, "doc_id")
    train_filter = "quality = 1 AND doc_id % 4 > 0"
    model = fit_masked_model(labelled_df.where(train_filter))
    scored = score_pseudo_likelihood(
        labelled_df.where(f"NOT ({train_filter})"), model
    ).toPandas()
    low_quality_median, high_quality_median = scored.groupby(
        "quality"
    ).pseudo_perplexity.median()
    assert low_quality_median > 1.5 * high_quality_median


def test_job_is_deterministic_and_scores_low_quality_texts_in_both_tails(
    spark, sample_dir
):
    runs = [
        jobs.pseudo_likelihood_scores(spark, sample_dir).toPandas() for _ in range(2)
    ]
    pd.testing.assert_frame_equal(*runs)
    labelled = runs[0].merge(pd.read_parquet(f"{sample_dir}/labels.parquet"))
    (_, low_quality), (_, high_quality) = labelled.groupby("quality").pseudo_perplexity
    # A model trained on the corpus itself learns its menu boilerplate and repetitions, but not its garbled words.
    p05, p95 = high_quality.quantile([0.05, 0.95])
    assert (low_quality < p05).mean() > 0.3 and (low_quality > p95).mean() > 0.2
