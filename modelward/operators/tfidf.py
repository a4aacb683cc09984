"""TF-IDF weighting and exact top-k search over TF-IDF vectors."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelward.functions.matrices import MAX_SLICE_BYTES, split_batch
from modelward.functions.postings import SparseEntries, InvertedIndex, ScoredPairs
from modelward.functions.similarity import kth_score_per_group, top_k_per_group
from modelward.functions.sql import named, quoted
from modelward.functions.text import terms
from modelward.operators.joins import lookup_join, checkpoint_with_size
from modelward.operators.ordering import with_position
from modelward.operators.search import PAIR_SCHEMA, rank_hits
from modelward.operators.tiles import scan_corpus
from modelward.workspace import checkpoint, run_concurrently, repartition_across_cores

RANKING_DECIMALS = 9

_VOCABULARY_COLUMNS = ["term", "doc_freq", "idf"]


class TfidfCorpus(NamedTuple):
    """A fitted ``vocabulary`` (term, doc_freq, idf) and document ``weights`` (see ``tfidf``)."""

    vocabulary: DataFrame
    weights: DataFrame


def term_counts(texts: DataFrame, id_col: str, text: str) -> DataFrame:
    """Return ``item_id, term, term_count`` for each distinct term in each document.

    Counts are the run lengths of a document's sorted terms, which avoids a shuffle.
    """
    rows = repartition_across_cores(
        texts.selectExpr(f"{quoted(id_col)} AS item_id", f"{quoted(text)} AS text")
    )
    run_boundaries = (
        "filter(sequence(0, size(words)), i -> NOT get(words, i) <=> get(words, i - 1))"
    )
    run_length = "bigint(breaks[run + 1] - start)"
    return (
        rows.select("item_id", *named(words=F.sort_array(terms("coalesce(text, '')"))))
        .withColumn("breaks", F.expr(run_boundaries))
        .selectExpr("*", "posexplode_outer(breaks) AS (run, start)")
        .filter("start < size(words)")
        .selectExpr("item_id", "words[start] AS term", f"{run_length} AS term_count")
    )


def fit_corpus(
    docs: DataFrame, id_col: str, text: str, max_features: int | None = None
) -> TfidfCorpus:
    """Fit a vocabulary and compute the documents' TF-IDF weights, tokenising only once.

    If ``max_features`` is set, keep only that many terms with the highest document frequency.
    """
    tokenise = partial(checkpoint, term_counts(docs, id_col, text))
    counts, n_docs = run_concurrently(docs.sparkSession, tokenise, docs.count)
    idf = f"ln({1 + n_docs} / (1 + count(*))) + 1"
    vocabulary = checkpoint_with_size(
        counts.groupBy("term").agg(*named(doc_freq="count(*)", idf=idf))
    )
    if max_features is not None:
        ranked = with_position(vocabulary, [], [F.desc("doc_freq"), "term"])
        top_terms = ranked.filter(f"position < {max_features:d}")
        vocabulary = checkpoint_with_size(top_terms.select(vocabulary.columns))
    return TfidfCorpus(vocabulary, _apply_tfidf_weights(counts, vocabulary))


def tfidf(
    texts: DataFrame, id_col: str, text: str, vocabulary: DataFrame | None = None
) -> DataFrame:
    """Return ``item_id, term, term_count, doc_freq, weight`` and the L2-normalised ``unit_weight``.

    ``vocabulary`` comes from a fitted corpus and is fitted on ``texts`` if omitted.
    Out-of-vocabulary terms are dropped.
    """
    if vocabulary is None:
        return fit_corpus(texts, id_col, text).weights
    return _apply_tfidf_weights(term_counts(texts, id_col, text), vocabulary)


def _apply_tfidf_weights(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    l2_norm = "sqrt(sum(weight * weight) OVER (PARTITION BY item_id))"
    if vocabulary.columns != _VOCABULARY_COLUMNS:
        vocabulary = vocabulary.select(_VOCABULARY_COLUMNS)
    return (
        lookup_join(counts, vocabulary, ["term"])
        .selectExpr(
            "item_id", "term", "term_count", "doc_freq", "term_count * idf AS weight"
        )
        .withColumn("unit_weight", F.expr(f"weight / {l2_norm}"))
    )


def sparse_top_k(queries: DataFrame, docs: DataFrame, k: int = 3) -> DataFrame:
    """Return the exact top ``k`` documents for each query, among those that share a term with it.

    Both inputs are ``tfidf`` results. Joining on the term would pair all texts that share a common
    word. Instead, documents stay partitioned by id, and each block prunes candidates using per-term
    upper bounds. Scores are rounded to ``RANKING_DECIMALS`` for ranking, so summation order does
    not affect the result.
    """

    def collect_vectors(weights: DataFrame, id_col: str) -> DataFrame:
        entries = "collect_list((term, unit_weight))"
        columns = named(terms=f"{entries}.term", weights=f"{entries}.unit_weight")
        return checkpoint_with_size(
            weights.groupBy(*named(**{id_col: "item_id"})).agg(*columns)
        )

    jobs = partial(collect_vectors, queries, "q_id"), partial(
        collect_vectors, docs, "doc_id"
    )
    pairs = scan_corpus(
        *run_concurrently(docs.sparkSession, *jobs),
        partial(_sparse_top_k_kernel, k=k),
        f"{PAIR_SCHEMA}, rounded double",
    )
    return rank_hits(pairs, k, by="rounded")


def _sparse_top_k_kernel(
    queries: pa.RecordBatch, blocks: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Keep a running top ``k`` per query across blocks, using its k-th score to prune candidates."""
    query_terms = pc.unique(queries["terms"].flatten())
    # Each query term yields up to k candidates at once, so use smaller batches than usual.
    query_batches = split_batch(queries, MAX_SLICE_BYTES // (2 * k))
    query_entries = [_query_term_entries(batch, query_terms) for batch in query_batches]
    top_k = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))] * len(
        query_batches
    )
    for block in blocks:
        postings = InvertedIndex(
            _query_term_entries(block, query_terms), len(query_terms)
        )
        ids = block["doc_id"].to_numpy()
        for i, batch in enumerate(query_batches):
            top_k[i] = _update_top_k(
                top_k[i], query_entries[i], len(batch), postings, ids, k
            )
    for batch, (rows, doc_ids, scores) in zip(query_batches, top_k):
        q_ids = batch["q_id"].take(rows).cast(pa.int64())
        yield pa.record_batch(
            [q_ids, doc_ids, scores, scores.round(RANKING_DECIMALS)],
            names=["q_id", "doc_id", "score", "rounded"],
        )


def _update_top_k(
    top_k: ScoredPairs,
    queries: SparseEntries,
    n_queries: int,
    postings: InvertedIndex,
    ids: np.ndarray,
    k: int,
) -> ScoredPairs:
    """Merge matches from one block of documents into each query's running top ``k``."""

    def merge_candidates(candidates: ScoredPairs) -> ScoredPairs:
        rows, docs, scores = map(
            np.concatenate,
            zip(top_k, (candidates[0], ids[candidates[1]], candidates[2])),
        )
        selected = top_k_per_group(rows, docs, scores.round(RANKING_DECIMALS), k)
        return rows[selected], docs[selected], scores[selected]

    rows, _, scores = top_k
    # Only queries with fewer than k results need an initial estimate of the pruning threshold.
    if (
        needs_threshold := (np.bincount(rows, minlength=n_queries) < k)[queries.rows]
    ).any():
        unfilled_queries = SparseEntries(
            *(column[needs_threshold] for column in queries)
        )
        rows, _, scores = merge_candidates(postings.heads(unfilled_queries, k))
    thresholds = (
        kth_score_per_group(rows, scores, n_queries, k).clip(min=0)
        - 2 * 10.0**-RANKING_DECIMALS
    )
    for candidates in postings.reaching(queries, thresholds):
        top_k = merge_candidates(candidates)
    return top_k


def _query_term_entries(texts: pa.RecordBatch, query_terms: pa.Array) -> SparseEntries:
    """Return the row, term index and weight of each term in ``texts`` that is in ``query_terms``."""
    term_ids = (
        pc.index_in(texts["terms"].flatten(), query_terms).fill_null(-1).to_numpy()
    )
    rows = pc.list_parent_indices(texts["terms"])
    weights = texts["weights"].flatten()
    return SparseEntries(
        rows.to_numpy()[term_ids >= 0],
        term_ids[term_ids >= 0],
        weights.to_numpy()[term_ids >= 0],
    )
