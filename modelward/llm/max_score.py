"""Exact top-k search by integer inner product, with MaxScore pruning (Turtle and Flood, 1995).

Each vector component is treated as a term, and its values in a shard are the term's postings. Each
query term has an upper bound on its score contribution. Terms whose bounds sum to less than the
top-k threshold are non-essential: no document can reach the top k on those terms alone. Only the
essential postings are traversed. The rest are probed per document, in descending order of upper
bound, while the document can still reach the threshold.

Queries are sent to the corpus partitions, so the corpus is not shuffled. Each task maintains a
running top-k across its shards, and only those hits are shuffled and merged.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelward.llm.integer_vectors import (
    SearchHits,
    Shard,
    TopKAccumulator,
    to_padded_matrix,
    assign_probe_ids,
    select_valid_vectors,
    shards,
)
from modelward.operators.ordering import top_rows
from modelward.operators.tiles import scan_corpus

# Probing one posting costs as much as traversing hundreds. The non-essential terms' bounds must
# therefore stay below the threshold even when scaled by this factor, leaving few documents to probe.
SAFETY_FACTOR = 3


def top_inner_products(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector: str = "vector",
    skip_own_id: bool = True,
) -> DataFrame:
    """Return up to ``k`` top-scoring corpus rows per query as ``query_id, rank, hit_id, score``.

    Both inputs need an integer id and an integer vector; see ``quantize``. Ties are broken by
    lowest id. If ``skip_own_id`` is set, corpus rows with the query's id are excluded.

    Rows with a NULL id, vector or component are ignored. Shorter vectors, including empty ones, are
    zero-padded. Duplicate queries each get their own results, and duplicate corpus rows count as
    separate hits. Other columns are ignored regardless of name. Empty input returns no rows.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    hits = scan_corpus(
        assign_probe_ids(select_valid_vectors(queries, id_col, vector)),
        select_valid_vectors(corpus, id_col, vector),
        partial(_search, k=k, skip_own_id=skip_own_id),
        "probe bigint, query_id bigint, hit_id bigint, score bigint",
    )
    top_hits = top_rows(hits, ["probe"], [F.desc("score"), "hit_id"], k, "rank")
    return top_hits.select("query_id", "rank", "hit_id", "score")


def _search(
    queries: pa.RecordBatch, blocks: Iterator[pa.RecordBatch], k: int, skip_own_id: bool
) -> Iterator[pa.RecordBatch]:
    query_vectors = to_padded_matrix(queries["vector"])
    query_ids = queries["id"].to_numpy()
    top_k = TopKAccumulator(len(queries), k)

    def search_shard(shard: Shard, thresholds: np.ndarray) -> Iterator[SearchHits]:
        term_extrema = shard.postings.min(axis=1), shard.postings.max(axis=1)
        for query_indices, weights in shard.panels(query_vectors):
            upper_bounds = np.maximum(
                np.maximum(*(weights * extremum for extremum in term_extrema)), 0
            )
            rows, docs, scores = reaching(
                weights, upper_bounds, shard.postings, thresholds[query_indices]
            )
            is_eligible = (shard.ids[docs] != query_ids[query_indices[rows]]) | (
                not skip_own_id
            )
            yield query_indices[rows[is_eligible]], shard.ids[
                docs[is_eligible]
            ], scores[is_eligible]

    for shard in shards(blocks, query_vectors):
        top_k.add(search_shard(shard, shard.comparable(top_k.floors(shard))))
    query_columns = queries.select(["probe", "id"]).take(top_k.lists).columns
    yield pa.record_batch(
        [*query_columns, top_k.ids, top_k.scores],
        ["probe", "query_id", "hit_id", "score"],
    )


def reaching(
    weights: np.ndarray,
    upper_bounds: np.ndarray,
    postings: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, document index and score of each pair that meets its query's threshold.

    ``weights`` and ``upper_bounds`` have shape ``(n_queries, n_terms)``, and ``postings`` has shape
    ``(n_terms, n_documents)``.
    """
    query_indices = np.arange(len(weights))
    n_terms = weights.shape[1]
    # Sort each query's terms by upper bound, zero-weight terms first, and prefix-sum the bounds.
    term_order = np.argsort(np.where(weights == 0, -1, upper_bounds), axis=1)
    prefix_bounds = np.insert(
        np.take_along_axis(upper_bounds, term_order, axis=1), 0, 0, axis=1
    ).cumsum(axis=1)
    n_remaining = (SAFETY_FACTOR * prefix_bounds[:, 1:] < thresholds[:, None]).sum(
        axis=1
    )

    essential_weights = np.zeros_like(weights)
    np.put_along_axis(
        essential_weights,
        term_order,
        np.arange(n_terms) >= n_remaining[:, None],
        axis=1,
    )
    essential_weights *= weights
    essential_terms = np.flatnonzero((essential_weights != 0).any(axis=0))
    partial_scores = essential_weights[:, essential_terms] @ postings[essential_terms]
    candidates = np.flatnonzero(
        partial_scores
        >= (thresholds - prefix_bounds[query_indices, n_remaining])[:, None]
    )
    (rows, docs), scores = (
        np.divmod(candidates, partial_scores.shape[1]),
        partial_scores.ravel()[candidates],
    )

    n_zero_weights = (weights == 0).sum(axis=1)
    while len(rows) and (is_active := n_remaining > n_zero_weights).any():
        n_remaining = n_remaining - is_active
        terms = term_order[query_indices, n_remaining % n_terms]
        scores = (
            scores
            + (weights[query_indices, terms] * is_active)[rows]
            * postings[terms[rows], docs]
        )
        candidates = np.flatnonzero(
            scores >= (thresholds - prefix_bounds[query_indices, n_remaining])[rows]
        )
        rows = rows[candidates]
        docs = docs[candidates]
        scores = scores[candidates]
    return rows, docs, scores
