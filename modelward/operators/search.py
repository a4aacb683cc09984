"""Exact vector search over documents (``doc_id, embedding``) for queries (``q_id, embedding``).

All embeddings must be finite and have the same dimension; see ``filter_valid_vectors``. Scores
use double precision, and ties are broken by ascending ``doc_id``.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelward.functions.matrices import (
    list_column_to_matrix,
    chunk_indices,
    runs,
    split_batch,
)
from modelward.functions.similarity import (
    DotProductFilter,
    first_occurrence_indices,
    kth_score_per_group,
    top_k_per_group,
    unit_rows,
)
from modelward.functions.sql import named
from modelward.functions.vectors import dot
from modelward.operators.joins import lookup_join, union_by_name
from modelward.operators.ordering import top_rows
from modelward.operators.tiles import BroadcastProbes, scan_corpus, broadcast_probes
from modelward.workspace import checkpoint

PAIR_SCHEMA = "q_id bigint, doc_id bigint, score double"


def broadcast_queries(queries: DataFrame) -> DataFrame | BroadcastProbes:
    """Prepare a fixed query set so that repeated ``search_top_k`` calls need not refetch it."""
    return broadcast_probes(queries.select("q_id", "embedding"))


def search_top_k(
    queries: DataFrame | BroadcastProbes,
    docs: DataFrame,
    k: int = 3,
    cosine: bool = False,
) -> DataFrame:
    """Return each query's top ``k`` documents as ``q_id, hit_rank, doc_id, score``.

    Scores are dot products; set ``cosine`` to normalise the vectors first. Each task keeps only
    its local top ``k`` per query, which keeps the shuffle small.
    """
    if not isinstance(queries, BroadcastProbes):
        queries = queries.select("q_id", "embedding")
    docs = docs.select("doc_id", "embedding")
    kernel = partial(best_pairs, k=k, cosine=cosine)
    return rank_hits(scan_corpus(queries, docs, kernel, PAIR_SCHEMA), k)


def rank_hits(pairs: DataFrame, k: int, by: str = "score") -> DataFrame:
    """Keep each query's top ``k`` scored pairs and add their ``hit_rank``."""
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    hits = top_rows(pairs, ["q_id"], [F.desc(by), "doc_id"], k, "hit_rank")
    return hits.select("q_id", "hit_rank", "doc_id", "score")


def ranked_lists(hits: DataFrame, queries: DataFrame | None = None) -> DataFrame:
    """Collect ``q_id, doc_ids, scores`` in rank order. ``queries`` without hits get empty lists."""
    df = hits if queries is None else union_by_name(hits, queries.select("q_id"))
    sorted_hits = (
        "sort_array(collect_list(if(doc_id IS NULL, NULL, (hit_rank, doc_id, score))))"
    )
    agg_exprs = named(doc_ids=f"{sorted_hits}.doc_id", scores=f"{sorted_hits}.score")
    return df.groupBy("q_id").agg(*agg_exprs)


def neighbour_table(queries: DataFrame, docs: DataFrame, k: int = 5) -> DataFrame:
    """Return each query's ``top_doc_ids``, space-separated as in relevance judgements."""
    ranked_df = ranked_lists(search_top_k(queries, docs, k), queries)
    return ranked_df.selectExpr("q_id", "array_join(doc_ids, ' ') AS top_doc_ids")


def similarity_join(queries: DataFrame, docs: DataFrame, min_score: float) -> DataFrame:
    """Return every ``q_id, doc_id, score`` scoring at least ``min_score``, with no row limit."""
    queries = queries.select("q_id", "embedding")
    docs = docs.select("doc_id", "embedding")
    return scan_corpus(
        queries, docs, partial(_similar_pairs_kernel, min_score=min_score), PAIR_SCHEMA
    )


def fetch_documents(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Left join each pair to its document's columns.

    A semi join first filters the corpus to the referenced documents. This avoids shuffling the
    corpus unless the number of referenced documents is very large.
    """
    doc_ids = checkpoint(pairs.select("doc_id").distinct())
    matched_docs = checkpoint(lookup_join(docs, doc_ids, ["doc_id"], "left_semi"))
    return lookup_join(pairs, matched_docs, ["doc_id"], "left")


def score_pairs(pairs: DataFrame, queries: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the query ``embedding`` and the ``score``, which is NULL if either vector is missing."""
    pairs = fetch_documents(pairs, docs.selectExpr("doc_id", "embedding AS _document"))
    pairs = lookup_join(pairs, queries.select("q_id", "embedding"), ["q_id"], "left")
    return pairs.withColumn("score", dot("embedding", "_document")).drop("_document")


def rank_pairs_in_corpus(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Rank each pair from ``score_pairs`` against the whole corpus for its query.

    Returns ``n_above``, ``n_tied`` (including the pair itself) and ``doc_rank``, all NULL for a
    pair without a score. Ranks are computed by counting documents rather than sorting them.
    """
    pairs = checkpoint(pairs.select("q_id", "doc_id", "score", "embedding"))
    schema = f"{PAIR_SCHEMA}, above bigint, tied bigint, tied_ahead bigint"
    counts = scan_corpus(
        pairs.filter("score IS NOT NULL"),
        docs.select("doc_id", "embedding"),
        _rank_counts_kernel,
        schema,
    )
    agg_exprs = named(
        n_above="sum(above)", n_tied="sum(tied)", doc_rank="sum(above + tied_ahead) + 1"
    )
    return (
        union_by_name(counts, pairs.drop("embedding"))
        .groupBy("q_id", "doc_id", "score")
        .agg(*agg_exprs)
    )


def best_pairs(
    queries: pa.RecordBatch,
    blocks: Iterator[pa.RecordBatch],
    k: int,
    cosine: bool = False,
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` documents per query; queries with ``cells`` probe only those cells."""
    preprocess = unit_rows if cosine else np.asarray
    query_batches = split_batch(queries)
    top_hits = [(np.empty(0, int), np.empty(0, np.int64), np.empty(0))] * len(
        query_batches
    )
    for block in blocks:
        block = prune_duplicate_vectors(block, k)
        doc_vectors = preprocess(list_column_to_matrix(block["embedding"]))
        block_ids = block["doc_id"].to_numpy()
        for batch_idx, batch in enumerate(query_batches):
            query_indices, routes = _route_queries_to_block(batch, block)
            if not len(query_indices):
                continue
            dot_filter = DotProductFilter(
                preprocess(list_column_to_matrix(batch["embedding"])[query_indices]),
                doc_vectors,
            )
            panels = (panel for route in routes for panel in dot_filter.panels(*route))
            thresholds = kth_score_per_group(
                top_hits[batch_idx][0], top_hits[batch_idx][2], len(batch), k
            )
            rows, columns, scores = dot_filter.best(
                k, panels, thresholds[query_indices]
            )
            block_hits = query_indices[rows], block_ids[columns], scores
            merged = [
                np.concatenate(arrays)
                for arrays in zip(top_hits[batch_idx], block_hits)
            ]
            top_indices = top_k_per_group(*merged, k)
            top_hits[batch_idx] = tuple(column[top_indices] for column in merged)
    for batch, (rows, doc_ids, scores) in zip(query_batches, top_hits):
        yield _make_pair_batch(batch["q_id"].take(rows), doc_ids, scores)


def prune_duplicate_vectors(docs: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Keep the ``k`` lowest ids in each group of identical vectors, and sort the block by id."""
    doc_ids = docs["doc_id"].to_numpy()
    keep_indices = top_k_per_group(
        first_occurrence_indices(list_column_to_matrix(docs["embedding"])),
        doc_ids,
        np.zeros(len(doc_ids)),
        k,
    )
    return docs.take(keep_indices[np.argsort(doc_ids[keep_indices])])


def _route_queries_to_block(
    queries: pa.RecordBatch, docs: pa.RecordBatch
) -> tuple[np.ndarray, list[tuple]]:
    """Return the indices of the queries that probe a block, and the comparisons to run.

    Each comparison pairs positions in that query subset with document indices in the block.
    """
    if "cells" not in queries.column_names:
        return np.arange(len(queries)), [
            (np.arange(len(queries)), np.arange(len(docs)))
        ]
    docs_by_cell = dict(runs(docs["cell_id"].to_numpy()))
    probed_cells = queries["cells"].flatten().to_numpy()
    in_block = np.isin(probed_cells, list(docs_by_cell))
    parent_indices = pc.list_parent_indices(queries["cells"]).to_numpy()[in_block]
    query_indices, rows = np.unique(parent_indices, return_inverse=True)
    return query_indices, [
        (rows[probe_indices], docs_by_cell[cell])
        for cell, probe_indices in runs(probed_cells[in_block])
    ]


def _similar_pairs_kernel(
    queries: pa.RecordBatch, blocks: Iterator[pa.RecordBatch], min_score: float
) -> Iterator[pa.RecordBatch]:
    for batch, block in (
        (batch, block) for block in blocks for batch in split_batch(queries)
    ):
        dot_filter = DotProductFilter(
            list_column_to_matrix(batch["embedding"]),
            list_column_to_matrix(block["embedding"]),
        )
        for rows, columns in dot_filter.panels():
            row_idx, col_idx = np.nonzero(dot_filter.upper(rows, columns) >= min_score)
            scores = dot_filter.exact(rows[row_idx], columns[col_idx])
            pairs = _make_pair_batch(
                batch["q_id"].take(rows[row_idx]),
                block["doc_id"].take(columns[col_idx]),
                scores,
            )
            yield pairs.filter(scores >= min_score)


def _rank_counts_kernel(
    pairs: pa.RecordBatch, blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count, per pair, the documents that score higher, tie, and tie with a lower ``doc_id``."""
    query_vectors = list_column_to_matrix(pairs["embedding"])
    pair_scores = pairs["score"].to_numpy()
    query_order = pc.sort_indices(pairs["q_id"]).to_numpy()
    chunks = [
        (indices, first_occurrence_indices(query_vectors[indices]))
        for indices in chunk_indices(query_order, len(split_batch(pairs)[0]))
    ]
    above, tied, tied_ahead = np.zeros((3, len(pair_scores)), np.int64)
    for block in blocks:
        block = block.sort_by("doc_id")
        doc_vectors = list_column_to_matrix(block["embedding"])
        n_docs = len(block)
        unique_indices, group_ids, group_sizes = np.unique(
            first_occurrence_indices(doc_vectors),
            return_inverse=True,
            return_counts=True,
        )
        # Sorted (group, position) keys let us count a vector's duplicates before a given position.
        sorted_keys = np.sort(group_ids * n_docs + np.arange(n_docs))
        doc_positions = np.searchsorted(
            block["doc_id"].to_numpy(), pairs["doc_id"].to_numpy()
        )
        doc_vectors = doc_vectors[unique_indices]
        for chunk, query_groups in chunks:
            dot_filter = DotProductFilter(query_vectors[chunk], doc_vectors)
            for rows, columns in dot_filter.panels():
                # Compute bounds once per query; score exactly only where they are inconclusive.
                unique_queries, inverse = np.unique(
                    query_groups[rows], return_inverse=True
                )
                upper = dot_filter.upper(unique_queries, columns)
                thresholds = pair_scores[chunk[rows], None]
                lower = upper - dot_filter.slack(unique_queries[:, None], columns)
                is_above = lower[inverse] > thresholds
                is_candidate = upper[inverse] >= thresholds
                above[chunk[rows]] += np.einsum(
                    "ij,j->i", is_above, group_sizes[columns]
                )
                row_idx, col_idx = np.divmod(
                    np.flatnonzero(is_candidate & ~is_above), len(columns)
                )
                scores = dot_filter.exact(rows[row_idx], columns[col_idx])
                pair_idx = chunk[rows[row_idx]]
                col_idx = columns[col_idx]
                key_range = col_idx * n_docs, col_idx * n_docs + doc_positions[pair_idx]
                start, end = np.searchsorted(sorted_keys, key_range)
                np.add.at(
                    above,
                    pair_idx,
                    (scores > pair_scores[pair_idx]) * group_sizes[col_idx],
                )
                np.add.at(
                    tied,
                    pair_idx,
                    (scores == pair_scores[pair_idx]) * group_sizes[col_idx],
                )
                np.add.at(
                    tied_ahead,
                    pair_idx,
                    (scores == pair_scores[pair_idx]) * (end - start),
                )
    yield _make_pair_batch(
        pairs["q_id"],
        pairs["doc_id"],
        pair_scores,
        above=above,
        tied=tied,
        tied_ahead=tied_ahead,
    )


def _make_pair_batch(
    q_ids: pa.Array,
    doc_ids: pa.Array | np.ndarray,
    scores: np.ndarray,
    **extra_cols: np.ndarray,
) -> pa.RecordBatch:
    id_cols = {
        "q_id": pa.array(q_ids, pa.int64()),
        "doc_id": pa.array(doc_ids, pa.int64()),
    }
    return pa.record_batch({**id_cols, "score": scores, **extra_cols})
