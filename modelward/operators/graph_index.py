"""Build a k-nearest-neighbour graph over documents and query it with beam search."""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from modelward.functions.sql import named
from modelward.functions.vectors import hash_vector
from modelward.operators.cell_index import CellIndex, route_queries, search_cells
from modelward.operators.joins import lookup_join, union_by_name
from modelward.operators.ordering import top_rows
from modelward.operators.search import (
    rank_hits,
    ranked_lists,
    score_pairs,
    search_top_k,
)
from modelward.workspace import checkpoint


def build_knn_graph(
    index: CellIndex, k: int = 5, slack: float | None = None
) -> DataFrame:
    """Link every document to ``k`` near neighbours: ``doc_id, hit_rank, neighbour_id, score``.

    Identical vectors are deduplicated: each distinct vector is queried once, and its duplicates
    share the result. Only the lowest ``k + 1`` ids per distinct vector are candidate neighbours.
    """
    members = index.members.withColumn("key", hash_vector("embedding"))
    candidates = checkpoint(top_rows(members, ["key"], ["doc_id"], k + 1, "copy"))
    distinct_queries = candidates.filter("copy = 1").withColumnRenamed("doc_id", "q_id")
    pruned_index = index._replace(members=candidates)
    hits = search_cells(
        route_queries(distinct_queries, pruned_index, k + 1, slack), pruned_index, k + 1
    )
    hit_lists = checkpoint(
        ranked_lists(hits).join(distinct_queries.select("q_id", "key"), "q_id")
    )
    non_self_hits = f"slice(filter(arrays_zip(doc_ids, scores), hit -> hit.doc_ids != doc_id), 1, {k:d})"
    return (
        lookup_join(members.select("doc_id", "key"), hit_lists, ["key"])
        .selectExpr("doc_id", f"posexplode({non_self_hits}) AS (place, hit)")
        .selectExpr(
            "doc_id",
            "place + 1 AS hit_rank",
            "hit.doc_ids AS neighbour_id",
            "hit.scores",
        )
        .withColumnRenamed("scores", "score")
    )


def select_entry_points(index: CellIndex) -> DataFrame:
    """Select the document closest to each cell's centroid as a search entry point."""
    entry_points = top_rows(
        index.members, ["cell_id"], ["distance", "doc_id"], 1, "_rank"
    )
    return checkpoint(entry_points.select("doc_id", "embedding"))


def build_adjacency_lists(edges: DataFrame, degree: int) -> DataFrame:
    """Collect the ``ids`` adjacent to each ``doc_id``.

    A document with no incoming edges would be unreachable, so reverse edges are added too. Each
    document gets at most ``degree`` reverse edges, to the documents that rank it highest.
    """
    incoming = top_rows(
        edges, ["neighbour_id"], ["hit_rank", "doc_id"], degree, "_rank"
    )
    reverse_edges = incoming.selectExpr(
        "neighbour_id AS doc_id", "doc_id AS neighbour_id"
    )
    adjacency = (
        union_by_name(edges, reverse_edges)
        .groupBy("doc_id")
        .agg(*named(ids="collect_set(neighbour_id)"))
    )
    return checkpoint(adjacency)


def beam_search(
    queries: DataFrame,
    docs: DataFrame,
    neighbours: DataFrame,
    entry_points: DataFrame,
    beam_width: int,
) -> Iterator[DataFrame]:
    """Run beam search for all queries at once, yielding every pair scored so far after each hop.

    Each query starts at its best ``entry_points``. A hop scores the unvisited ``neighbours`` (see
    ``build_adjacency_lists``) of the query's top ``beam_width`` documents. Pass any yielded
    DataFrame to ``rank_hits`` to get search results.
    """
    visited = checkpoint(
        search_top_k(queries, entry_points, beam_width).drop("hit_rank")
    )
    while True:
        unvisited = (
            lookup_join(rank_hits(visited, beam_width), neighbours, ["doc_id"])
            .selectExpr("q_id", "explode(ids) AS doc_id")
            .distinct()
            .join(visited.hint("merge"), ["q_id", "doc_id"], "left_anti")
        )
        scored = score_pairs(checkpoint(unvisited), queries, docs).drop("embedding")
        visited = checkpoint(visited.unionByName(scored))
        yield visited
