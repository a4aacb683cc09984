"""An inverted-file index: documents clustered into cells, of which a query visits only some.

A query visits the cells whose promise is within some slack of its best cell's. The slack is not a
guess: it is measured when the index is built, as the least with which a bounded set of trial
queries finds its exact neighbours. So few cells are visited if the vectors are clustered, and
nearly all if they have no structure. A search reads no others, and what it finds for one query
never depends on the rest.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelward.functions.matrices import (
    MAX_SLICE_BYTES,
    blocks_of,
    column_to_matrix,
    list_column_to_matrix,
    matrix_to_binary_column,
    matrix_to_list_column,
)
from modelward.functions.similarity import DotProductFilter, row_norms, unit_rows
from modelward.functions.sql import to_sql_literals, named
from modelward.functions.vectors import all_zero, hash_vector
from modelward.operators.joins import can_broadcast, lookup_join
from modelward.operators.ordering import exclusive_prefix_sum, top_rows, with_position
from modelward.operators.search import (
    PAIR_SCHEMA,
    best_pairs,
    rank_hits,
    ranked_lists,
    search_top_k,
)
from modelward.operators.tiles import Routing, scan_corpus
from modelward.operators.vector_sums import (
    VECTOR_SCHEMA,
    sum_by_key,
    sum_vectors,
    vector_rows,
)
from modelward.workspace import (
    block_bytes,
    checkpoint,
    release,
    scratch_scope,
    small_batches,
    repartition_across_cores,
)

# A cell's promise is the score of a document in the direction of its centre, as long as its
# outermost member, and moved this many radii towards the query.
DEFAULT_SLACK = 0.2

# The slack is measured on at most this many documents, to find this share of their neighbours.
SAMPLE_SIZE = 512
SAMPLE_NEIGHBOURS = 6
TARGET_RECALL = 0.97
# A question is seldom on one topic alone, so each is also tried with this much of another mixed in.
# Such blends are harder than real questions, so a little less is asked of them.
BLEND, BLEND_RECALL = 0.5, 0.95
CHEAP_CANDIDATES_PER_HIT = 16


class CellIndex(NamedTuple):
    """The two tables of an index, and the slack that a search of it needs.

    ``cells``: cell_id, centre, radius, n_docs.
    ``members``: doc_id, embedding, cell_id, distance.
    """

    cells: DataFrame
    members: DataFrame
    slack: float


def build_cell_index(
    docs: DataFrame, unsettled_share: float = 0.045, max_iter: int = 100
) -> CellIndex:
    """Cluster the documents by k-means, with k the square root of their distinct vectors.

    Every centre is the mean of its members. Iteration stops once no more than ``unsettled_share``
    of the documents have a nearer centre than their own, and fails if that takes over ``max_iter``
    steps. Seeds are chosen by content, so the cells do not depend on row order, and identical
    vectors always share one.
    """
    with scratch_scope() as keep, small_batches(docs.sparkSession):
        members, centres = _fit_kmeans(
            docs.select("doc_id", "embedding"), unsettled_share, max_iter
        )
        members = keep(_with_distances(members, centres))
        index = CellIndex(keep(describe_cells(centres, members)), members, slack=0.0)
        sample = _sample_query_vectors(
            members.selectExpr("doc_id AS q_id", "embedding")
        )
        blends = unit_rows(sample) + BLEND * np.roll(unit_rows(sample), 1, axis=0)
        trials = {TARGET_RECALL: sample, BLEND_RECALL: blends}
        return index._replace(slack=_estimate_slack(trials, index, SAMPLE_NEIGHBOURS))


def calibrate_slack(index: CellIndex, queries: DataFrame, k: int) -> CellIndex:
    """The index with the slack that real queries need; a sample of them is searched exactly.

    Without any query that is not zero, the slack stays as it is.
    """
    with scratch_scope(), small_batches(queries.sparkSession):
        if not len(sample := _sample_query_vectors(queries)):
            return index
        return index._replace(slack=_estimate_slack({TARGET_RECALL: sample}, index, k))


def describe_cells(centres: DataFrame, members: DataFrame) -> DataFrame:
    """The table ``cells`` for some centres and their members."""
    extents = _cell_stats(members).hint("merge")
    return checkpoint(centres.select("cell_id", "centre").join(extents, "cell_id"))


def grown_cells(cells: DataFrame, newcomers: DataFrame) -> DataFrame:
    """The table ``cells`` after some members have joined; the earlier ones need not be read."""
    added = _cell_stats(newcomers).toDF("cell_id", "furthest", "n_added")
    sizes = (
        "greatest(radius, furthest) AS radius",
        "n_docs + coalesce(n_added, 0) AS n_docs",
    )
    return cells.join(added, "cell_id", "left").selectExpr("cell_id", "centre", *sizes)


def _cell_stats(members: DataFrame) -> DataFrame:
    return members.groupBy("cell_id").agg(
        *named(radius="max(distance)", n_docs="count(*)")
    )


def place(docs: DataFrame, index: CellIndex) -> DataFrame:
    """Further documents as ``members`` of the cells with the nearest centres, which do not move."""
    with scratch_scope() as keep, small_batches(docs.sparkSession):
        centres = index.cells.select("cell_id", "centre")
        unplaced = docs.selectExpr("doc_id", "embedding", "-1 AS cell_id")
        return keep(_with_distances(_assign_clusters(unplaced, centres), centres))


def route_queries(
    queries: DataFrame, index: CellIndex, k: int, slack: float | None = None
) -> DataFrame:
    """Add the ``cells`` that each query should visit, and the ``n_candidates`` they hold.

    Only the centres are read. By default the slack is the index's own. A query goes on to further
    cells until it has ``k`` documents, and beyond that while it stays within
    ``CHEAP_CANDIDATES_PER_HIT``.
    """
    queries = queries.select("q_id", "embedding")
    slack = index.slack if slack is None else slack
    with scratch_scope() as keep, small_batches(queries.sparkSession):
        # A task that sees all cells and a query's only row has nothing to compare with others.
        if can_broadcast(index.cells):
            schema = f"{queries.schema.toDDL()}, cells array<int>, n_candidates bigint"
            kernel = partial(_route_kernel, slack=slack, k=k)
            routes = checkpoint(scan_corpus(index.cells, queries, kernel, schema))
            if routes.selectExpr("count(*) = count(DISTINCT q_id)").head()[0]:
                return keep(routes)
        visits = named(
            cells="sort_array(collect_list(cell_id))", n_candidates="sum(n_docs)"
        )
        chosen = _select_probe_cells(queries, index, slack, k)
        lists = chosen.groupBy("q_id").agg(*visits)
        return keep(checkpoint(queries.join(lists.hint("merge"), "q_id")))


def search_cells(routes: DataFrame, index: CellIndex, k: int) -> DataFrame:
    """The best ``k`` documents in the visited cells, as ``q_id, hit_rank, doc_id, score``.

    A saved index has a folder per cell, and those that no query visits are never opened.
    """
    # Cells number only the square root of the documents, so their ids make a short list.
    visited = sorted(
        cell for (cell,) in routes.select(F.explode("cells")).distinct().collect()
    )
    members = index.members.filter(
        f"cell_id IN ({to_sql_literals(visited)})" if visited else "false"
    )
    pairs = scan_corpus(
        routes.select("q_id", "embedding", "cells"),
        members.select("doc_id", "embedding", "cell_id"),
        partial(best_pairs, k=k),
        PAIR_SCHEMA,
        routing=Routing("cells", "cell_id", _order_by_similarity(index.cells)),
    )
    return rank_hits(pairs, k)


def probe(queries: DataFrame, index: CellIndex, k: int) -> DataFrame:
    """Per ``q_id``: the ``cell_ids`` read, their ``n_read`` documents, and ``top_doc_ids``."""
    routes = route_queries(queries, index, k)
    lists = ranked_lists(search_cells(routes, index, k), queries)
    return lists.join(routes.drop("embedding"), "q_id", "left").selectExpr(
        "q_id",
        "coalesce(cells, array()) AS cell_ids",
        "coalesce(n_candidates, 0) AS n_read",
        "doc_ids AS top_doc_ids",
    )


def _order_by_similarity(cells: DataFrame) -> DataFrame:
    """Each ``cell_id`` with its ``place`` in an order that keeps the cells of a topic together.

    The next cell is always the one closest in direction to any before it, as in Prim's algorithm.
    """
    limit = block_bytes(cells.sparkSession)

    def line_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_placed = 0
        for block in blocks_of(batches, limit):
            directions = np.float32(unit_rows(list_column_to_matrix(block["centre"])))
            places = np.full(len(block), -1)
            closeness = np.full(len(block), -2.0)
            for place in range(n_placed, n_placed + len(block)):
                chosen = np.where(places < 0, closeness, -np.inf).argmax()
                places[chosen] = place
                closeness = np.maximum(closeness, directions @ directions[chosen])
            n_placed += len(block)
            yield pa.record_batch({"cell_id": block["cell_id"], "place": places})

    centres = (
        cells.select("cell_id", "centre").coalesce(1).sortWithinPartitions("cell_id")
    )
    return centres.mapInArrow(line_up, "cell_id int, place bigint")


def _sample_query_vectors(queries: DataFrame) -> np.ndarray:
    """At most ``SAMPLE_SIZE`` vectors, drawn by a hash of their ids. Zero vectors tell nothing."""
    telling = queries.filter(~all_zero("embedding"))
    draw = F.xxhash64("q_id").alias("draw")
    chosen = [
        row.draw for row in telling.select(draw).orderBy("draw").take(SAMPLE_SIZE)
    ]
    if not chosen:
        return np.empty((0, 0), np.float32)
    rows = (
        telling.select(draw, "embedding")
        .filter(F.col("draw") <= chosen[-1])
        .limit(SAMPLE_SIZE)
    )
    return list_column_to_matrix(
        rows.toArrow().sort_by("draw")["embedding"].combine_chunks()
    )


def _estimate_slack(
    samples: dict[float, np.ndarray], index: CellIndex, k: int
) -> float:
    """The least slack with which each sample finds the given share of its exact best ``k``.

    Copies of a query's own vector are left out, as they would be too easy.
    """
    if not len(vectors := np.float32(np.vstack([*samples.values()]))):
        return 0.0
    recalls = np.repeat([*samples], [len(sample) for sample in samples.values()])
    columns = {
        "q_id": np.arange(len(vectors)),
        "embedding": matrix_to_list_column(vectors),
        "recall": recalls,
    }
    trials = checkpoint(
        index.cells.sparkSession.createDataFrame(pa.table(columns)).coalesce(1)
    )
    own_keys = trials.select(
        "q_id", "recall", hash_vector("embedding").alias("own_key")
    )
    hits = checkpoint(search_top_k(trials, index.members, k).join(own_keys, "q_id"))
    hits = lookup_join(index.members, hits, ["doc_id"])
    hits = hits.filter(hash_vector("embedding") != F.col("own_key"))
    gaps = _select_probe_cells(trials.drop("recall"), index, math.inf, k)
    places = hits.select("q_id", "recall", "cell_id").join(gaps, ["q_id", "cell_id"])
    by_sample = places.groupBy("recall").agg(F.collect_list("gap")).collect()
    needs = [np.quantile(own_gaps, recall) for recall, own_gaps in by_sample]
    # Rounding up keeps the last bits of a matrix product from deciding about a cell.
    return float(f"{max(needs, default=0.0) * 1.001:.4g}")


def _should_probe(gap, n_before, n_docs, slack: float, k: int):
    """The rule of ``route`` for a cell that comes after ``n_before`` documents, on any columns."""
    return (
        (gap <= slack)
        | (n_before < k)
        | (n_before + n_docs <= CHEAP_CANDIDATES_PER_HIT * k)
    )


def _select_probe_cells(
    queries: DataFrame, index: CellIndex, slack: float, k: int
) -> DataFrame:
    """The cells that each query visits, with the ``gap`` in promise to its best cell.

    A task may see only some of the cells, so what the tasks offer is compared once more.
    """
    schema = "q_id bigint, cell_id int, promise double, n_docs bigint"
    kernel = partial(_candidate_cells_kernel, slack=slack, k=k)
    by_promise = Window.partitionBy("q_id").orderBy(F.desc("promise"), "cell_id")
    standing = {
        "gap": F.first("promise").over(by_promise) - F.col("promise"),
        "n_before": exclusive_prefix_sum("n_docs", by_promise),
    }
    offers = scan_corpus(index.cells, queries, kernel, schema).withColumns(standing)
    return offers.filter(
        _should_probe(offers.gap, offers.n_before, offers.n_docs, slack, k)
    )


def _rank_cells(
    cells: pa.RecordBatch, blocks: Iterator[pa.RecordBatch], slack: float, k: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """A few queries at a time, each with the cells' promises and order, and how many it visits."""
    centres = list_column_to_matrix(cells["centre"])
    radii = cells["radius"].to_numpy()
    # The mean of diverse members is short, and would understate how well each of them can score.
    typical = unit_rows(centres) * np.hypot(row_norms(centres), radii)[:, None]
    # Each of the matrices below has a number per query and cell.
    sizes = cells["n_docs"].to_numpy()
    step = MAX_SLICE_BYTES // radii.nbytes + 1
    for queries in (
        block.slice(at, step) for block in blocks for at in range(0, len(block), step)
    ):
        promises = (
            unit_rows(list_column_to_matrix(queries["embedding"])) @ typical.T
            + DEFAULT_SLACK * radii
        )
        ranking = np.argsort(-promises, kind="stable")
        falling = np.take_along_axis(promises, ranking, axis=1)
        n_before = sizes[ranking].cumsum(axis=1) - sizes[ranking]
        gaps = falling[:, :1] - falling
        n_visited = _should_probe(gaps, n_before, sizes[ranking], slack, k).sum(axis=1)
        yield queries, promises, ranking, n_visited


def _route_kernel(
    cells: pa.RecordBatch, blocks: Iterator[pa.RecordBatch], slack: float, k: int
) -> Iterator[pa.RecordBatch]:
    """Kernel for the rows of ``route``, given all cells."""
    cells = cells.sort_by("cell_id")
    for queries, _, ranking, n_visited in _rank_cells(cells, blocks, slack, k):
        is_visited = np.empty(ranking.shape, bool)
        np.put_along_axis(
            is_visited, ranking, np.arange(len(cells)) < n_visited[:, None], axis=1
        )
        ids = cells["cell_id"].take(np.nonzero(is_visited)[1])
        lists = pa.ListArray.from_arrays(np.int32([0, *n_visited.cumsum()]), ids)
        n_candidates = pa.array(is_visited @ cells["n_docs"].to_numpy())
        yield queries.append_column("cells", lists).append_column(
            "n_candidates", n_candidates
        )


def _candidate_cells_kernel(
    cells: pa.RecordBatch, blocks: Iterator[pa.RecordBatch], slack: float, k: int
) -> Iterator[pa.RecordBatch]:
    cells = cells.sort_by("cell_id")
    sizes = cells["n_docs"].to_numpy()
    for queries, promises, ranking, n_visited in _rank_cells(cells, blocks, slack, k):
        # The first cell that is not visited is offered too: it may bar cells that other tasks see.
        rows, ranks = np.nonzero(np.arange(len(cells)) <= n_visited[:, None])
        chosen = ranking[rows, ranks]
        yield pa.record_batch(
            {
                "q_id": queries["q_id"].take(rows),
                "cell_id": cells["cell_id"].take(chosen),
                "promise": promises[rows, chosen],
                "n_docs": sizes[chosen],
            }
        )


def _fit_kmeans(
    docs: DataFrame, unsettled_share: float, max_iter: int
) -> tuple[DataFrame, DataFrame]:
    members = _assign_clusters(
        repartition_across_cores(docs).withColumn("cell_id", F.lit(-1)),
        _init_centroids(docs),
    )
    for _ in range(max_iter):
        centres = _compute_centroids(members)
        proposal = _assign_clusters(members, centres)
        if (
            proposal.selectExpr("avg(int(cell_id != was_in))").first()[0] or 0
        ) <= unsettled_share:
            return members, centres
        release(members, centres)
        members = proposal
    raise ArithmeticError(f"the cells did not settle in {max_iter} iterations")


def _init_centroids(docs: DataFrame) -> DataFrame:
    distinct = docs.groupBy(hash_vector("embedding").alias("key")).agg(
        *named(doc_id="min(doc_id)")
    )
    chosen = (
        with_position(distinct, [], ["key"])
        .filter("position < sqrt(group_size)")
        .selectExpr("doc_id", "int(position) AS cell_id")
    )
    seeds = lookup_join(
        docs.select("doc_id", "embedding"), checkpoint(chosen), ["doc_id"]
    )
    return checkpoint(
        seeds.selectExpr("cell_id", "CAST(embedding AS array<double>) AS centre")
    )


def _assign_clusters(members: DataFrame, centres: DataFrame) -> DataFrame:
    """Move every document to its nearest centre, noting the cell that it ``was_in``.

    Embeddings leave as bytes, which the later iterations move faster than arrays.
    """

    def nearest_overall(candidates: DataFrame) -> DataFrame:
        return top_rows(
            candidates, ["doc_id"], [F.desc("closeness"), "cell_id"], 1, "_rank"
        )

    schema = (
        "doc_id bigint, embedding binary, cell_id int, was_in int, closeness double"
    )
    with scratch_scope() as keep:
        moved = scan_corpus(
            centres, members, _nearest_centroid_kernel, schema, combine=nearest_overall
        )
        return keep(
            checkpoint(moved.select("doc_id", "embedding", "cell_id", "was_in"))
        )


def _nearest_centroid_kernel(
    cells: pa.RecordBatch, blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cells = cells.sort_by("cell_id")
    centres = list_column_to_matrix(cells["centre"])
    # The nearest centre c has the greatest x.c - c.c / 2, a dot product with one more element.
    targets = np.column_stack([-(row_norms(centres) ** 2) / 2, centres])
    for block in blocks:
        vectors = column_to_matrix(block["embedding"])
        _, nearest, closeness = DotProductFilter(
            np.insert(vectors, 0, 1, axis=1), targets
        ).best(1)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "embedding": matrix_to_binary_column(vectors),
                "cell_id": cells["cell_id"].take(nearest),
                "was_in": block["cell_id"],
                "closeness": closeness,
            }
        )


def _with_distances(members: DataFrame, centres: DataFrame) -> DataFrame:
    schema = "doc_id bigint, embedding array<float>, cell_id int, distance double"
    return checkpoint(scan_corpus(centres, members, _distance_kernel, schema))


def _distance_kernel(
    cells: pa.RecordBatch, blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Kernel for the members of these cells, with each one's ``distance`` from its centre."""
    centres = list_column_to_matrix(cells["centre"])
    for block in blocks:
        own = pc.index_in(block["cell_id"], cells["cell_id"])
        vectors = column_to_matrix(block["embedding"])
        measured = {
            "doc_id": block["doc_id"],
            "embedding": matrix_to_list_column(vectors),
            "cell_id": block["cell_id"],
            "distance": row_norms(vectors - centres[own.fill_null(0).to_numpy()]),
        }
        yield pa.record_batch(measured).filter(own.is_valid())


def _partial_cluster_sums(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Each cell's count and sum of vectors, handed on whenever the totals outgrow ``max_bytes``."""
    totals = None
    for block in blocks_of(batches, min(max_bytes, MAX_SLICE_BYTES)):
        counted = np.insert(column_to_matrix(block["embedding"]), 0, 1, axis=1)
        own = sum_by_key(block["cell_id"].to_numpy(), counted)
        totals = (
            own
            if totals is None
            else sum_by_key(*map(np.concatenate, zip(totals, own)))
        )
        if totals[1].nbytes > max_bytes:
            yield vector_rows(*totals)
            totals = None
    if totals is not None:
        yield vector_rows(*totals)


def _compute_centroids(members: DataFrame) -> DataFrame:
    count_and_sum = partial(
        _partial_cluster_sums, max_bytes=block_bytes(members.sparkSession)
    )

    def divide(keys: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        centres = matrix_to_list_column(sums[:, 1:] / sums[:, :1])
        return pa.record_batch({"cell_id": keys.astype(np.int32), "centre": centres})

    partials = members.select("cell_id", "embedding").mapInArrow(
        count_and_sum, VECTOR_SCHEMA
    )
    return checkpoint(
        sum_vectors(partials, divide, "cell_id int, centre array<double>")
    )
