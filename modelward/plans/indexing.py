"""Jobs that build and query approximate nearest-neighbour indexes and measure their recall loss."""

import time
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelward.functions.sql import literal
from modelward.operators.cell_index import (
    CellIndex,
    build_cell_index,
    calibrate_slack,
    probe,
    route_queries,
    search_cells,
)
from modelward.operators.embeddings import filter_valid_vectors
from modelward.operators.graph_index import (
    build_adjacency_lists,
    select_entry_points,
    build_knn_graph,
    beam_search,
)
from modelward.operators.joins import combine_reports, union_by_name
from modelward.operators.judgements import (
    compare_searches,
    evaluate_against_ground_truth,
)
from modelward.operators.search import rank_hits, search_top_k
from modelward.plans.deliveries import read_origin_shards
from modelward.plans.inputs import (
    read_document_vectors,
    read_judgements,
    read_query_vectors,
)
from modelward.plans.retrieval import TOP_K, ground_truth_neighbours
from modelward.sources.indexes import extend_index, load_index, save_index, save_slack
from modelward.sources.sinks import write_report, write_table
from modelward.sources.tables import read_id_lists
from modelward.workspace import checkpoint, resolve_output_folder

__all__ = [
    "index_cells",
    "extend_saved_index",
    "calibrate_saved_index",
    "approx_top_documents",
    "search_probed_cells",
    "grade_saved_index",
    "approx_neighbour_graph",
    "index_recall_tradeoff",
]

GRAPH_DEGREE = 5

# Search parameters compared by index_recall_tradeoff.
SLACK_VALUES = (0.0, 0.1, 0.2)
WALK_DEGREE, WALK_BEAM, WALK_HOPS = 12, 6, 3


class _SearchTrial(NamedTuple):
    method: str
    setting: str
    n_scored: int
    seconds: float
    hits: DataFrame


def index_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster the document vectors into the cells of a search index.

    Writes the centroids to ``cells`` and the vectors, by cell, to ``members``.
    """
    folder = resolve_output_folder(spark, output_dir, "index_cells")
    index = save_index(build_cell_index(read_document_vectors(spark, data_dir)), folder)
    return index.members.select("doc_id", "cell_id", "distance")


def extend_saved_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Add the delivered embedding shards to a saved index without reclustering.

    Uses the index in ``index_dir``, or builds and saves one if it is omitted. Writes the
    ``rejected`` shards report and returns one row per vector in the extended index.
    """
    folder = resolve_output_folder(spark, output_dir, "extend_saved_index")
    index_dir = index_dir or _create_index(spark, data_dir, folder)
    shards = read_origin_shards(spark, data_dir)
    write_report(shards.rejected, f"{folder}/rejected")
    return extend_index(
        filter_valid_vectors(shards.vectors), index_dir
    ).members.selectExpr(
        "if(file_id IS NULL, 'doc', 'delivered') AS kind",
        "coalesce(file_id, doc_id) AS item_id",
        "coalesce(row_no, 0) AS row_no",
        "cell_id",
        "distance",
    )


def calibrate_saved_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    index_dir: str | None = None,
    k: int = TOP_K,
) -> DataFrame:
    """Tune how many cells a saved index probes using real queries, which may differ from documents.

    Uses the index in ``index_dir``, or builds and saves one if it is omitted. Calibration scans
    the full corpus once so that searches never have to. Returns the ``slack`` and search cost
    before and after calibration.
    """
    folder = resolve_output_folder(spark, output_dir, "calibrate_saved_index")
    index_dir = index_dir or _create_index(spark, data_dir, folder)
    queries = read_query_vectors(spark, data_dir)
    saved_index = load_index(spark, index_dir)
    calibrated_index = calibrate_slack(saved_index, queries, k)
    save_slack(calibrated_index, index_dir)

    def build_cost_report(setting: str, index: CellIndex) -> DataFrame:
        setting_exprs = (
            f"{literal(setting)} AS setting",
            f"{literal(index.slack)} AS slack",
        )
        return _compute_search_cost(route_queries(queries, index, k), index).selectExpr(
            *setting_exprs, "*"
        )

    return union_by_name(
        build_cost_report("before", saved_index),
        build_cost_report("after", calibrated_index),
    )


def approx_top_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    index_dir: str | None = None,
    k: int = TOP_K,
) -> DataFrame:
    """Retrieve the approximate top ``k`` documents per query, scoring only part of the corpus.

    Uses the index in ``index_dir``, or builds and saves one if it is omitted. Writes the
    fraction of query-document pairs scored to ``search_cost``.
    """
    folder = resolve_output_folder(spark, output_dir, "approx_top_documents")
    index = load_index(spark, index_dir or _create_index(spark, data_dir, folder))
    routes = route_queries(read_query_vectors(spark, data_dir), index, k)
    write_report(_compute_search_cost(routes, index), f"{folder}/search_cost")
    return search_cells(routes, index, k)


def search_probed_cells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    index_dir: str | None = None,
    k: int = TOP_K,
    q_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Search a saved index and report each query's results and the cells it probed.

    Uses the index in ``index_dir``, or builds and saves one if it is omitted. Writes the results
    for all queries, or only those in ``q_ids``, to ``answers``. Returns them unioned with every
    document's cell assignment, which requires reading only the id columns.
    """
    folder = resolve_output_folder(spark, output_dir, "search_probed_cells")
    index = load_index(spark, index_dir or _create_index(spark, data_dir, folder))
    queries = read_query_vectors(spark, data_dir)
    if q_ids is not None:
        queries = queries.filter(F.col("q_id").isin(list(q_ids)))
    results = write_table(probe(queries, index, k), f"{folder}/answers")
    cell_ids_expr = "array(cell_id) AS cell_ids"
    return union_by_name(
        index.members.selectExpr("'doc' AS kind", "doc_id AS item_id", cell_ids_expr),
        results.selectExpr("'query' AS kind", "q_id AS item_id", "* EXCEPT (q_id)"),
    )


def _compute_search_cost(routes: DataFrame, index: CellIndex) -> DataFrame:
    return combine_reports(
        routes.selectExpr("count(*) AS n_queries", "sum(n_candidates) AS n_scored"),
        index.cells.selectExpr("sum(n_docs) AS n_docs"),
    ).selectExpr(
        "*", "try_divide(n_scored, double(n_queries) * n_docs) AS scored_share"
    )


def grade_saved_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    index_dir: str | None = None,
    ground_truth: str | None = None,
    k: int = TOP_K,
) -> DataFrame:
    """Evaluate a saved index's search results against a CSV file of each query's exact top five.

    If ``index_dir`` or ``ground_truth`` is omitted, that input is built and saved first. Writes
    per-query results to ``graded_lists`` and overall metrics to ``grades``. The overall metrics
    are also added to every returned row.
    """
    folder = resolve_output_folder(spark, output_dir, "grade_saved_index")
    hits = approx_top_documents(spark, data_dir, folder, index_dir, k)
    if ground_truth is None:
        ground_truth_neighbours(spark, data_dir, folder)
    ground_truth_df = read_id_lists(spark, ground_truth or f"{folder}/ground_truth")
    query_metrics = evaluate_against_ground_truth(
        hits, ground_truth_df, "listed_ids", k
    )
    query_metrics = query_metrics.withColumnRenamed("n_listed", "n_in_top5")
    query_metrics = write_report(query_metrics, f"{folder}/graded_lists")
    agg_exprs = (
        "try_divide(sum(n_in_top5), sum(size(top_doc_ids)))",
        "avg(int(is_exact))",
    )
    overall = query_metrics.selectExpr(*agg_exprs).toDF("top5_share", "exact_match")
    overall = write_report(overall, f"{folder}/grades").head().asDict()
    return query_metrics.withColumns(
        {name: F.lit(overall[name]).cast("double") for name in overall}
    )


def _create_index(spark: SparkSession, data_dir: str, folder: str) -> str:
    save_index(build_cell_index(read_document_vectors(spark, data_dir)), folder)
    return folder


def approx_neighbour_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an approximate 5-NN document graph without comparing all pairs. Writes ``links``."""
    folder = resolve_output_folder(spark, output_dir, "approx_neighbour_graph")
    edges = build_knn_graph(
        build_cell_index(read_document_vectors(spark, data_dir)), GRAPH_DEGREE
    )
    return write_table(edges, f"{folder}/links")


def index_recall_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark cell and graph search against exact search on recall, pairs scored and run time.

    One row per ``method`` and ``setting``. ``exact_agreement`` is the fraction of exact hits
    matched by an equally good hit, ``judged_recall`` is recall@3 against human judgements, and
    ``recall_lost`` is its drop from exact search. ``scored_share`` is the fraction of all pairs
    scored. Timings are wall-clock seconds for this run and exclude building the index.
    """
    queries = checkpoint(read_query_vectors(spark, data_dir))
    docs = read_document_vectors(spark, data_dir)
    index = build_cell_index(docs)
    n_pairs = queries.count() * index.members.count()
    start_time = time.perf_counter()
    hits = checkpoint(search_top_k(queries, docs, TOP_K))
    exact_trial = _SearchTrial(
        "exact", "all documents", n_pairs, time.perf_counter() - start_time, hits
    )
    trials = [
        exact_trial,
        *_run_cell_trials(queries, index),
        *_run_graph_trials(queries, index),
    ]

    costs = spark.createDataFrame(
        [(trial_id, *trial[:-1]) for trial_id, trial in enumerate(trials)],
        "trial int, method string, setting string, n_scored bigint, seconds double",
    )
    judgements = read_judgements(spark, data_dir)
    recall_metrics = compare_searches(
        [trial.hits for trial in trials], exact_trial.hits, judgements
    )
    return costs.join(recall_metrics, "trial", "left").selectExpr(
        "method",
        "setting",
        "exact_agreement",
        "judged_recall",
        "recall_lost",
        f"try_divide(n_scored, {literal(float(n_pairs))}) AS scored_share",
        "seconds",
        f"{literal(exact_trial.seconds)} - seconds AS seconds_saved",
    )


def _run_cell_trials(queries: DataFrame, index: CellIndex) -> Iterator[_SearchTrial]:
    for slack in (*SLACK_VALUES, None):
        start_time = time.perf_counter()
        routes = route_queries(queries, index, TOP_K, slack)
        hits = checkpoint(search_cells(routes, index, TOP_K))
        seconds = time.perf_counter() - start_time
        n_scored = routes.selectExpr("coalesce(sum(n_candidates), 0)").head()[0]
        method_and_setting = (
            ("default cells", "measured")
            if slack is None
            else ("cells", f"slack={slack}")
        )
        yield _SearchTrial(*method_and_setting, n_scored, seconds, hits)


def _run_graph_trials(queries: DataFrame, index: CellIndex) -> Iterator[_SearchTrial]:
    neighbours = build_adjacency_lists(
        checkpoint(build_knn_graph(index, WALK_DEGREE)), WALK_DEGREE
    )
    entry_points = select_entry_points(index)
    n_pruned_entry_points = queries.count() * max(entry_points.count() - WALK_BEAM, 0)
    search_steps = beam_search(
        queries, index.members, neighbours, entry_points, WALK_BEAM
    )
    seconds = 0.0
    for hops in range(1, WALK_HOPS + 1):
        start_time = time.perf_counter()
        visited = next(search_steps)
        seconds += time.perf_counter() - start_time
        n_scored = visited.count() + n_pruned_entry_points
        yield _SearchTrial(
            "graph", f"hops={hops}", n_scored, seconds, rank_hits(visited, TOP_K)
        )
