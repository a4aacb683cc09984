"""Compute host trust and distrust scores with personalised PageRank over the link graph.

Trust propagates forward along links from trusted seeds (Gyöngyi, Garcia-Molina and Pedersen, 2004).
Distrust propagates backward from blocked seeds (Krishnan and Raj, 2006): a host is penalised for
linking to a bad host, but not for being linked from one.

A seed's distrust is divided among its backlinks, so a large link farm dilutes it. Exposure is not
diluted this way: it is the damped probability that a random walk from a host reaches a blocked seed.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelward.functions.sql import literal, named
from modelward.operators.joins import (
    find_hot_keys,
    salt_bucket_count,
    add_salt,
    salted_join,
    union_by_name,
)
from modelward.workspace import (
    checkpoint,
    checkpoint_measuring,
    release,
    scratch_scope,
    write_scratch_table,
    short_lived_shuffles,
    get_shuffle_partitions,
)

DAMPING = 0.85
TOLERANCE = 1e-3

_JOIN_KEYS = ["host", "lane"]
_ITERATIONS_PER_MERGE = 16
# Each iteration scales each of these terms by at most the damping factor.
_RESIDUAL_SQL = "greatest(sum(trust), sum(distrust), max(exposure), 0)"
_SCORE_AGGREGATES = {
    "trust": "sum(trust)",
    "distrust": "sum(distrust)",
    "exposure": "sum(exposure)",
}
_PROPAGATION_EXPRS = (
    "neighbour AS host",
    "trust * onward AS trust",
    "distrust * backward AS distrust",
    "exposure * exposing AS exposure",
)


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return ``host, trust, distrust, exposure`` for the seeds and the hosts reachable from them.

    ``links`` has ``source, target``; duplicates, NULLs and self-loops are ignored. ``seeds`` has
    ``host, trust, distrust``, with values from 0 to 1. A host's score is its seed value plus
    ``damping`` times its share of its neighbours' scores. This is personalised PageRank scaled so
    that one seed has unit mass. A host's exposure is its seed distrust ``d`` plus ``1 - d`` times
    ``damping`` times the mean exposure of the hosts it links to.

    Scores propagate one hop per iteration until all remaining iterations combined could not change
    any host's score by more than ``tolerance``. If there are no links, only the seeds are returned.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "scores settle only with a damping below 1 and a positive tolerance"
        )
    spark = links.sparkSession
    exposure = F.expr("least(coalesce(distrust, 0), 1)")
    with scratch_scope() as keep:
        frontier, residual = _materialize_frontier(
            seeds.withColumn("exposure", exposure)
        )
        edges, partial_scores = _build_weighted_edges(links, frontier, damping), [
            frontier
        ]
        salt_args = (
            ["host"],
            find_hot_keys(edges, ["host"]),
            salt_bucket_count(spark),
            "lane",
        )
        with _cache_sorted_edges(
            add_salt(edges, frontier, *salt_args)[0]
        ) as cached_edges, short_lived_shuffles(spark):
            while residual * damping / (1 - damping) > tolerance:
                messages = cached_edges.join(
                    add_salt(edges, frontier, *salt_args)[1].hint("merge"), _JOIN_KEYS
                )
                frontier, residual = _materialize_frontier(
                    messages.selectExpr(*_PROPAGATION_EXPRS)
                )
                if len(to_merge := partial_scores) == _ITERATIONS_PER_MERGE:
                    partial_scores = [
                        checkpoint(_sum_by_host(union_by_name(*to_merge)))
                    ]
                    release(*to_merge)
                partial_scores.append(frontier)
        return keep(checkpoint(_sum_by_host(union_by_name(*partial_scores))))


def _materialize_frontier(scores: DataFrame) -> tuple[DataFrame, float]:
    frontier, metrics = checkpoint_measuring(
        _sum_by_host(scores), strength=_RESIDUAL_SQL
    )
    if not math.isfinite(metrics.strength):
        raise ArithmeticError("the scores cannot settle, as a seed is not finite")
    return frontier, metrics.strength


@contextmanager
def _cache_sorted_edges(flows: DataFrame) -> Iterator[DataFrame]:
    """Cache the edges partitioned and sorted by join key, so each iteration shuffles only scores.

    Caching preserves lineage, so partitions lost to an executor failure can be recomputed.
    """
    partitioned = flows.repartition(
        get_shuffle_partitions(flows.sparkSession), *_JOIN_KEYS
    )
    cached_edges = partitioned.sortWithinPartitions(*_JOIN_KEYS).persist(
        StorageLevel.DISK_ONLY
    )
    try:
        # Spark only knows a cached DataFrame's partitioning once it is materialized.
        cached_edges.count()
        yield cached_edges
    finally:
        cached_edges.unpersist()


def _sum_by_host(scores: DataFrame) -> DataFrame:
    aggregates = {
        name: f"coalesce(double({agg_sql}), 0)"
        for name, agg_sql in _SCORE_AGGREGATES.items()
    }
    return (
        scores.groupBy("host")
        .agg(*named(**aggregates))
        .filter("trust > 0 OR distrust > 0")
    )


def _build_weighted_edges(
    links: DataFrame, seeds: DataFrame, damping: float
) -> DataFrame:
    """Build a forward and a reverse edge for each link, with a propagation weight per score."""
    links = write_scratch_table(
        links.select("source", "target").filter("source != target").distinct()
    )
    weight_sql = f"{literal(damping)} / count(*)"
    blocked_seeds = seeds.filter("distrust > 0").selectExpr(
        "host AS source", "exposure"
    )
    source_weights = (
        links.groupBy("source")
        .agg(*named(of_source=weight_sql))
        .join(blocked_seeds, "source", "left")
    )
    target_weights = links.groupBy("target").agg(*named(of_target=weight_sql))
    weighted_links = salted_join(links, source_weights, ["source"])
    edges = salted_join(
        weighted_links, target_weights, ["target"], key_source=links
    ).selectExpr(
        "stack(2, source, target, of_source, 0D, 0D,"
        " target, source, 0D, of_target, of_source * greatest(1 - coalesce(exposure, 0), 0))"
        " AS (host, neighbour, onward, backward, exposing)"
    )
    edges = write_scratch_table(edges)
    release(links)
    return edges
