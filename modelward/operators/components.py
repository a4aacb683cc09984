"""Connected components of a graph stored as an edge list."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelward.functions.matrices import blocks_of
from modelward.operators.joins import salted_join
from modelward.workspace import block_bytes, release, write_scratch_table

_EDGE_SCHEMA = "node bigint, parent bigint"
# Memory used per edge while its block is being contracted.
_BYTES_PER_EDGE = 64


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``node, parent`` scratch table mapping each node to its component's smallest node.

    ``edges`` has two non-null bigint columns. The smallest node of each component has no row.
    Each iteration contracts bounded blocks of edges within tasks, then hooks and shortcuts across
    blocks (Liu and Tarjan, 2019), so the number of iterations is logarithmic in the graph's size.
    """
    edges_per_block = max(block_bytes(edges.sparkSession) // _BYTES_PER_EDGE, 1)
    edges = write_scratch_table(edges.toDF("node", "parent"))
    while True:
        n_blocks = max(-(-edges.count() // edges_per_block), 1)
        contract = partial(
            _contract_blocks, max_bytes=edges_per_block * _BYTES_PER_EDGE // 2
        )
        blocks = edges.select("node", "parent").coalesce(n_blocks)
        forest = write_scratch_table(blocks.mapInArrow(contract, _EDGE_SCHEMA))
        release(edges)
        if n_blocks == 1:
            return forest
        edges = _hook_and_shortcut(forest)
        if edges.filter("moved").isEmpty():
            components = write_scratch_table(forest.distinct())
            release(edges, forest)
            return components
        release(forest)


def _hook_and_shortcut(forest: DataFrame) -> DataFrame:
    """Point nodes at their grandparents, and connect the different parents of each node."""
    min_parents = write_scratch_table(
        forest.groupBy("node").agg(F.min("parent").alias("low"))
    )
    joined = salted_join(forest, min_parents, ["node"])
    joined = salted_join(
        joined,
        min_parents.toDF("parent", "above"),
        ["parent"],
        "left",
        key_source=forest,
    )
    endpoints_sql = "if(parent = low, node, low), coalesce(above, parent)"
    edges = joined.selectExpr(
        f"greatest({endpoints_sql}) AS node",
        f"least({endpoints_sql}) AS parent",
        "parent != low OR above IS NOT NULL AS moved",
    )
    edges = write_scratch_table(
        edges.groupBy("node", "parent").agg(F.max("moved").alias("moved"))
    )
    release(min_parents)
    return edges


def _contract_blocks(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    for block in blocks_of(batches, max_bytes):
        endpoints = np.stack([block["node"].to_numpy(), block["parent"].to_numpy()])
        nodes, endpoints = np.unique(endpoints, return_inverse=True)
        roots = label_local_components(endpoints.reshape(2, -1), len(nodes))
        is_non_root = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"node": nodes[is_non_root], "parent": nodes[roots[is_non_root]]}
        )


def label_local_components(endpoints: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label nodes ``0 .. n_nodes - 1`` by component, given a block's ``(2, n_edges)`` endpoints."""
    roots = np.arange(n_nodes)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return roots
