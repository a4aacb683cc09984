"""Near-duplicate detection with MinHash LSH, odd-sketch filtering and exact Jaccard verification.

Rows with identical shingle sets form one node. Nodes that share a band fall into the same bucket,
and every pair in a bucket is a candidate. Only connectivity matters, so pairs are not materialised:

1. Each node is compared with the pivot of each of its buckets. This takes linear time and merges
   even a very large cluster of near-duplicates into one component.
2. A bucket with many unmerged nodes holds texts that only share a passage. An exact
   ``prefix_filter`` rebuckets them by their rare shingles and drops those that cannot have a match.
3. Buckets that still span several components are screened by sketch distance, in tiles of bounded
   size. Each tile emits only a spanning forest of the pairs it cannot rule out.
4. Each tree in those forests is a group of unverified candidates. Their texts are compared, again
   in tiles, and only the verified links that merge components are emitted.

No candidate is skipped, and only texts that are likely to have a match are shuffled.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelward.functions.matrices import list_column_to_matrix
from modelward.functions.sql import unique_column_name, named
from modelward.llm.columns import column, sanitize_text, expand_struct
from modelward.llm.odd_sketch import SKETCH_FIELDS, Sketcher
from modelward.llm.prefix_filter import build_rare_shingle_buckets
from modelward.llm.tokens import (
    CHUNK_BYTES,
    sizes_to_offsets,
    apply_text_udf,
    segment_positions,
    segment_sums,
    split_by_size,
)
from modelward.operators.components import connected_components, label_local_components
from modelward.operators.joins import lookup_join, union_by_name
from modelward.workspace import (
    checkpoint,
    scratch_scope,
    write_scratch_table,
    get_shuffle_partitions,
    repartition_across_cores,
)

TILE_NODES = 1024

# In tiles that hold texts, a node's weight increases by one per this many shingles.
_SHINGLES_PER_NODE = 1024
_PAIRS_PER_STEP = 1 << 15
_LINKS_SCHEMA = "node bigint, partner bigint"

# A kernel takes a pool of tiles and returns the index of each row's component root.
_Kernel = Callable[[pa.RecordBatch], np.ndarray]


class _CandidateGroups(NamedTuple):
    """Group members with their tile grid dimensions, plus the pool count and maximum height."""

    members: DataFrame
    n_pools: int
    max_height: int


def find_near_duplicates(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    sketcher: Sketcher = Sketcher(),
    tile_nodes: int = TILE_NODES,
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id``, ``kept`` and ``group_size``.

    ``component_id`` is the smallest id in the connected component, and ``kept`` is true if that is
    the row's own id; duplicate rows get identical results. A NULL or wordless text matches nothing,
    and long texts are compared in full. Rows with a NULL id can connect other rows, but are kept
    only if all ids in their component are NULL. Other columns are ignored, and empty input returns
    no rows.
    """
    return _assign_components(docs, id, text, sketcher, tile_nodes).select(
        F.col("row_key.id").alias(id),
        "n_shingles",
        *named(component_id="first_row.id", kept="row_key.id <=> first_row.id"),
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    sketcher: Sketcher = Sketcher(),
    tile_nodes: int = TILE_NODES,
) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` component, with all its columns unchanged.

    The row with the smallest id is kept, with ties broken arbitrarily. All wordless rows are kept.
    """
    key_col = unique_column_name(docs, "_row_key")
    duplicates = _assign_components(docs, id, text, sketcher, tile_nodes).filter(
        "group_size > 1"
    )
    duplicates = duplicates.groupBy(F.col("row_key").alias(key_col))
    key_stats = checkpoint(
        duplicates.agg(*named(wins="any(row_key = first_row)", n_rows="count(*)"))
    )
    keyed_docs = docs.withColumn(key_col, _row_key(id, text))
    result = lookup_join(
        keyed_docs,
        key_stats.filter("NOT wins OR n_rows > 1").select(key_col),
        [key_col],
        "anti",
    )
    repeated_keys = key_stats.filter("wins AND n_rows > 1").select(key_col)
    if not repeated_keys.isEmpty():
        deduplicated = lookup_join(
            keyed_docs, repeated_keys, [key_col], "semi"
        ).dropDuplicates([key_col])
        result = result.unionByName(deduplicated)
    return result.select(*map(column, docs.columns))


def _row_key(id: str, text: str) -> Column:
    """Build a key from the id and text hash, as ids may repeat. Keys sort by id, NULLs last."""
    fields = named(
        no_id=column(id).isNull(), id=column(id), text=F.xxhash64(sanitize_text(text))
    )
    return F.struct(*fields)


def _assign_components(
    docs: DataFrame, id: str, text: str, sketcher: Sketcher, tile_nodes: int
) -> DataFrame:
    """Return each row's ``row_key``, ``n_shingles``, and its component's ``first_row`` and size."""
    rows = docs.select(*named(row_key=_row_key(id, text), text=sanitize_text(text)))
    with scratch_scope() as retain:
        sketches = apply_text_udf(sketcher.sketch, SKETCH_FIELDS, F.col("text"))
        sketched = write_scratch_table(
            expand_struct(repartition_across_cores(rows), sketches).drop("text")
        )
        set_aggs = {name: F.first(name) for name in ("n_shingles", "bands", "sketch")}
        nodes = sketched.filter("n_shingles > 0").groupBy("set_key")
        nodes = nodes.agg(*named(row_key="min(row_key)", n_rows="count(*)", **set_aggs))
        nodes = write_scratch_table(
            nodes.withColumn("node", F.monotonically_increasing_id())
        )

        members = _get_bucket_members(nodes)
        forest = connected_components(_find_pivot_links(members, nodes, rows, sketcher))
        buckets = _find_multi_component_buckets(members, forest, tile_nodes)
        if buckets.max_height > 1:
            buckets, forest = _split_oversized_buckets(
                buckets, forest, nodes, rows, sketcher, tile_nodes
            )
        candidate_forest = connected_components(
            _doubtful_links(buckets, nodes, sketcher)
        )
        if not candidate_forest.isEmpty():
            verified_links = _verify_uncertain_links(
                candidate_forest, forest, nodes, rows, sketcher, tile_nodes
            )
            forest = connected_components(verified_links.union(forest))

        labelled = _with_component(
            nodes.select("node", "set_key", "row_key", "n_rows"), forest
        )
        component_aggs = named(first_row="min(row_key)", group_size="sum(n_rows)")
        components = write_scratch_table(
            labelled.groupBy("component").agg(*component_aggs)
        )
        set_components = labelled.select("set_key", "component").join(
            components, "component"
        )
        group_cols = named(
            first_row="coalesce(first_row, row_key)",
            group_size="coalesce(group_size, 1)",
        )
        result = sketched.join(set_components, "set_key", "left").select(
            "row_key", "n_shingles", *group_cols
        )
        return retain(checkpoint(result))


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``bucket, node, pivot`` for buckets with at least two nodes.

    Here and below, aggregates are materialised before being joined back. Both sides of the join
    are then plain shuffles, so adaptive query execution can split skewed partitions.
    """
    entries = nodes.select(F.explode("bands").alias("bucket"), "node")
    buckets = entries.groupBy("bucket").agg(
        *named(pivot="min(node)", n_nodes="count(*)")
    )
    shared_buckets = write_scratch_table(buckets.filter("n_nodes > 1").drop("n_nodes"))
    return write_scratch_table(entries.join(shared_buckets, "bucket"))


def _find_pivot_links(
    members: DataFrame, nodes: DataFrame, rows: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Return the verified links between nodes and the pivots of their buckets."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in split_by_size(
                pc.binary_length(batch["text"]).to_numpy(), CHUNK_BYTES
            ):
                chunk = batch[start:stop]
                is_linked = sketcher.are_linked(chunk["text"], chunk["partner_text"])
                yield chunk.select(["node", "partner"]).filter(is_linked)

    sketches = nodes.select("node", "n_shingles", "sketch")
    size_ratio = F.least("n_shingles", "partner_size") / F.greatest(
        "n_shingles", "partner_size"
    )
    pairs = write_scratch_table(
        members.filter("node != pivot")
        .selectExpr("node", "pivot AS partner")
        .distinct()
        .join(sketches, "node")
        .join(sketches.toDF("partner", "partner_size", "partner_sketch"), "partner")
        .filter(size_ratio >= sketcher.threshold)
        .filter(sketcher.distance("sketch", "partner_sketch") <= sketcher.max_distance)
        .select("node", "partner")
    )
    paired_nodes = pairs.select(
        F.explode(F.array("node", "partner")).alias("node")
    ).distinct()
    node_keys = nodes.select("node", "row_key").join(paired_nodes, "node", "semi")
    texts = write_scratch_table(_join_texts(node_keys, rows).select("node", "text"))
    text_pairs = pairs.join(texts, "node").join(
        texts.toDF("partner", "partner_text"), "partner"
    )
    return text_pairs.mapInArrow(verify_pairs, _LINKS_SCHEMA)


def _find_multi_component_buckets(
    members: DataFrame, forest: DataFrame, tile_nodes: int
) -> _CandidateGroups:
    buckets = members.selectExpr("bucket AS crowd", "node", "1 AS weight")
    return _find_multi_component_groups(_with_component(buckets, forest), tile_nodes)


def _split_oversized_buckets(
    buckets: _CandidateGroups,
    forest: DataFrame,
    nodes: DataFrame,
    rows: DataFrame,
    sketcher: Sketcher,
    tile_nodes: int,
) -> tuple[_CandidateGroups, DataFrame]:
    """Split oversized buckets without losing linked pairs; return the new buckets and forest.

    Their nodes are rebucketed by rare shingles. A node stays in its original bucket only if
    rebucketing puts it in another large multi-component bucket.
    """
    band_members = write_scratch_table(
        buckets.members.select("crowd", "node", "height")
    )
    oversized = band_members.filter("height > 1")
    node_keys = nodes.select("node", "row_key").join(oversized, "node", "semi")
    shingle_buckets = build_rare_shingle_buckets(_join_texts(node_keys, rows), sketcher)
    forest = connected_components(
        _find_pivot_links(shingle_buckets, nodes, rows, sketcher).union(forest)
    )

    rebucketed = _find_multi_component_buckets(
        shingle_buckets, forest, tile_nodes
    ).members
    is_small = F.col("load") <= tile_nodes // 4 + 1
    still_oversized = oversized.join(rebucketed.filter(~is_small), "node", "semi")
    members = union_by_name(
        band_members.filter("height = 1"), still_oversized, rebucketed.filter(is_small)
    )
    return (
        _find_multi_component_buckets(
            members.selectExpr("crowd AS bucket", "node"), forest, tile_nodes
        ),
        forest,
    )


def _doubtful_links(
    buckets: _CandidateGroups, nodes: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Return unverified links spanning all plausible cross-component pairs in each bucket."""
    sketched = buckets.members.join(
        nodes.select("node", "n_shingles", "sketch"), "node"
    )
    return _apply_per_tile(sketched, buckets.n_pools, partial(_screen_tiles, sketcher))


def _verify_uncertain_links(
    candidate_forest: DataFrame,
    forest: DataFrame,
    nodes: DataFrame,
    rows: DataFrame,
    sketcher: Sketcher,
    tile_nodes: int,
) -> DataFrame:
    """Return the verified cross-component links within each tree of ``candidate_forest``."""
    candidates = candidate_forest.union(
        candidate_forest.select("parent", "parent").distinct()
    ).toDF("node", "crowd")
    weight_expr = f"1 + n_shingles div {_SHINGLES_PER_NODE} AS weight"
    weighted_nodes = nodes.selectExpr(
        "node", "row_key", "n_shingles", "sketch", weight_expr
    )
    groups = _with_component(candidates.join(weighted_nodes, "node"), forest)
    members, n_pools, _ = _find_multi_component_groups(groups, tile_nodes)
    return _apply_per_tile(
        _join_texts(members, rows), n_pools, partial(_verify_tiles, sketcher)
    )


def _with_component(df: DataFrame, forest: DataFrame) -> DataFrame:
    labelled = df.join(forest, "node", "left")
    return labelled.withColumn("component", F.coalesce("parent", "node")).drop("parent")


def _join_texts(wanted: DataFrame, rows: DataFrame) -> DataFrame:
    joined = lookup_join(rows, write_scratch_table(wanted), ["row_key"])
    return joined.drop("row_key").dropDuplicates(["node"])


def _find_multi_component_groups(
    members: DataFrame, tile_nodes: int
) -> _CandidateGroups:
    """Return the members and grid dimensions of each group (``crowd``) with several components.

    In any cross-component pair, at least one node is outside the group's largest (``main``)
    component. Those nodes form the rows of the grid, and all members form its columns. Most tiles
    are tiny, so they are batched into pools about the size of a full tile.
    """
    members = write_scratch_table(members)
    component_weights = members.groupBy("crowd", "component").agg(
        *named(weight="sum(weight)")
    )
    grid_aggs = named(
        main="max_by(component, weight)",
        height=f"ceil((sum(weight) - max(weight)) / {tile_nodes})",
        width=f"ceil(sum(weight) / {tile_nodes})",
        load="sum(weight)",
    )
    grids = write_scratch_table(
        component_weights.groupBy("crowd").agg(*grid_aggs).filter("height > 0")
    )
    total_load, max_height = (
        grids.selectExpr("sum(load * height)", "max(height)").fillna(0).first()
    )
    n_pools = max(
        total_load // tile_nodes, get_shuffle_partitions(members.sparkSession)
    )
    return _CandidateGroups(members.join(grids, "crowd"), n_pools, max_height)


def _apply_per_tile(members: DataFrame, n_pools: int, kernel: _Kernel) -> DataFrame:
    """Replicate members to the tiles in their row and column; return the links ``kernel`` finds."""

    def find_links(table: pa.Table) -> pa.Table:
        pool = pa.concat_batches(table.sort_by("tile").to_batches())
        nodes = pool["node"].to_numpy()
        edges = np.unique(np.stack([nodes, nodes[kernel(pool)]]), axis=1)
        return pa.table(list(edges[:, edges[0] != edges[1]]), names=["node", "partner"])

    grid_coords = named(
        own_row="if(component = main, -1, pmod(xxhash64(node), height))",
        own_column="pmod(xxhash64(node), width)",
    )
    column_tiles = "transform(sequence(0, height - 1), r -> struct(r, own_column AS c))"
    row_tiles = "transform(sequence(0, width - 1), c -> struct(own_row AS r, c))"
    tiles_expr = f"inline(if(own_row < 0, {column_tiles}, array_union({column_tiles}, {row_tiles})))"
    tile_cols = named(
        tile="xxhash64(crowd, r, c)",
        pool=f"int((pmod(xxhash64(crowd), {n_pools}) + r * width + c) % {n_pools})",
        in_row="r = own_row",
        in_column="c = own_column",
        # Rank the main component lowest so that each pair is compared in one direction only.
        rank="if(own_row < 0, -1, component)",
    )
    passthrough_cols = members.drop(
        "crowd", "weight", "main", "height", "width", "load"
    ).columns
    tiled = (
        members.select("*", *grid_coords)
        .selectExpr("*", tiles_expr)
        .select(*passthrough_cols, *tile_cols)
    )
    pools = tiled.repartitionById(get_shuffle_partitions(members.sparkSession), "pool")
    return pools.groupBy("pool").applyInArrow(find_links, _LINKS_SCHEMA)


def _find_candidate_pairs(sketcher: Sketcher, pool: pa.RecordBatch) -> np.ndarray:
    """Return (2, n) indices of same-tile, cross-component pairs passing size and sketch filters."""
    rows = np.flatnonzero(pool["in_row"])
    columns = np.flatnonzero(pool["in_column"])
    tiles, ranks, sizes = (
        pool[name].to_numpy() for name in ("tile", "rank", "n_shingles")
    )
    tile_starts, tile_ends = (
        np.searchsorted(tiles[columns], tiles[rows], side) for side in ("left", "right")
    )
    sketches = list_column_to_matrix(pool["sketch"])
    candidates = [np.empty((2, 0), np.int64)]
    for start, stop in split_by_size(tile_ends - tile_starts, _PAIRS_PER_STEP):
        counts = tile_ends[start:stop] - tile_starts[start:stop]
        column_indices = np.repeat(tile_starts[start:stop], counts) + segment_positions(
            sizes_to_offsets(counts)
        )
        pairs = np.stack([np.repeat(rows[start:stop], counts), columns[column_indices]])
        pairs = pairs[:, ranks[pairs[0]] > ranks[pairs[1]]]
        size_ratios = np.minimum(*sizes[pairs]) / np.maximum(*sizes[pairs])
        pairs = pairs[:, size_ratios >= sketcher.threshold]
        distances = sketcher.distances(*sketches.take(pairs, axis=0))
        candidates.append(pairs[:, distances <= sketcher.max_distance])
    return np.concatenate(candidates, axis=1)


def _screen_tiles(sketcher: Sketcher, pool: pa.RecordBatch) -> np.ndarray:
    """Return each row's component root in the graph of candidate pairs."""
    return label_local_components(_find_candidate_pairs(sketcher, pool), len(pool))


def _verify_tiles(sketcher: Sketcher, pool: pa.RecordBatch) -> np.ndarray:
    """Return each row's root after merging the known components along verified candidate pairs."""
    shingles, offsets = sketcher.shingle_sets(pool["text"])
    shingle_sets = pa.LargeListArray.from_arrays(
        offsets, pa.array(shingles).dictionary_encode().indices
    )
    sizes = np.diff(offsets)
    last_seen_in = np.full(len(shingles), -1, np.int32)
    _, first_indices, components = np.unique(
        pool["component"], return_index=True, return_inverse=True
    )
    roots = first_indices[components]
    pairs = _find_candidate_pairs(sketcher, pool)

    source_nodes, starts = np.unique(pairs[0], return_index=True)
    for node, partners in zip(source_nodes, np.split(pairs[1], starts[1:])):
        partners = partners[roots[partners] != roots[node]]
        last_seen_in[shingle_sets[node].values] = node
        partner_sets = shingle_sets.take(partners)
        n_shared = segment_sums(
            last_seen_in[partner_sets.flatten()] == node,
            partner_sets.offsets.to_numpy(),
        )
        linked = partners[
            n_shared / (sizes[node] + sizes[partners] - n_shared) >= sketcher.threshold
        ]
        roots[np.isin(roots, roots[linked])] = roots[node]
    return roots
