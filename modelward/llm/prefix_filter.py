"""Prefix filtering: bucket each pair of similar shingle sets by its rarest shared shingle.

All shingles are sorted in one global order, rarest first. The overlap of two sets is bounded by the
length of either set's suffix from their first shared shingle (Xiao, Wang, Lin and Yu, 2008). So
only a short prefix of each set can start a large enough overlap, and the prefix is shorter still
for the smaller set of the pair. Boilerplate shared by many texts sorts last, so it creates no
bucket unless some text consists almost entirely of it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from modelward.functions.matrices import blocks_of
from modelward.functions.sql import literal, named
from modelward.llm.odd_sketch import Sketcher
from modelward.llm.tokens import CHUNK_BYTES
from modelward.operators.joins import lookup_join
from modelward.workspace import scratch_scope, write_scratch_table


def build_rare_shingle_buckets(texts: DataFrame, sketcher: Sketcher) -> DataFrame:
    """Return ``bucket, node, pivot`` for a table of ``node, text``.

    Any two similar nodes share a bucket. The pivot is the smallest set that could be the smaller
    one of a pair, and so the most likely match for all the others. Buckets with the same nodes are
    deduplicated.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks_of(batches, CHUNK_BYTES):
            shingles, offsets = sketcher.shingle_sets(block["text"])
            sizes = np.diff(offsets)
            node_columns = np.repeat([block["node"].to_numpy(), sizes], sizes, axis=1)
            yield pa.record_batch(
                [*node_columns, shingles.view(np.int64)], ["node", "size", "shingle"]
            )

    def min_overlap_sql(other_size: str) -> str:
        # The tolerance stops rounding errors from excluding a pair exactly at the threshold.
        overlap_ratio = sketcher.threshold / (1 + sketcher.threshold) * (1 - 1e-12)
        return f"n_left >= {literal(overlap_ratio)} * (size + {other_size})"

    with scratch_scope() as keep:
        schema = "node bigint, size bigint, shingle bigint"
        postings = write_scratch_table(
            texts.select("node", "text").mapInArrow(explode_shingles, schema)
        )
        shared_shingles = write_scratch_table(
            postings.groupBy("shingle").count().filter("count > 1")
        )
        suffix_length = "row_number() OVER (PARTITION BY node ORDER BY count DESC, shingle DESC) AS n_left"
        ranked = lookup_join(postings, shared_shingles, ["shingle"]).selectExpr(
            *postings.columns, suffix_length
        )
        prefixes = write_scratch_table(
            ranked.filter(min_overlap_sql(f"{literal(sketcher.threshold)} * size"))
        )

        pivot_candidates = prefixes.filter(min_overlap_sql("size")).groupBy("shingle")
        pivots = write_scratch_table(
            pivot_candidates.agg(*named(pivot="min(struct(size, node))"))
        )
        members = lookup_join(prefixes, pivots, ["shingle"]).filter(
            min_overlap_sql("pivot.size")
        )
        members = write_scratch_table(
            members.selectExpr("shingle", "node", "pivot.node AS pivot")
        )
        bucket_aggs = named(bucket="bit_xor(xxhash64(node))", n_nodes="count(*)")
        buckets = write_scratch_table(
            members.groupBy("shingle").agg(*bucket_aggs).filter("n_nodes > 1")
        )
        grouped_members = lookup_join(members, buckets, ["shingle"]).groupBy(
            "bucket", "node"
        )
        return keep(
            write_scratch_table(grouped_members.agg(*named(pivot="min(pivot)")))
        )
