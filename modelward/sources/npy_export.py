"""Write a table of embeddings in .npy format, as a single matrix or as shards."""

import io
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.lib import format as npy_format
from pyspark.sql import DataFrame

from modelward.functions.matrices import list_column_to_matrix
from modelward.functions.sql import quoted
from modelward.functions.vectors import EMBEDDING_DIM
from modelward.operators.joins import lookup_join, checkpoint_with_size
from modelward.operators.ordering import with_global_row_number, with_position
from modelward.sources.folders import move_file, list_part_files
from modelward.sources.sinks import replace_folder, write_csv
from modelward.sources.storage import resolve_output_location, write_single_file
from modelward.workspace import block_bytes, checkpoint


def write_matrix(
    vectors: DataFrame, order_by: Sequence[str], path: str, width: int = EMBEDDING_DIM
) -> DataFrame:
    """Write valid vectors, sorted by ``order_by``, to a single float32 .npy file of any size.

    Returns the remaining columns plus a 1-based row number as ``id``, matching the id assigned by
    ``read_embeddings``. The vectors are shuffled once and written in parallel.
    """
    target = resolve_output_location(vectors.sparkSession, path)
    numbered_df, n_rows = with_global_row_number(vectors, order_by, "id")
    header_buffer = io.BytesIO()
    header_fields = {"descr": "<f4", "fortran_order": False, "shape": (n_rows, width)}
    npy_format.write_array_header_1_0(header_buffer, header_fields)
    header = header_buffer.getvalue()

    def encode(batch: pa.RecordBatch) -> tuple[int, bytes]:
        offset = len(header) + 4 * width * (batch["id"][0].as_py() - 1)
        return (
            offset,
            list_column_to_matrix(batch["embedding"])
            .astype("<f4", copy=False)
            .tobytes(),
        )

    n_bytes = len(header) + 4 * width * n_rows
    write_single_file(
        numbered_df.select("id", "embedding"), encode, header, n_bytes, target
    )
    return numbered_df.drop("embedding")


def write_embeddings(
    vectors: DataFrame,
    id_col: str,
    path: str,
    ids_path: str,
    width: int = EMBEDDING_DIM,
) -> DataFrame:
    """Write valid vectors as float32 matrices sorted by id, one shard per task.

    The mapping from ``row_no`` to id is written as CSV to ``ids_path`` and returned. Row numbers
    are 1-based and continue across shards, as in ``read_embeddings``. Spark has no raw binary
    writer, so each shard is written as one text line; .npy readers ignore the trailing newline.
    """
    spark = vectors.sparkSession
    # Checkpoint first: ranking scans its input twice, which would rerun any filter on the vectors.
    row_index_df = with_position(checkpoint(vectors.select(id_col)), [], [id_col])
    row_index_df = checkpoint_with_size(
        row_index_df.selectExpr("position + 1 AS row_no", quoted(id_col))
    )
    ids_df = write_csv(row_index_df, ids_path, order_by=["row_no"])
    rows_per_shard = max(block_bytes(spark) // (4 * width), 1)
    n_shards = max(-(-row_index_df.count() // rows_per_shard), 1)
    sharded_df = lookup_join(vectors, row_index_df, [id_col]).selectExpr(
        f"int((row_no - 1) div {rows_per_shard}) AS shard", "row_no", "embedding"
    )
    by_shard = sharded_df.repartitionById(n_shards, "shard").groupBy("shard")
    encoded_df = by_shard.applyInArrow(_encode_shard, "npy binary")
    replace_folder(
        encoded_df.selectExpr("string(npy)"), path, "text", compression="none"
    )
    for index, part_file in enumerate(list_part_files(spark, path)):
        move_file(spark, part_file.location, f"{path}/part-{index:08d}.npy")
    return ids_df


def _encode_shard(shard: pa.Table) -> pa.Table:
    buffer = io.BytesIO()
    np.save(
        buffer,
        list_column_to_matrix(shard.sort_by("row_no")["embedding"].combine_chunks()),
    )
    return pa.table({"npy": [buffer.getvalue()]})
