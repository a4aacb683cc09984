"""Read .npy embedding matrices from files of any size or from shards stored as table rows."""

import io
import tokenize
from collections.abc import Iterator
from functools import partial
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib import format as npy_format
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from modelward.functions.matrices import matrix_to_list_column
from modelward.functions.vectors import EMBEDDING_DIM
from modelward.operators.joins import lookup_join
from modelward.operators.ordering import running_totals
from modelward.sources.folders import read_files
from modelward.sources.storage import Location, list_files_distributed, resolve_location
from modelward.workspace import (
    block_bytes,
    checkpoint,
    checkpoint_measuring,
    scratch_scope,
)

# NumPy's maximum header size of 10,000 bytes, plus the 12-byte preamble.
_HEADER_BYTES = 10012
_ROWS_PER_BATCH = 8192
_MIN_ROWS_PER_TASK = 2048
# NumPy type codes for the dtypes allowed in an ingested shard, and for all real-valued dtypes.
_SHARD_TYPES = "fd"
_REAL_TYPES = np.typecodes["AllInteger"] + "efd"
_SHARD_METADATA_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "n_rows": pa.int64(),
        "width": pa.int64(),
        "dtype": pa.string(),
        "offset": pa.int64(),
        "order": pa.string(),
        "reason": pa.string(),
    }
)


class DecodedShards(NamedTuple):
    """Decoded vectors and the shards that failed validation.

    ``vectors`` has columns ``vec_id, file_id, row_no, embedding``.
    ``rejected`` has columns ``file_id, file_path, reason``.
    """

    vectors: DataFrame
    rejected: DataFrame


class _NpyHeader(NamedTuple):
    shape: tuple[int, int]
    dtype: np.dtype
    offset: int
    order: str


def decode_shards(files: DataFrame, width: int = EMBEDDING_DIM) -> DecodedShards:
    """Decode valid ``file_id, file_path, payload`` shards, assigning 1-based ids in path order.

    Headers are validated first and determine each shard's id offset, so vectors are decoded in
    their file's partition and never sorted. File contents are never executed or unpickled.
    """

    def validate_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            headers_and_sizes = zip(
                batch["head"].to_pylist(), batch["n_bytes"].to_pylist()
            )
            results = [
                _validate_header(header, n_bytes, width)
                for header, n_bytes in headers_and_sizes
            ]
            yield (
                batch.select(["file_id", "file_path"])
                .append_column(
                    "n_rows", pa.array([n_rows for n_rows, _ in results], pa.int64())
                )
                .append_column(
                    "reason", pa.array([reason for _, reason in results], pa.string())
                )
            )

    def decode_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            payload = shard["payload"]
            matrix = np.ndarray(
                buffer=payload, **_parse_header(payload, len(payload), width)._asdict()
            )
            for row_numbers, vectors in _iter_float32_batches(matrix):
                yield pa.record_batch(
                    {
                        "vec_id": shard["n_rows_before"] + row_numbers,
                        "file_id": np.full(len(vectors), shard["file_id"]),
                        "row_no": row_numbers,
                        "embedding": vectors,
                    }
                )

    header_sql = f"substring(payload, 1, {_HEADER_BYTES}) AS head"
    headers = checkpoint(
        files.selectExpr(
            "file_id", "file_path", header_sql, "length(payload) AS n_bytes"
        ).mapInArrow(
            validate_headers,
            "file_id bigint, file_path string, n_rows bigint, reason string",
        )
    )
    shard_offsets = running_totals(
        headers.where("n_rows > 0"), [], ["file_path", "file_id"], ["n_rows"]
    )
    id_offsets = checkpoint(shard_offsets.select("file_id", "n_rows_before"))
    vectors = lookup_join(
        files.select("file_id", "payload"), id_offsets, ["file_id"]
    ).mapInArrow(
        decode_payloads,
        "vec_id bigint, file_id bigint, row_no bigint, embedding array<float>",
    )
    return DecodedShards(vectors, headers.where("reason IS NOT NULL").drop("n_rows"))


def read_embeddings(
    spark: SparkSession, path: str, width: int | None = EMBEDDING_DIM
) -> DataFrame:
    """Read ``id, embedding`` from a .npy file or a folder of shards; ids are 1-based row positions.

    Tasks read row ranges directly from the files, so a matrix can be any size, row-major or
    column-major. Any real-valued dtype, including float16, is accepted and cast to float32.
    ``width=None`` accepts any width as long as all shards match. An invalid shard raises an error,
    because skipping it would shift the ids of all later rows.
    """
    if (location := resolve_location(spark, path)) is None:
        return _read_whole_files(spark, path, width or EMBEDDING_DIM)
    with scratch_scope() as keep:
        listing = list_files_distributed(spark, location)
        files = listing.dealt(whole=False)
        if listing.folder == location:
            files = files.where("endswith(file_path, '.npy')")
        inspect_files = partial(_inspect_files, listing.folder, width)
        shards, stats = checkpoint_measuring(
            files.mapInArrow(inspect_files, from_arrow_schema(_SHARD_METADATA_SCHEMA)),
            n_rows="coalesce(sum(n_rows), 0)",
            widths="array(min(width), max(width))",
            bad="min(if(reason IS NULL, NULL, array(file_path, reason)))",
        )
        if stats.bad:
            raise ValueError(f"{stats.bad[0]} in {path} is unusable: {stats.bad[1]}")
        if stats.widths[0] != stats.widths[1]:
            raise ValueError(f"the matrices in {path} are not equally wide")

        rows_per_block = max(block_bytes(spark) // (4 * (stats.widths[0] or 1)), 1)
        rows_per_core = -(-stats.n_rows // spark.sparkContext.defaultParallelism)
        step = min(rows_per_block, max(rows_per_core, _MIN_ROWS_PER_TASK))
        shard_offsets = running_totals(
            shards.where("n_rows > 0"), [], ["file_path"], ["n_rows"]
        )
        ranges = shard_offsets.selectExpr(
            "*", f"explode(sequence(0L, n_rows - 1, {step}L)) AS start"
        )
        # Pack small shards into one partition and split large shards across several.
        partition_id = F.expr(f"int((n_rows_before + start) div {step})")
        ranges = keep(
            checkpoint(
                ranges.repartitionById(-(-stats.n_rows // step) or 1, partition_id)
            )
        )
    read_ranges = partial(_read_ranges, listing.folder, step)
    return ranges.mapInArrow(read_ranges, "id bigint, embedding array<float>")


def _inspect_files(
    folder: Location, width: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def read_metadata(file_path: str, n_bytes: int) -> dict:
        with folder.open(file_path) as file:
            header = file.read(_HEADER_BYTES)
        try:
            (n_rows, shard_width), dtype, offset, order = _parse_header(
                header, n_bytes, width, _REAL_TYPES
            )
        except ValueError as error:
            return {"file_path": file_path, "reason": str(error)}
        return dict(
            zip(
                _SHARD_METADATA_SCHEMA.names,
                (file_path, n_rows, shard_width, dtype.str, offset, order),
            )
        )

    for batch in batches:
        shards = [read_metadata(**file) for file in batch.to_pylist()]
        yield pa.RecordBatch.from_pylist(shards, _SHARD_METADATA_SCHEMA)


def _read_ranges(
    folder: Location, step: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in (
        SimpleNamespace(**row) for batch in batches for row in batch.to_pylist()
    ):
        dtype = np.dtype(shard.dtype)
        n_rows = min(step, shard.n_rows - shard.start)
        # A row range is contiguous in a row-major file; column-major needs one read per column.
        if shard.order == "C":
            starts, length = [shard.start * shard.width], n_rows * shard.width
        else:
            starts, length = (
                range(shard.start, shard.n_rows * shard.width, shard.n_rows),
                n_rows,
            )
        with folder.open(shard.file_path) as file:
            itemsize = dtype.itemsize
            data = b"".join(
                file.read_at(length * itemsize, shard.offset + start * itemsize)
                for start in starts
            )
        if len(data) < n_rows * shard.width * itemsize:
            raise OSError(
                f"{shard.file_path} was cut short after its header had been read"
            )
        matrix = np.ndarray((n_rows, shard.width), dtype, data, order=shard.order)
        for row_numbers, vectors in _iter_float32_batches(matrix):
            ids = shard.n_rows_before + shard.start + row_numbers
            yield pa.record_batch({"id": ids, "embedding": vectors})


def _iter_float32_batches(matrix: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield batches of 1-based row numbers and their vectors as a float32 Arrow list column."""
    for start in range(0, len(matrix), _ROWS_PER_BATCH):
        with np.errstate(over="ignore"):
            vectors = matrix[start : start + _ROWS_PER_BATCH].astype(
                np.float32, order="C"
            )
        yield start + 1 + np.arange(len(vectors)), matrix_to_list_column(vectors)


def _read_whole_files(spark: SparkSession, path: str, width: int) -> DataFrame:
    """Read embeddings from storage that tasks cannot open directly; shards must be under 2 GB."""
    files = read_files(spark, path, "*.npy").withColumn(
        "file_id", F.xxhash64("file_path")
    )
    shards = decode_shards(files, width)
    if rejected := shards.rejected.take(1):
        raise ValueError(
            f"{rejected[0].file_path} in {path} is unusable: {rejected[0].reason}"
        )
    return shards.vectors.selectExpr("vec_id AS id", "embedding")


def _validate_header(header: bytes, n_bytes: int, width: int) -> tuple[int, str | None]:
    try:
        return _parse_header(header, n_bytes, width).shape[0], None
    except ValueError as error:
        return 0, str(error)


def _parse_header(
    header: bytes, n_bytes: int, width: int | None, allowed_types: str = _SHARD_TYPES
) -> _NpyHeader:
    stream = io.BytesIO(header)
    readers = {(1, 0): npy_format.read_array_header_1_0}
    readers[2, 0] = readers[3, 0] = npy_format.read_array_header_2_0
    try:
        shape, column_major, dtype = readers[npy_format.read_magic(stream)](stream)
    except (
        ValueError,
        LookupError,
        TypeError,
        SyntaxError,
        tokenize.TokenError,
    ) as error:
        raise ValueError("no readable .npy header") from error
    if dtype.char not in allowed_types:
        raise ValueError(f"holds {dtype}, not float32 or float64")
    if len(shape) != 2 or min(shape) < 0 or width not in (None, shape[1]):
        raise ValueError(f"has shape {shape}, not {width or 'rows and'} columns")
    if n_bytes < stream.tell() + shape[0] * shape[1] * dtype.itemsize:
        raise ValueError("cut short")
    return _NpyHeader(shape, dtype, stream.tell(), "F" if column_major else "C")
