"""Byte-range checksums for verifying a file in parallel and locating corruption.

A whole-file SHA-256 is sequential, so hashing a terabyte occupies a single task for an hour, and a
mismatch does not show which bytes differ. A range manifest instead has one row per ``range_bytes``
of a file: ``file_path, start, n_bytes, sha256``. An empty file has a single zero-length range.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from modelward.sources.folders import read_files
from modelward.sources.manifests import compare_manifests
from modelward.sources.storage import (
    CHUNK_BYTES,
    Location,
    list_files_distributed,
    resolve_location,
)
from modelward.workspace import checkpoint, scratch_scope

RANGE_BYTES = 64 << 20


def compute_range_checksums(
    files: DataFrame, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Explode each file's ``payload`` into one checksum row per range, without copying it."""
    slice_expr = f"substring(payload, int(start) + 1, {min(range_bytes, 2**31 - 1):d})"
    size_expr = f"least(length(payload) - start, {range_bytes:d})"
    entry_expr = f"struct(start AS start, {size_expr} AS n_bytes, sha2({slice_expr}, 256) AS sha256)"
    offsets_expr = _starts("length(payload)", range_bytes)
    return files.selectExpr(
        "* EXCEPT (payload)",
        f"inline(transform({offsets_expr}, start -> {entry_expr}))",
    )


def build_range_manifest(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Checksum every file at or under a path by byte range, balancing the ranges across tasks."""
    offsets_expr = _starts("n_bytes", range_bytes)
    if (location := resolve_location(spark, path)) is None:
        return compute_range_checksums(
            read_files(spark, path).drop("n_bytes"), range_bytes
        )
    with scratch_scope() as retain:
        listing = list_files_distributed(spark, location)
        offsets_df = listing.files.selectExpr("*", f"explode({offsets_expr}) AS start")
        size_expr = f"least(n_bytes - start, {range_bytes:d}) AS n_bytes"
        ranges_df = retain(
            checkpoint(offsets_df.selectExpr("file_path", "start", size_expr))
        )
    n_ranges = listing.n_files + listing.n_bytes // range_bytes
    repartitioned_df = listing._replace(files=ranges_df, n_files=n_ranges).dealt(
        whole=True
    )
    schema = "file_path string, start bigint, n_bytes bigint, sha256 string"
    return repartitioned_df.mapInArrow(
        partial(_checksum_ranges, listing.folder), schema
    )


def compare_ranges(origin: DataFrame, mirror: DataFrame) -> DataFrame:
    """Run ``compare_manifests`` per range on two manifests built with the same range size.

    To repair a mirror, fetch the ranges that are not 'ok' and have ``origin_bytes``.
    """
    return compare_manifests(origin, mirror, on=["file_path", "start"])


def _starts(size_expr: str, range_bytes: int) -> str:
    if range_bytes < 1:
        raise ValueError(f"a range must hold at least one byte, not {range_bytes}")
    return f"sequence(0L, greatest({size_expr} - 1L, 0L), {range_bytes:d}L)"


def _checksum_ranges(
    folder: Location, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def hash_range(file_path: str, start: int, n_bytes: int) -> str:
        hasher, end = hashlib.sha256(), start + n_bytes
        with folder.open(file_path) as file:
            while start < end:
                if not (chunk := file.read_at(min(CHUNK_BYTES, end - start), start)):
                    raise OSError(f"{file_path} was cut short after it had been listed")
                hasher.update(chunk)
                start += len(chunk)
        return hasher.hexdigest()

    for batch in filter(len, batches):
        yield batch.append_column(
            "sha256", pa.array(hash_range(**row) for row in batch.to_pylist())
        )
