"""Build checksum manifests of dataset files and verify a copy against its original."""

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelward.sources.folders import (
    exists,
    compute_file_checksum,
    is_folder,
    scan_files,
)
from modelward.sources.sinks import replace_folder
from modelward.sources.storage import Location, list_files_distributed, resolve_location
from modelward.sources.tables import InputError

_MANIFEST_JSON_SCHEMA = "map<string, struct<sha256: string, bytes: bigint>>"


def compute_checksums(files: DataFrame) -> DataFrame:
    """Replace each file's ``payload`` with its ``n_bytes`` and ``sha256``."""
    checksum_cols = {
        "n_bytes": F.expr("bigint(length(payload))"),
        "sha256": F.sha2("payload", 256),
    }
    return files.withColumns(checksum_cols).drop("payload")


def file_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_path, n_bytes, sha256`` for all files under a folder, even empty or hidden.

    Executors list the files and hash each as a stream, so there is no limit on file count or size.
    """
    if (location := resolve_location(spark, path)) is None:
        return _build_manifest_via_hadoop(spark, path)
    listing = list_files_distributed(spark, location)
    schema = "file_path string, n_bytes bigint, sha256 string"
    return listing.dealt(whole=True).mapInArrow(
        partial(_checksum_files, listing.folder), schema
    )


def _checksum_files(
    folder: Location, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def hash_file(file_path: str) -> tuple[int, str]:
        n_bytes, digest = 0, hashlib.sha256()
        for chunk in folder.chunks(file_path):
            digest.update(chunk)
            n_bytes += len(chunk)
        return n_bytes, digest.hexdigest()

    for paths in (batch["file_path"] for batch in batches if len(batch)):
        sizes, digests = zip(*map(hash_file, paths.to_pylist()))
        yield pa.record_batch({"file_path": paths, "n_bytes": sizes, "sha256": digests})


def _build_manifest_via_hadoop(spark: SparkSession, path: str) -> DataFrame:
    """Build a manifest for storage that tasks cannot open directly.

    Spark reads whole files, and the driver hashes the ones that Spark skips.
    """
    files, skipped_files = scan_files(spark, path)
    manifest = compute_checksums(files)
    skipped_rows = [
        (file.file_path, file.n_bytes, compute_file_checksum(spark, file))
        for file in skipped_files
    ]
    return (
        manifest.union(spark.createDataFrame(skipped_rows, manifest.schema))
        if skipped_rows
        else manifest
    )


def write_manifest(manifest: DataFrame, path: str) -> None:
    """Write a manifest as JSON Lines, each line mapping a path to its ``sha256`` and ``bytes``."""
    entry_sql = "to_json(map(file_path, struct(sha256, n_bytes AS bytes)))"
    replace_folder(manifest.selectExpr(entry_sql), path, "text")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_manifest``, or a JSON file with all entries in one object."""
    if not exists(spark, path):
        raise InputError(f"there is no manifest at {path}")
    json_df = spark.read.text(path, wholetext=not is_folder(spark, path))
    entries = json_df.select(
        F.explode(F.from_json("value", _MANIFEST_JSON_SCHEMA, {"mode": "FAILFAST"}))
    )
    return entries.selectExpr(
        "key AS file_path", "value.bytes AS n_bytes", "value.sha256"
    )


def verify_folder(spark: SparkSession, path: str, manifest_path: str) -> DataFrame:
    """Return ``compare_manifests`` rows for a folder's missing, unexpected and modified files."""
    comparison_df = compare_manifests(
        read_manifest(spark, manifest_path), file_manifest(spark, path)
    )
    return comparison_df.filter("status != 'ok'")


def compare_manifests(
    origin: DataFrame, mirror: DataFrame, on: Sequence[str] = ("file_path",)
) -> DataFrame:
    """Return ``origin_bytes``, ``mirror_bytes`` and ``status`` for each path in either manifest."""
    status_sql = """CASE
        WHEN mirror_bytes IS NULL THEN 'missing'
        WHEN origin_bytes IS NULL THEN 'unexpected'
        WHEN origin_bytes != mirror_bytes THEN 'size_differs'
        WHEN NOT expected <=> found THEN 'content_differs'
        ELSE 'ok'
    END AS status"""
    origin = origin.selectExpr(*on, "n_bytes AS origin_bytes", "sha256 AS expected")
    mirror = mirror.selectExpr(*on, "n_bytes AS mirror_bytes", "sha256 AS found")
    joined_df = origin.join(mirror, list(on), "full")
    return joined_df.selectExpr(*on, "origin_bytes", "mirror_bytes", status_sql)
