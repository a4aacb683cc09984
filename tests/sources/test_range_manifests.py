"""Test byte-range checksums against hashlib, and their use in locating corrupted ranges."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelward.plans.releases import folder_range_manifest, verify_folder_ranges
from modelward.sources.range_manifests import (
    compute_range_checksums,
    build_range_manifest,
)

RANDOM_BYTES = np.random.default_rng(0).bytes(10_000)
FILES = {
    "large.bin": RANDOM_BYTES,
    "deep/even.gz": RANDOM_BYTES[:2048],
    ".hidden": b"x",
    "_empty": b"",
}


def write_test_files(folder, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def reference_range_manifest(range_size: int) -> list[tuple]:
    chunks = {
        (name, start): content[start : start + range_size]
        for name, content in FILES.items()
        for start in range(0, len(content) or 1, range_size)
    }
    return sorted(
        (*key, len(chunk), hashlib.sha256(chunk).hexdigest())
        for key, chunk in chunks.items()
    )


def test_checksums_single_file_in_parallel(spark, tmp_path):
    manifest_df = build_range_manifest(spark, write_test_files(tmp_path, FILES), 1024)
    rows = manifest_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row[:-1] for row in rows) == reference_range_manifest(1024)
    assert len({row.task for row in rows if row.file_path == "large.bin"}) > 1


@pytest.mark.parametrize("step", [1024, 2**40])
def test_table_payloads_use_same_ranges_as_files_on_disk(spark, step):
    files_df = spark.createDataFrame(
        list(FILES.items()), "file_path string, payload binary"
    )
    assert sorted(
        compute_range_checksums(files_df, step).collect()
    ) == reference_range_manifest(step)
    with pytest.raises(ValueError, match="at least one byte"):
        compute_range_checksums(files_df, 0)


def test_refetching_corrupted_ranges_repairs_copy(spark, tmp_path):
    # Simulate corruption: a flipped bit, a truncated file, an extended file, a missing file and an extra file.
    corrupted_files = {
        "large.bin": RANDOM_BYTES[:1500]
        + bytes([RANDOM_BYTES[1500] ^ 1])
        + RANDOM_BYTES[1501:9000],
        "deep/even.gz": RANDOM_BYTES[:2050],
        ".hidden": b"x",
        "stray": b"abc",
    }
    folder_range_manifest(
        spark, write_test_files(tmp_path / "original", FILES), f"{tmp_path}/sums", 1024
    )
    folders = (
        write_test_files(tmp_path / "copy", corrupted_files),
        f"{tmp_path}/out",
        f"{tmp_path}/sums",
    )
    assert sorted(verify_folder_ranges(spark, *folders).collect()) == [
        (".hidden", 1, 1, 1, 0, 0),
        ("_empty", 0, None, 1, 1, 0),
        ("deep/even.gz", 2048, 2050, 3, 1, 0),
        ("large.bin", 10_000, 9000, 10, 3, 1024 + 10_000 - 8192),
        ("stray", None, 3, 1, 1, 0),
    ]
    repaired_files = {
        name: bytearray(corrupted_files.get(name, b"")[: len(FILES[name])])
        for name in FILES
    }
    refetch_df = spark.read.parquet(f"{tmp_path}/out/damaged_ranges").filter(
        "origin_bytes IS NOT NULL"
    )
    for name, start, n_bytes, *_ in sorted(refetch_df.collect()):
        repaired_files[name][start : start + n_bytes] = FILES[name][
            start : start + n_bytes
        ]
    assert repaired_files == FILES


def test_unchanged_directory_reports_no_corruption(spark, tmp_path):
    assert verify_folder_ranges(spark, str(tmp_path)).collect() == []
    report_df = verify_folder_ranges(spark, write_test_files(tmp_path, FILES))
    assert dict(report_df.select("file_path", "n_damaged").collect()) == dict.fromkeys(
        FILES, 0
    )
