"""Test distributed file listing, splitting, checksumming and writing against NumPy and hashlib."""

import csv
import hashlib
import io
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from modelward.functions.matrices import matrix_to_list_column
from modelward.sources import folders, storage
from modelward.sources.manifests import file_manifest
from modelward.sources.npy import read_embeddings
from modelward.sources.npy_export import write_matrix
from modelward.sources.sinks import write_csv_file
from tests.support.datasets import to_npy_bytes


def as_matrix(vectors_df) -> np.ndarray:
    ids, rows = zip(*sorted(vectors_df.select("id", "embedding").collect()))
    assert ids == tuple(range(1, len(ids) + 1))
    return np.float32(rows)


def reference_manifest(folder) -> list[tuple]:
    files = {
        str(f.relative_to(folder)): f.read_bytes()
        for f in folder.rglob("*")
        if f.is_file()
    }
    return sorted(
        (path, len(raw), hashlib.sha256(raw).hexdigest()) for path, raw in files.items()
    )


@pytest.mark.parametrize(
    "dtype, order",
    [("<f4", "C"), ("<f4", "F"), (">f8", "C"), ("<f8", "F"), ("<f2", "C"), ("i1", "F")],
)
def test_reads_single_npy_file_in_parallel(cramped, tmp_path, dtype, order):
    matrix = np.random.default_rng(0).normal(size=(1000, 24)).astype(dtype, order=order)
    (tmp_path / "one matrix").write_bytes(to_npy_bytes(matrix, (2, 0)) + b"ignored")
    vectors_df = read_embeddings(cramped, f"{tmp_path}/one matrix", width=None)
    np.testing.assert_array_equal(as_matrix(vectors_df), np.float32(matrix))
    assert vectors_df.select(F.spark_partition_id()).distinct().count() == 6


def test_small_shards_share_partitions_and_get_consecutive_ids(cramped, tmp_path):
    matrix = np.float32(np.arange(24 * 700).reshape(-1, 24))
    for shard_id, shard in enumerate(np.split(matrix, [0, 1, 2, 3, 3, 400, 401, 570])):
        np.save(
            tmp_path / f"{shard_id}.npy",
            np.asfortranarray(shard) if shard_id % 2 else shard,
        )
    (tmp_path / "notes.txt").write_text("not a shard")
    vectors_df = read_embeddings(cramped, str(tmp_path), 24)
    np.testing.assert_array_equal(as_matrix(vectors_df), matrix)
    assert vectors_df.rdd.getNumPartitions() == 5

    np.save(tmp_path / "9.npy", matrix[:, :5])
    with pytest.raises(ValueError, match="not equally wide"):
        read_embeddings(cramped, str(tmp_path), width=None)
    (tmp_path / "9.npy").write_bytes(to_npy_bytes(matrix)[:-1])
    with pytest.raises(ValueError, match="9.npy in .* cut short"):
        read_embeddings(cramped, str(tmp_path), 24)


def test_reads_and_checksums_npy_file_over_2gb(spark, tmp_path):
    # The file is sparse: only its header and last row use disk space.
    path, n_rows = tmp_path / "large.npy", 1_400_000
    np.lib.format.open_memmap(path, "w+", np.float32, (n_rows, 384))[-1] = np.arange(
        384
    )
    [last_row] = read_embeddings(spark, str(path)).tail(1)
    assert last_row == (n_rows, list(range(384)))
    with path.open("rb") as file:
        checksum = hashlib.file_digest(file, "sha256").hexdigest()
    assert file_manifest(spark, str(tmp_path)).collect() == [
        ("large.npy", 2_150_400_128, checksum)
    ]


def test_lists_directory_tree_in_parallel(spark, tmp_path, monkeypatch):
    for i in range(40):
        folder = tmp_path / f"_{i % 3}" / f"a b%20{i % 5}" / f".{i % 2}"
        folder.mkdir(parents=True, exist_ok=True)
        for parent in (folder, folder.parent):
            (parent / f"é[{i}]:*.gz").write_bytes(b"x" * i)
    (tmp_path / "empty").mkdir()
    monkeypatch.setattr(storage, "_ENTRIES_PER_TASK", 6)
    monkeypatch.delattr(folders, "list_files")
    listing = storage.list_files_distributed(
        spark, storage.resolve_location(spark, f"file://{tmp_path}")
    )
    assert (listing.n_files, listing.n_bytes) == (80, 40 * 39)
    assert listing.files.select(F.spark_partition_id()).distinct().count() > 3
    assert sorted(file_manifest(spark, str(tmp_path)).collect()) == reference_manifest(
        tmp_path
    )


def test_empty_directory_returns_no_rows_and_missing_directory_raises(spark, tmp_path):
    assert file_manifest(spark, str(tmp_path)).collect() == []
    assert read_embeddings(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileNotFoundError):
        file_manifest(spark, f"{tmp_path}/absent")


def test_hadoop_only_filesystem_falls_back_to_whole_file_reads(spark, tmp_path):
    session = spark.newSession()
    path = f"viewfs://{tmp_path.name.replace('_', '-')}/data"
    session.conf.set(
        f"fs.viewfs.mounttable.{path.split('/')[2]}.link./data", f"file://{tmp_path}"
    )
    (tmp_path / "shards").mkdir()
    np.save(tmp_path / "shards" / "a.npy", np.eye(2))
    (tmp_path / "shards" / "_SUCCESS").touch()
    assert storage.resolve_location(session, path) is None
    vectors_df = read_embeddings(session, f"{path}/shards", 2)
    np.testing.assert_array_equal(as_matrix(vectors_df), np.eye(2))
    manifest_rows = file_manifest(session, f"{path}/shards").collect()
    assert sorted(manifest_rows) == reference_manifest(tmp_path / "shards")


@pytest.mark.parametrize("is_mounted", [True, False])
def test_parallel_npy_write_matches_numpy_output(
    cramped, tmp_path, monkeypatch, is_mounted
):
    monkeypatch.setattr(storage.Location, "is_mounted", is_mounted)
    rng = np.random.default_rng(0)
    path = tmp_path / "matrix.npy"
    matrix = np.float32(rng.normal(size=(500, 3)))
    keys = rng.permutation(500) - 250
    vectors_df = cramped.createDataFrame(
        pa.table({"key": keys, "embedding": matrix_to_list_column(matrix)})
    )
    (tmp_path / "matrix.npy.partial").write_bytes(b"left by a stopped run" * 1000)

    row_mapping_df = write_matrix(vectors_df, ["key"], str(path), width=3)
    assert path.read_bytes() == to_npy_bytes(matrix[keys.argsort()])
    assert sorted(row_mapping_df.collect()) == [
        (key, key + 251) for key in range(-250, 250)
    ]
    assert (
        write_matrix(
            vectors_df.filter("key > 999"), ["key"], str(path), width=3
        ).collect()
        == []
    )
    assert path.read_bytes() == to_npy_bytes(matrix[:0])
    assert list(tmp_path.iterdir()) == [path]


@pytest.mark.parametrize("is_mounted", [True, False])
def test_writes_and_reads_single_csv_file_in_parallel(
    cramped, tmp_path, monkeypatch, is_mounted
):
    monkeypatch.setattr(storage.Location, "is_mounted", is_mounted)
    texts = ['say "hi",\nthen go', "é\r\n\r", " ", None, "NA", '"', "x" * 700]
    rows = [(n - 300, [n / 8, None][n % 2], texts[n % 7]) for n in range(600)]
    expected = io.StringIO()
    path = tmp_path / "table.csv"
    csv.writer(expected, lineterminator="\n", quoting=csv.QUOTE_STRINGS).writerows(rows)

    input_rows = [
        (n, math.nan if n % 3 and value is None else value, text)
        for n, value, text in rows
    ]
    input_df = cramped.createDataFrame(
        input_rows[::-1], "id bigint, `a, b` double, text string"
    )
    written_df = write_csv_file(input_df, str(path), ["id"])
    assert path.read_bytes().decode() == f'id,"a, b",text\n{expected.getvalue()}'
    assert (
        sorted(written_df.collect()) == rows and written_df.rdd.getNumPartitions() > 3
    )
    assert list(tmp_path.iterdir()) == [path]


def test_csv_writer_preserves_single_column_nulls_and_rejects_arrays(spark, tmp_path):
    df = spark.sql("VALUES (1), (NULL) AS given(n)")
    path = f"{tmp_path}/n.csv"
    assert write_csv_file(df, path, ["n"]).collect() == [(None,), (1,)]
    with pytest.raises(ValueError, match="cannot hold the column list"):
        write_csv_file(df.selectExpr("n", "array(n) AS list"), path, ["n"])


def test_write_files_rejects_path_traversal(spark, tmp_path):
    files_df = spark.range(1).selectExpr(
        "concat('../', id) AS file_path", "X'00' AS payload"
    )
    with pytest.raises(Exception, match="no plain relative path"):
        storage.write_files(
            files_df, storage.resolve_location(spark, f"{tmp_path}/inner")
        )
    assert list(tmp_path.rglob("*")) == [tmp_path / "inner"]


def test_incomplete_write_does_not_overwrite_existing_file(spark, tmp_path):
    path = tmp_path / "matrix.npy"
    np.save(path, np.eye(2))
    with pytest.raises(OSError, match="bytes instead of"):
        write_matrix(
            spark.sql("SELECT 1 AS key, array(1F) AS embedding"), ["key"], str(path), 2
        )
    np.testing.assert_array_equal(np.load(path), np.eye(2))
