"""Round-trip tests for the readers and writers."""

import hashlib
import json

import numpy as np
import pytest

from modelward.operators.ordering import latest_per_group
from modelward.sources.manifests import verify_folder, file_manifest, write_manifest
from modelward.sources.npy import read_embeddings
from modelward.sources.sinks import load_model, write_csv, write_report
from modelward.sources.tables import InputError, read_csv
from modelward.sources.versioned_table import VersionedTable
from tests.support.outputs import read_json_records


def test_read_csv_applies_schema_by_name_or_infers_types(spark, tmp_path):
    path = tmp_path / "rows.csv"
    path.write_text('\ufeffn,note,x\r\n1,"a, ""b""\\",NaN\r\nNA,NA,2.5\r\n3, c ,\r\n')
    declared_df = read_csv(
        spark, str(path), {"x": "double", "n": "int", "note": "string"}
    )
    assert declared_df.collect() == [
        (None, 1, 'a, "b"\\'),
        (2.5, None, "NA"),
        (None, 3, " c "),
    ]
    inferred_df = read_csv(spark, str(path)).select("x", "n", "note")
    assert (inferred_df.dtypes, inferred_df.collect()) == (
        declared_df.dtypes,
        declared_df.collect(),
    )
    with pytest.raises(InputError, match="lacks the columns y"):
        read_csv(spark, str(path), {"y": "int"})


def test_csv_round_trip_preserves_precision_and_special_characters(spark, tmp_path):
    rows = [(1, 0.1 + 0.2, ' a,"b"\n'), (2, 5e-324, None)]
    df = spark.createDataFrame(rows[::-1], ["id", "x", "t"])
    written_df = write_csv(df, f"{tmp_path}/table", ["id"])
    assert sorted(written_df.collect()) == rows


def test_write_report_preserves_nested_values_and_nulls(spark, tmp_path):
    report_df = spark.sql(
        "SELECT array(array(1, 2)) AS m, map('1', array(7)) AS ids, int(NULL) AS n"
    )
    write_report(report_df, f"{tmp_path}/report")
    assert read_json_records(tmp_path / "report") == [
        {"m": [[1, 2]], "ids": {"1": [7]}, "n": None}
    ]


def test_write_report_overwrites_only_previous_output(spark, tmp_path):
    for _ in range(2):
        assert write_report(spark.range(3), f"{tmp_path}/report").count() == 3
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_report(spark.range(3), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_read_embeddings_assigns_ids_by_row_position(spark, tmp_path):
    np.save(tmp_path / "b.npy", np.full((1, 2), 3.0))
    np.save(tmp_path / "a.npy", np.float32([[1, 0], [2, 0]]))
    actual = read_embeddings(spark, str(tmp_path), width=2).collect()
    assert sorted(actual) == [(1, [1, 0]), (2, [2, 0]), (3, [3, 3])]
    assert read_embeddings(spark, f"{tmp_path}/b.npy", width=2).collect() == [
        (1, [3, 3])
    ]
    with pytest.raises(ValueError, match="not 384 columns"):
        read_embeddings(spark, str(tmp_path))


def test_file_manifest_lists_size_and_checksum_of_every_file(spark, tmp_path):
    files = {"a.csv": b"x\r\n", "inner folder/b.bin": bytes(range(256))}
    files |= {
        "empty": b"",
        "_SUCCESS": b"",
        "_notes": b"n",
        ".hidden/c": b"c",
        ".a.csv.crc": b"x",
    }
    for name, payload in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(payload)
    expected = [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    assert sorted(file_manifest(spark, str(tmp_path)).collect()) == sorted(expected)


@pytest.mark.parametrize("stored_by", ["the library", "another tool"])
def test_verify_folder_reports_manifest_mismatches(spark, tmp_path, stored_by):
    folder = tmp_path / "data"
    manifest_path = tmp_path / "manifest.json"
    folder.mkdir()
    for name in ("same", "_altered", "grown"):
        (folder / name).write_text("abc")
    entry = {"sha256": hashlib.sha256(b"abc").hexdigest(), "bytes": 3}
    if stored_by == "the library":
        missing_file_df = spark.createDataFrame([("lost", 3, entry["sha256"])])
        write_manifest(
            file_manifest(spark, str(folder)).union(missing_file_df), str(manifest_path)
        )
    else:
        entries = dict.fromkeys(("same", "_altered", "grown", "lost"), entry)
        manifest_path.write_text(json.dumps(entries, indent=2))
    for name, content in (("_altered", "abd"), ("grown", "abcd"), (".stray", "")):
        (folder / name).write_text(content)
    mismatches_df = verify_folder(spark, str(folder), str(manifest_path)).select(
        "file_path", "status"
    )
    assert dict(mismatches_df.collect()) == {
        "_altered": "content_differs",
        "grown": "size_differs",
        "lost": "missing",
        ".stray": "unexpected",
    }


def test_read_embeddings_does_not_skip_hidden_or_empty_shards(spark, tmp_path):
    np.save(tmp_path / "_a.npy", np.float32([[1, 0]]))
    np.save(tmp_path / "c.npy", np.float32([[2, 0]]))
    assert sorted(read_embeddings(spark, str(tmp_path), 2).collect()) == [
        (1, [1, 0]),
        (2, [2, 0]),
    ]
    (tmp_path / "b.npy").touch()
    with pytest.raises(ValueError, match="b.npy in .* is unusable"):
        read_embeddings(spark, str(tmp_path), 2)


def test_append_only_table_can_be_compacted(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    for version in range(3):
        table.commit(spark.range(version + 1))
    table.compact()
    table.commit(spark.range(1))
    reopened = VersionedTable(spark, str(tmp_path))
    assert (
        reopened.read().count(),
        reopened.n_changes,
        len(reopened.superseded()),
    ) == (7, 1, 3)


def test_load_model_rejects_incomplete_model(spark, tmp_path):
    with pytest.raises(InputError, match="no completely written model"):
        load_model(spark, str(tmp_path))


def test_versioned_table_merges_changes_and_takes_snapshots(spark, tmp_path):
    def open_table() -> VersionedTable:
        return VersionedTable(
            spark, str(tmp_path), lambda df: latest_per_group(df, ["id"], ["v"]), 3
        )

    with pytest.raises(InputError, match="nothing has been committed"):
        open_table().read()
    for version in range(5):
        changes_df = spark.range(version, version + 2).selectExpr(
            "id", f"{version} AS v"
        )
        assert open_table().commit(changes_df)
        expected = [(key, min(key, version)) for key in range(version + 2)]
        assert sorted(open_table().read().collect()) == expected
    assert not open_table().commit(spark.range(9).selectExpr("id", "9 AS v"), version=4)
    assert sorted(open_table().read().collect()) == expected
    assert [path[-9:] for path in open_table().superseded()] == [
        "0-changes",
        "1-changes",
    ]

    open_table().compact()
    assert (
        sorted(spark.read.parquet(f"{tmp_path}/0000000004-snapshot").collect())
        == expected
    )
    assert (open_table().next_version, len(open_table().superseded())) == (5, 5)
