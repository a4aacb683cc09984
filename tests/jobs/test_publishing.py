"""Test published models and releases by reading them back independently of their writers."""

import csv
import hashlib
from math import inf, isnan, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelward.plans import releases, releases_sql
from modelward.plans.deliveries import read_origin_shards
from modelward.plans.drift import retrain_on_drift
from modelward.plans.releases import (
    RECORD_TABLES,
    VECTOR_TABLES,
    publish_dataset_release,
)
from modelward.plans.scoring import score_with_published_model
from modelward.sources.manifests import verify_folder
from modelward.sources.schemas import FEATURES
from modelward.sources.sinks import load_model
from modelward.sources.tables import InputError
from tests.support import brute_force as plain
from tests.support.compare import assert_same_rows
from tests.support.datasets import JobContext, generate_edge_case_tables, write_tables
from tests.support.outputs import read_json_records, list_part_files
from tests.support.plans import get_shuffle_row_counts

# Synthetic strings that are often corrupted in a CSV round trip.
EDGE_CASE_TEXTS = ["a\r\nb\rc\n", ' "x",\\"\\', "#note", '""', "\ufeffé😀\x00\t "]
EDGE_CASE_TEXTS += ["NA", "\n", "\\N", ""]


def test_production_scoring_uses_latest_published_model(spark, odd_dir, tmp_path):
    case = JobContext(spark, odd_dir)
    model_dir = f"{tmp_path}/model"
    with pytest.raises(InputError, match="no completely written model"):
        score_with_published_model(*case, model_dir=model_dir)
    scores = (
        case.run(score_with_published_model, tmp_path)
        .toPandas()
        .sort_values("patient_id")
    )
    model = load_model(spark, model_dir).toPandas().set_index("term")
    patients = case.frame("patients_shifted").sort_values("patient_id")[list(FEATURES)]
    imputed = patients.replace([inf, -inf], nan).fillna(model.train_median)
    contributions = (imputed - model.train_mean) / model.train_scale * model.coefficient
    expected = 1 / (
        1 + np.exp(-contributions.sum(axis=1) - model.coefficient["intercept"])
    )
    np.testing.assert_allclose(scores.y_score, expected)
    assert scores.y_pred.tolist() == (scores.y_score >= 0.5).tolist()

    retrained_model = case.run(retrain_on_drift, tmp_path).select("term", "coefficient")
    (tmp_path / "model" / "0000000009-snapshot").mkdir()
    latest_model = load_model(spark, model_dir).select(retrained_model.columns)
    assert set(latest_model.collect()) == set(retrained_model.collect())
    new_scores = score_with_published_model(
        *case, model_dir=model_dir, threshold=0.3
    ).toPandas()
    assert new_scores.y_pred.tolist() == (new_scores.y_score >= 0.3).tolist()
    assert len({*scores.model_sha256, *new_scores.model_sha256}) == 2


def expected_records(case: JobContext) -> list[tuple]:
    records = []
    for name, columns in RECORD_TABLES.items():
        id_col, *fields = columns
        for row_no, row in enumerate(
            sorted(case.rows(name), key=lambda row: row[id_col]), 1
        ):
            numbers = [row[field] for field in fields if columns[field] != "string"]
            numbers = [
                None if number is None or isnan(number) else number
                for number in numbers
            ]
            texts = [
                row[field] or None for field in fields if columns[field] == "string"
            ]
            records.append((name, row[id_col], row_no, numbers, texts))
    for name in VECTOR_TABLES:
        vectors = enumerate(zip(*plain.extract_valid_vectors(case.rows(name))), 1)
        records += [
            (name, item_id, row_no, vector.tolist(), [])
            for row_no, (item_id, vector) in vectors
        ]
    return sorted(records)


def test_release_round_trips_all_records(spark, cramped, tmp_path):
    tables = generate_edge_case_tables()
    release_dir = tmp_path / "release"
    tables["guide_docs"] += [
        (10**6 + n, text, text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    data_dir = write_tables(tmp_path / "tables", tables)
    for case in (JobContext(spark, data_dir), JobContext(cramped, data_dir)):
        published_df = case.run(publish_dataset_release, tmp_path)
        assert sorted(published_df.collect()) == expected_records(case)

    shards = [
        np.load(shard) for shard in list_part_files(release_dir / "doc_vectors.npy")
    ]
    assert len(shards) > 1
    np.testing.assert_array_equal(
        np.vstack(shards), plain.extract_valid_vectors(case.rows("doc_vectors"))[1]
    )
    texts = []
    for part in list_part_files(release_dir / "guide_docs.csv"):
        with part.open(encoding="utf-8", newline="") as file:
            texts += [row["text"] for row in csv.DictReader(file)]
    assert texts[-len(EDGE_CASE_TEXTS) :] == EDGE_CASE_TEXTS

    manifest = dict(
        entry
        for line in read_json_records(tmp_path / "manifest")
        for entry in line.items()
    )
    files = {
        str(f.relative_to(release_dir)): f.read_bytes()
        for f in release_dir.rglob("*")
        if f.is_file()
    }
    assert manifest == {
        path: {"sha256": hashlib.sha256(data).hexdigest(), "bytes": len(data)}
        for path, data in files.items()
    }


def test_records_are_numbered_across_file_splits_without_a_shuffle(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    session.conf.set("spark.sql.files.maxRecordsPerFile", 700)
    patients_df = session.range(2000).selectExpr(
        "CASE WHEN id >= 1200 THEN id WHEN id >= 300 THEN -7 END AS patient_id",
        "1.5D AS bmi",
    )
    published_df = releases._read_published_records(
        str(tmp_path),
        "patients",
        releases._publish_table(tmp_path, "patients", patients_df),
    )
    assert max(get_shuffle_row_counts(published_df), default=0) < 100
    expected = [None] * 300 + [-7] * 900 + [*range(1200, 2000)]
    assert sorted(published_df.select("row_no", "item_id").collect()) == list(
        enumerate(expected, 1)
    )


def test_publishing_vectors_scans_twice_and_keeps_null_and_duplicate_ids(
    spark, tmp_path
):
    n_read = spark.sparkContext.accumulator(0)
    valid_vector = [0.5] * 384

    def count_read(vector):
        n_read.add(1)
        return vector

    rows = [
        (2, valid_vector),
        (2, None),
        (3, [nan] * 384),
        (None, valid_vector),
        (1, valid_vector),
    ]
    vectors_df = spark.createDataFrame(rows, "doc_id bigint, embedding array<float>")
    vectors_df = vectors_df.withColumn(
        "embedding", F.udf(count_read, "array<float>")("embedding")
    )
    ids = releases._publish_table(str(tmp_path), "doc_vectors", vectors_df)
    # One scan selects the ids of valid vectors; the other reapplies the filter and emits those three vectors.
    assert n_read.value <= 2 * len(rows) + 3
    assert sorted(ids.collect()) == [(1, None), (2, 1), (3, 2)]
    excluded_parts = list_part_files(tmp_path / "doc_vectors_left_out.csv")
    assert [token for part in excluded_parts for token in part.read_text().split()] == [
        "doc_id",
        "3",
    ]


def test_empty_release_succeeds_and_unexpected_file_raises(spark, empty_dir, tmp_path):
    assert publish_dataset_release(spark, empty_dir, str(tmp_path)).collect() == []
    (tmp_path / "release" / "_stray").touch()
    with pytest.raises(InputError, match="_stray is unexpected"):
        publish_dataset_release(spark, empty_dir, str(tmp_path))


def test_consolidated_matrix_appends_delivered_vectors_after_documents(case, tmp_path):
    doc_ids, docs = plain.extract_valid_vectors(case.rows("doc_vectors"))
    shards = read_origin_shards(*case)
    delivered = sorted(shards.vectors.collect())
    valid_rows = [row for row in delivered if np.isfinite(row.embedding).all()]
    origins = [("doc", n, 0) for n in doc_ids] + [
        ("delivered", *row[1:3]) for row in valid_rows
    ]
    matrix = np.float32([*docs, *(row.embedding for row in valid_rows)])
    header = (
        f"{{'descr': '<f4', 'fortran_order': False, 'shape': ({len(matrix)}, 384), }}"
    )
    content = (
        b"\x93NUMPY\x01\x00\x76\x00" + f"{header:117}\n".encode() + matrix.tobytes()
    )

    rows = sorted(case.run(releases.consolidate_embedding_matrix, tmp_path).collect())
    manifest_entry = len(content), hashlib.sha256(content).hexdigest()
    numbered = enumerate(zip(origins, matrix.tolist()), 1)
    assert rows == [
        (vec_id, *origin, vector, *manifest_entry)
        for vec_id, (origin, vector) in numbered
    ]
    assert (tmp_path / "matrix" / "embeddings.npy").read_bytes() == content
    n_excluded = len(case.rows("doc_vectors")) + len(delivered) - len(matrix)
    assert len(read_json_records(tmp_path / "matrix" / "left_out")) == n_excluded
    assert (
        len(read_json_records(tmp_path / "matrix" / "rejected"))
        == shards.rejected.count()
    )
    assert verify_folder(
        case.spark, f"{tmp_path}/matrix", f"{tmp_path}/manifest"
    ).isEmpty()


def test_matrix_loads_without_source_tables_and_is_overwritten_by_empty_input(
    spark, odd_dir, empty_dir, tmp_path
):
    path = tmp_path / "matrix" / "embeddings.npy"
    loaded = sorted(
        releases.load_embedding_matrix(spark, odd_dir, str(tmp_path)).collect()
    )
    assert loaded == list(enumerate(np.load(path).tolist(), 1))
    standalone_df = releases.load_embedding_matrix(spark, "no tables", matrix=str(path))
    assert sorted(standalone_df.collect()) == loaded
    assert (
        releases.consolidate_embedding_matrix(spark, empty_dir, str(tmp_path)).collect()
        == []
    )
    assert np.load(path).shape == (0, 384)


def test_unpacking_writes_only_missing_files_with_valid_paths(cramped, tmp_path):
    invalid_paths = ["../outside", "/absolute", "a", "a//b", "", "x" * 256]
    paths = ["a/b/.hidden", "a/_empty", "é [1]:*.gz", "twice", "twice", *invalid_paths]
    rows = [
        (n, "origin", path, b"x" * abs(n - 1), None) for n, path in enumerate(paths)
    ]
    tables = {"dataset_files": [*rows, (99, "mirror", "elsewhere", b"x", None)]}
    case = JobContext(cramped, write_tables(tmp_path / "data", tables))
    files_dir = tmp_path / "out" / "files"
    first_run_df = case.run(releases.unpack_dataset_files, files_dir.parent)
    assert_same_rows(first_run_df, case.sql(releases_sql.UNPACKED_FILES))
    on_disk = {
        str(f.relative_to(files_dir)): f.read_bytes()
        for f in files_dir.rglob("*")
        if f.is_file()
    }
    assert on_disk == {row[2]: row[3] for row in rows[:5]}
    assert {entry.name for entry in files_dir.parent.iterdir()} == {
        "files",
        "manifest",
        "problems",
    }

    (files_dir / "twice").write_bytes(b"yyy")
    (files_dir / "a" / "_empty").rename(files_dir / "stray")
    problems_df = case.run(releases.unpack_dataset_files, files_dir.parent).where(
        "status != 'ok'"
    )
    expected = dict.fromkeys(invalid_paths, "missing") | {
        "twice": "content_differs",
        "stray": "unexpected",
    }
    assert dict(problems_df.select("file_path", "status").collect()) == expected
    assert (files_dir / "twice").read_bytes() == b"yyy" and (
        files_dir / "a" / "_empty"
    ).exists()
