"""Check file ingestion against Python's CSV and .npy readers, and verify exported files."""

import re
from urllib.parse import unquote, unquote_plus

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from modelward.plans import deliveries, fairness, retrieval, scoring
from modelward.sources.schemas import MONITORED_FEATURES
from modelward.sources.versioned_table import VersionedTable
from modelward.streaming.patients import stream_ingest_patient_files
from tests.support import brute_force as plain
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.outputs import read_csv_records, read_json_records


def expected_patient_records(case) -> list[tuple[dict, dict | None]]:
    files = plain.delivered(case.rows("dataset_files"), "patients.csv")
    files.sort(key=lambda file: (file["delivered_at"], file["file_id"]))
    return [
        (file, record) for file in files for record in plain.parse_patient_records(file)
    ]


def test_ingest_patient_csv_quarantines_invalid_records(case, tmp_path):
    records = expected_patient_records(case)
    expected = [
        {"file_id": file["file_id"], **record} for file, record in records if record
    ]
    assert_same_rows(case.run(deliveries.ingest_patient_csv, tmp_path), expected)

    quarantine = pq.read_table(tmp_path / "quarantine").to_pylist()
    assert len(quarantine) == len(records) - len(expected) > 0
    lines_by_file = {
        file["file_id"]: file["payload"].splitlines() for file, _ in records
    }
    for row in quarantine:
        assert row["raw"] == lines_by_file[row["file_id"]][row["line_no"] - 1].decode(
            errors="replace"
        )
        assert row["reason"]


def test_stream_ingest_keeps_latest_record_per_patient(case, tmp_path):
    records = expected_patient_records(case)
    latest_by_patient = {
        r["patient_id"]: r | {"file_id": file["file_id"]} for file, r in records if r
    }
    assert_same_rows(
        case.run(stream_ingest_patient_files, tmp_path), latest_by_patient.values()
    )
    quarantine = VersionedTable(case.spark, f"{tmp_path}/patient_quarantine").read()
    assert quarantine.count() == sum(record is None for _, record in records)


def test_delivery_quality_reports_record_counts_and_max_psi(case):
    def prepare_features(df: pd.DataFrame) -> pd.DataFrame:
        values = plain.replace_inf_with_nan(df[list(MONITORED_FEATURES)])
        return values.fillna({"hba1c": values.hba1c.dropna().median()})

    baseline = prepare_features(case.frame("patients"))
    expected = []
    edges = baseline.quantile(np.arange(1, 10) / 10) - 1e-9
    for file in plain.delivered(case.rows("dataset_files"), "patients.csv"):
        records = plain.parse_patient_records(file)
        valid_df, max_psi = pd.DataFrame(filter(None, records)), (None, None)
        if len(valid_df):
            max_psi = max(
                (plain.psi(baseline[c], prepare_features(valid_df)[c], edges[c]), c)
                for c in MONITORED_FEATURES
            )
        if records:
            expected.append(
                (
                    file["file_id"],
                    file["file_path"],
                    len(records),
                    len(valid_df),
                    *max_psi,
                )
            )
    result = case.run(deliveries.delivery_quality)
    assert_same_rows(result, [dict(zip(result.columns, row)) for row in expected])


def test_ingest_qa_csv_quarantines_invalid_records(case, tmp_path):
    is_valid_id = re.compile("[0-9]{1,18}").fullmatch
    files = plain.delivered(case.rows("dataset_files"), "qa.csv")
    records = [
        (f["file_id"], line)
        for f in files
        for line in plain.parse_csv_lines(f["payload"])[1:]
    ]
    expected = [
        {
            "file_id": file_id,
            "q_id": int(fields[0]),
            "question": fields[1] or None,
            "answer": fields[2] or None,
            "gt_ids": sorted(set(map(int, filter(is_valid_id, fields[3].split())))),
        }
        for file_id, fields in records
        if len(fields) == 4 and is_valid_id(fields[0])
    ]
    assert_same_rows(case.run(deliveries.ingest_qa_csv, tmp_path), expected)
    assert len(pq.read_table(tmp_path / "quarantine")) == len(records) - len(expected)


def test_ingest_npy_vectors_rejects_invalid_shards(case, tmp_path):
    files = plain.delivered(case.rows("dataset_files"), ".npy")
    files.sort(key=lambda file: file["file_path"].encode())
    matrices = {file["file_id"]: plain.load_embedding_matrix(file) for file in files}
    rows = [
        {"file_id": file_id, "row_no": row_no, "embedding": vector}
        for file_id, matrix in matrices.items()
        if matrix is not None
        for row_no, vector in enumerate(matrix.astype("f4").tolist(), start=1)
    ]
    expected = [{"vec_id": vec_id, **row} for vec_id, row in enumerate(rows, start=1)]
    assert_same_rows(case.run(deliveries.ingest_npy_vectors, tmp_path), expected, 0)
    rejected_ids = {
        row["file_id"]
        for row in read_json_records(tmp_path / "rejected")
        if row["reason"]
    }
    assert rejected_ids == {
        file_id for file_id, matrix in matrices.items() if matrix is None
    }


@pytest.mark.parametrize(
    "job",
    [
        deliveries.ingest_patient_csv,
        deliveries.ingest_qa_csv,
        deliveries.ingest_npy_vectors,
        stream_ingest_patient_files,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_verify_mirror_files_writes_manifest_and_problems(spark, odd_dir, tmp_path):
    statuses = collect_rows(
        deliveries.verify_mirror_files(spark, odd_dir, str(tmp_path))
    )
    problems = read_json_records(tmp_path / "problems")
    assert_same_rows(problems, [row for row in statuses if row["status"] != "ok"])
    expected_statuses = {"missing", "unexpected", "size_differs", "content_differs"}
    assert {row["status"] for row in problems} == expected_statuses
    assert len(read_json_records(tmp_path / "manifest")) == len(statuses) - 1


def test_exported_predictions_are_sorted_within_each_model_partition(
    cramped, odd_dir, tmp_path
):
    for _ in range(2):
        exported = collect_rows(
            scoring.export_predictions_csv(cramped, odd_dir, str(tmp_path))
        )
    rows_by_model = {
        unquote_plus(unquote(folder.name.partition("=")[2])): read_csv_records(folder)
        for folder in (tmp_path / "predictions").glob("model_name=*")
    }
    rows_by_model[""] = rows_by_model.pop("__HIVE_DEFAULT_PARTITION__")
    assert set(rows_by_model) == {row["model_name"] for row in exported}
    for model, rows in rows_by_model.items():
        patient_ids = sorted(
            row["patient_id"] for row in exported if row["model_name"] == model
        )
        assert [int(row["patient_id"]) for row in rows] == patient_ids
        assert list(rows[0]) == ["patient_id", "y_true", "y_score", "y_pred"]


def test_ground_truth_file_is_sorted_by_query_id(cramped, odd_dir, tmp_path):
    neighbours = retrieval.ground_truth_neighbours(
        cramped, odd_dir, str(tmp_path)
    ).collect()
    expected = [
        {"q_id": str(q_id), "top_doc_ids": ids} for q_id, ids in sorted(neighbours)
    ]
    assert read_csv_records(tmp_path / "ground_truth") == expected


def test_scorecards_nest_models_by_site_and_preserve_nulls(spark, odd_dir, tmp_path):
    rows = collect_rows(fairness.site_scorecard(spark, odd_dir, str(tmp_path)))
    scorecards = read_json_records(tmp_path / "scorecards")
    assert len(scorecards) == len({row["site_id"] for row in rows})
    assert any(
        scorecard["site_id"] is None and scorecard["site_name"] is None
        for scorecard in scorecards
    )
    assert any(
        model["roc_auc"] is None
        for scorecard in scorecards
        for model in scorecard["models"]
    )
