"""Tests for end-to-end audit runs, their artefacts and the CLI."""

import json

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from modelward import cli
from modelward.plans import audit
from modelward.plans.drift_sql import DRIFT_REPORT
from modelward.plans.latency_sql import LATENCY_REPORT
from modelward.plans.retrieval_sql import RETRIEVAL_REPORT
from modelward.plans.training_sql import STRATIFIED_SPLIT
from modelward.sources.schemas import LABEL, PATIENT_SCHEMA
from modelward.sources.tables import InputError
from modelward.workspace import BLOCK_SETTING
from tests.support import brute_force as plain
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.datasets import (
    JobContext,
    to_arrow_table,
    generate_edge_case_tables,
    write_tables,
)
from tests.support.outputs import read_json_records, list_part_files


def expected_headlines(
    case: JobContext, balanced: bool, **overrides: float
) -> list[dict]:
    rows = case.frame("patients").merge(pd.DataFrame(case.sql(STRATIFIED_SPLIT)))
    train = rows[rows.split == "train"]
    test = rows[rows.split == "test"]
    scores = plain.fit(train, balanced=balanced).predict(test)
    metrics = {
        "n_train": len(train),
        "n_test": len(test),
        **plain.fairness(test, scores),
    }
    metrics |= plain.compute_metrics(test[LABEL], scores, "roc_auc", "f1", "brier")
    for query in (DRIFT_REPORT, RETRIEVAL_REPORT, LATENCY_REPORT):
        metrics |= case.sql(query)[0]
    return [
        {
            "report": report,
            "metric": name,
            "metric_value": float((metrics | overrides)[name]),
        }
        for report, names in audit.KEY_METRICS.items()
        for name in names
    ]


def read_artefacts(folder) -> dict[str, bytes]:
    return {
        artefact.name: b"".join(part.read_bytes() for part in list_part_files(artefact))
        for artefact in folder.iterdir()
        if artefact.name != "baseline"
    }


def test_full_run_result_matches_written_artefacts(case, tmp_path):
    key_metrics = collect_rows(case.run(audit.full_audit_run, tmp_path / "new"))
    assert len(key_metrics) == 22
    assert_same_rows(key_metrics, expected_headlines(case, balanced=True), 1e-6)
    for row in key_metrics:
        (report,) = read_json_records(tmp_path / "new" / row["report"])
        assert report[row["metric"]] == row["metric_value"]
    sizes = {name: len(data) for name, data in read_artefacts(tmp_path / "new").items()}
    manifest = read_json_records(tmp_path / "new" / "artefacts")
    assert manifest == [
        {"artefact": name, "n_bytes": sizes[name]} for name in audit.ARTEFACTS
    ]


def test_rerun_overwrites_partial_output_and_baseline_run_preserves_artefacts(
    spark, odd_dir, tmp_path
):
    case = JobContext(spark, odd_dir)
    case.run(audit.full_audit_run, tmp_path)
    original_artefacts = read_artefacts(tmp_path)
    # Simulate partial output from an interrupted run.
    (tmp_path / "metrics" / "part-99999.json").write_text('{"roc_auc": 0.')
    list_part_files(tmp_path / "predictions")[0].write_text("patient_")
    case.run(audit.full_audit_run, tmp_path)
    assert read_artefacts(tmp_path) == original_artefacts

    baseline = plain.replace_inf_with_nan(case.frame("patients").bmi)
    current = case.frame("patients_shifted").bmi
    edges = baseline.quantile(np.arange(1, 10) / 10) - 1e-9
    expected = expected_headlines(
        case, False, psi_bmi=plain.psi(baseline, current, edges, True)
    )
    assert_same_rows(case.run(audit.baseline_audit_run, tmp_path), expected, 1e-6)
    assert read_artefacts(tmp_path) == original_artefacts


def test_reruns_with_many_range_partitions_are_byte_identical(
    spark, data_root, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set(BLOCK_SETTING, 64 << 10)
    runs = []
    for run in ("first", "second"):
        audit.full_audit_run(session, str(data_root / "sf0.1"), f"{tmp_path}/{run}")
        runs.append(read_artefacts(tmp_path / run))
    assert [name for name in audit.ARTEFACTS if runs[0][name] != runs[1][name]] == []


def test_csv_and_npy_inputs_match_parquet_results(spark, tmp_path):
    tables = generate_edge_case_tables()
    parquet_case = JobContext(spark, write_tables(tmp_path / "tables", tables))
    raw_dir = tmp_path / "files"
    for name in ("doc_vectors", "query_vectors"):
        _, matrix = plain.extract_valid_vectors(parquet_case.rows(name))
        write_tables(
            tmp_path / "tables", {name: list(enumerate(matrix.tolist(), start=1))}
        )
        (raw_dir / f"{name}.npy").mkdir(parents=True)
        for index, shard in enumerate(np.array_split(matrix, 3)):
            np.save(raw_dir / f"{name}.npy" / f"shard_{index}.npy", shard)
    for name in ("patients", "patients_shifted"):
        columns = sorted(PATIENT_SCHEMA)
        parquet_case.frame(name)[columns].to_csv(
            raw_dir / f"{name}.csv", index=False, na_rep="NA"
        )
    for name in ("qa_pairs", "retrieval_timings"):
        parquet_case.frame(name).to_csv(raw_dir / f"{name}.csv", index=False)
    key_metrics = audit.full_audit_run(spark, str(raw_dir))
    assert_same_rows(key_metrics, expected_headlines(parquet_case, balanced=True), 1e-6)


def test_missing_table_or_column_fails_before_writing_output(spark, tmp_path):
    tables = generate_edge_case_tables()
    timings = to_arrow_table("retrieval_timings", tables.pop("retrieval_timings"))
    data_dir = write_tables(tmp_path, tables)
    with pytest.raises(InputError, match="retrieval_timings is absent"):
        audit.full_audit_run(spark, data_dir, f"{tmp_path}/out")
    pq.write_table(
        timings.drop_columns("elapsed_ms"), tmp_path / "retrieval_timings.parquet"
    )
    with pytest.raises(InputError, match="lacks the columns elapsed_ms"):
        audit.full_audit_run(spark, data_dir, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_cli_lists_and_runs_jobs(spark, odd_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    listing = capsys.readouterr().out
    assert "full_audit_run" in listing and "stream_latest_risk" in listing

    assert cli.main(["run", "dataset_summary", odd_dir, "--output", str(tmp_path)]) == 0
    stdout_rows = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert stdout_rows == read_json_records(tmp_path / "summary")
    assert stdout_rows == pq.read_table(tmp_path / "dataset_summary_result").to_pylist()

    assert cli.main(["run", "drift_report", str(tmp_path)]) == 1
    assert "patients is absent" in capsys.readouterr().err
