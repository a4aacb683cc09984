"""Test that interrupted streams and merges produce the same tables as uninterrupted runs."""

from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from modelward.plans.scoring import merge_late_outcomes
from modelward.plans.scoring_sql import MERGED_OUTCOMES
from modelward.sources import versioned_table
from modelward.sources.sinks import replace_folder
from modelward.sources.tables import InputError
from modelward.sources.versioned_table import VersionedTable
from modelward.streaming import patients, retrieval, scores
from modelward.streaming.feeds import read_stream
from modelward.streaming.scores_sql import DAILY_MODEL_METRICS
from tests.support.compare import assert_same_rows
from tests.support.datasets import (
    JobContext,
    to_arrow_table,
    generate_edge_case_tables,
    write_tables,
)

STREAMED_TABLES = {
    patients.stream_ingest_patient_files: ["dataset_files"],
    patients.stream_score_patients: ["patients_shifted"],
    patients.stream_drift_monitor: ["patients_shifted"],
    scores.stream_model_metrics: ["score_log"],
    scores.stream_fairness_monitor: ["score_log"],
    scores.stream_latest_risk: ["score_log"],
    scores.stream_outcome_matching: ["score_log", "outcome_reports"],
    retrieval.stream_query_retrieval: ["query_vectors"],
    retrieval.stream_corpus_neighbours: ["doc_vectors"],
    retrieval.stream_latency_monitor: ["retrieval_timings"],
}


def append_input_file(data_dir: Path, table_name: str, rows: list[tuple]) -> None:
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def inject_failure_after_write(monkeypatch, version: int) -> None:
    """Raise after the given table version is written, before Spark commits the micro-batch."""

    def write_then_fail(df, path: str, **options) -> None:
        replace_folder(df, path, **options)
        if int(Path(path).name.split("-")[0]) == version:
            raise InterruptedError("stopped by the test")

    monkeypatch.setattr(versioned_table, "replace_folder", write_then_fail)


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_stream_resumes_after_failure_and_processes_new_files(
    spark, odd_dir, tmp_path, job
):
    tables = generate_edge_case_tables()
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "out")
    streamed = {name: tables.pop(name) for name in STREAMED_TABLES[job]}
    write_tables(data_dir, tables)
    for name, rows in streamed.items():
        append_input_file(data_dir, name, rows[0::3])
        append_input_file(data_dir, name, rows[1::3])
    with pytest.MonkeyPatch.context() as monkeypatch:
        inject_failure_after_write(monkeypatch, version=1)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job(spark, str(data_dir), output_dir)

    for name, rows in streamed.items():
        append_input_file(data_dir, name, rows[2::3])
    assert_same_rows(job(spark, str(data_dir), output_dir), job(spark, odd_dir))


def test_rerunning_completed_stream_adds_no_rows(spark, odd_dir, tmp_path):
    initial_count = patients.stream_score_patients(
        spark, odd_dir, str(tmp_path)
    ).count()
    assert VersionedTable(spark, f"{tmp_path}/patient_scores").next_version == 3
    assert (
        patients.stream_score_patients(spark, odd_dir, str(tmp_path)).count()
        == initial_count
    )


def test_stream_rejects_existing_table_without_checkpoint(spark, odd_dir, tmp_path):
    VersionedTable(spark, f"{tmp_path}/patient_scores").commit(spark.range(1))
    with pytest.raises(ValueError, match="without its checkpoint"):
        patients.stream_score_patients(spark, odd_dir, str(tmp_path))


def test_stream_ingests_new_csv_files(spark, tmp_path):
    # CSV cannot distinguish an empty name from a null one.
    rows = [
        (row[0], row[1] or "unnamed", *row[2:])
        for row in generate_edge_case_tables()["score_log"]
    ]
    reference_dir = write_tables(
        tmp_path / "stored", generate_edge_case_tables() | {"score_log": rows}
    )
    csv_dir = tmp_path / "score_log.csv"
    csv_dir.mkdir()
    for part_no in (0, 1):
        to_arrow_table("score_log", rows[part_no::2]).to_pandas().to_csv(
            csv_dir / f"{part_no}.csv", index=False
        )
        metrics = scores.stream_model_metrics(spark, str(tmp_path), str(tmp_path))
    assert_same_rows(metrics, JobContext(spark, reference_dir).sql(DAILY_MODEL_METRICS))


def test_stream_ingests_new_npy_shards_unless_ids_shift(spark, tmp_path):
    write_tables(tmp_path, {"doc_vectors": [(n, np.eye(384)[n]) for n in range(6)]})
    (tmp_path / "query_vectors.npy").mkdir()

    def add_shard_and_get_top_hits(shard_name: str, axes: list[int]) -> list[tuple]:
        np.save(
            tmp_path / "query_vectors.npy" / shard_name,
            np.eye(384, dtype=np.float32)[axes],
        )
        hits = retrieval.stream_query_retrieval(spark, str(tmp_path), str(tmp_path))
        return sorted(hits.where("hit_rank = 1").select("q_id", "doc_id").collect())

    assert add_shard_and_get_top_hits("b.npy", [4, 2]) == [(1, 4), (2, 2)]
    assert add_shard_and_get_top_hits("c.npy", [2, 5]) == [
        (1, 4),
        (2, 2),
        (3, 2),
        (4, 5),
    ]
    with pytest.raises(InputError, match="already streamed have changed"):
        add_shard_and_get_top_hits("a.npy", [0])


def test_overwritten_source_file_may_add_but_not_remove_rows(spark, odd_dir, tmp_path):
    def overwrite_and_stream_metrics(rows: list[tuple]):
        data_dir = write_tables(tmp_path, {"score_log": rows})
        return scores.stream_model_metrics(spark, data_dir, data_dir)

    rows = generate_edge_case_tables()["score_log"]
    overwrite_and_stream_metrics(rows[::2])
    assert_same_rows(
        overwrite_and_stream_metrics(rows),
        JobContext(spark, odd_dir).sql(DAILY_MODEL_METRICS),
    )
    with pytest.raises(InputError, match="already streamed have changed"):
        overwrite_and_stream_metrics(rows[:5])


def test_single_file_is_replayed_in_arrival_order(spark, data_root, tmp_path):
    case = JobContext(spark, str(data_root / "sf0.01"))
    score_stream = read_stream(*case, "score_log", str(tmp_path))
    daily_metrics = scores.track_model_metrics(
        score_stream, str(tmp_path), max_delay="45 days"
    ).catch_up()
    assert_same_rows(daily_metrics.drop("batch"), case.sql(DAILY_MODEL_METRICS))


def test_patient_key_is_split_once_it_becomes_hot(cramped, tmp_path):
    base_dir = str(tmp_path)
    timestamp = datetime(2024, 1, 9)
    append_input_file(tmp_path, "outcome_reports", [(1, 1, 1, timestamp, timestamp)])
    for start_id, end_id, n_hot in ((0, 3, 0), (3, 100, 1)):
        append_input_file(
            tmp_path,
            "score_log",
            [scoring(n, 0, None) for n in range(start_id, end_id)],
        )
        matches_df = scores.stream_outcome_matching(cramped, base_dir, base_dir)
        assert sorted(row.score_id for row in matches_df.collect()) == list(
            range(end_id)
        )
        hot_keys = VersionedTable(cramped, f"{base_dir}/hot_patients").read().first()
        assert len(hot_keys.often_scored) == hot_keys.generation == n_hot


def test_outcome_matching_deduplicates_and_skips_null_patient_ids(spark, tmp_path):
    base_dir = str(tmp_path)
    timestamp = datetime(2024, 1, 9)
    score_rows = [
        scoring(1, 0, None),
        scoring(2, 0, 1),
        (3, "model", None, *scoring(3, 0, None)[3:]),
    ]
    reports = [
        (*row, timestamp, timestamp) for row in ((1, 1, 1), (2, None, 1), (3, 1, None))
    ]
    for _ in range(2):
        append_input_file(tmp_path, "score_log", score_rows * 3)
        append_input_file(tmp_path, "outcome_reports", reports * 3)
    matches_df = scores.stream_outcome_matching(spark, base_dir, base_dir)
    assert matches_df.collect() == [(1, 1, "model", 1, 1, 0.9, 1)]


def test_merge_into_changed_snapshot_matches_fresh_run(spark, odd_dir, tmp_path):
    tables = generate_edge_case_tables()
    relabelled_rows = [
        (*row[:11], 1, *row[12:]) for row in tables["patients_shifted"][::2]
    ]
    for input_tables in (tables | {"patients_shifted": relabelled_rows}, tables):
        merged = merge_late_outcomes(
            spark, write_tables(tmp_path, input_tables), str(tmp_path)
        )
    assert_same_rows(merged, JobContext(spark, odd_dir).sql(MERGED_OUTCOMES))


def scoring(score_id: int, day_offset: int, label: int | None) -> tuple:
    timestamp = datetime(2024, 1, 1) + timedelta(days=day_offset)
    return score_id, "model", 1, None, label, 0.9, timestamp, timestamp


def test_running_stream_ingests_files_from_initially_empty_directory(spark, tmp_path):
    (tmp_path / "score_log.parquet").mkdir()
    score_stream = read_stream(spark, str(tmp_path), "score_log", str(tmp_path))
    feed = scores.track_latest_risk(score_stream, str(tmp_path))
    query = feed.start()
    try:
        query.processAllAvailable()
        new_scores = to_arrow_table(
            "score_log", [scoring(2, 5, None), scoring(3, 4, None)]
        )
        spark.createDataFrame(new_scores).write.parquet(
            f"{tmp_path}/score_log.parquet", "append"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert [row.score_id for row in feed.catch_up().collect()] == [2]


def test_max_delay_drops_only_rows_older_than_watermark(spark, tmp_path):
    batches = [
        [scoring(1, 0, 1), scoring(2, 100, 1)],
        [scoring(2, 100, 1), scoring(3, 95, 1), scoring(4, 50, 1)],
    ]
    for rows in batches:
        append_input_file(tmp_path, "score_log", rows)
        score_stream = read_stream(spark, str(tmp_path), "score_log", str(tmp_path))
        daily_metrics = scores.track_model_metrics(
            score_stream, str(tmp_path), max_delay="10 days"
        ).catch_up()
    tp_by_day = {
        (row.score_date - datetime(2024, 1, 1).date()).days: row.tp
        for row in daily_metrics.collect()
    }
    assert tp_by_day == {0: 1, 95: 1, 100: 1}


def test_max_delay_evicts_expired_scores_from_join_state(spark, tmp_path):
    timestamps = [
        datetime(2024, 1, 1) + timedelta(days=day) for day in (-1, 0, 60, 61, 300)
    ]
    reports = [(report_id, 1, 1, ts, ts) for report_id, ts in enumerate(timestamps)]
    append_input_file(tmp_path, "outcome_reports", reports)
    append_input_file(
        tmp_path, "score_log", [scoring(1, 0, None), scoring(2, 300, None)]
    )
    base_dir = str(tmp_path)
    table_names = "score_log", "outcome_reports"
    streams = (read_stream(spark, base_dir, name, base_dir) for name in table_names)
    feed = scores.match_outcomes(*streams, base_dir, max_delay="10 days")
    query = feed.start(availableNow=True)
    query.awaitTermination()
    assert sorted(row[:2] for row in feed.table().read().collect()) == [
        (1, 1),
        (1, 2),
        (2, 4),
    ]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_interrupted_merge_leaves_labels_readable_and_can_be_retried(
    spark, odd_dir, tmp_path
):
    case = JobContext(spark, odd_dir)
    n_rows = case.run(merge_late_outcomes, tmp_path).count()
    # Simulate the partial output of a merge that was interrupted mid-write.
    partial_snapshot = tmp_path / "labels" / "0000000002-snapshot"
    partial_snapshot.mkdir()
    (partial_snapshot / "part-00000.parquet").write_bytes(b"PAR1")
    assert VersionedTable(spark, f"{tmp_path}/labels").read().count() == n_rows
    assert_same_rows(case.run(merge_late_outcomes, tmp_path), case.sql(MERGED_OUTCOMES))
