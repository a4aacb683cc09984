"""Test that operators spread skewed keys across tasks and broadcast only data of measured size."""

import itertools
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelward import workspace
from modelward.operators import sparse_blocks, svd, tiles
from modelward.operators.components import connected_components
from modelward.operators.joins import (
    find_hot_keys,
    find_frequent_keys,
    lookup_join,
    add_salt,
)
from modelward.operators.ordering import (
    RANGE_ID_COL,
    partition_by_range,
    running_totals,
)
from modelward.operators.search import search_top_k
from modelward.operators.tfidf import fit_corpus
from modelward.plans import evaluation, fairness, indexing, retrieval, training
from modelward.plans.inputs import (
    read_document_vectors,
    read_labeled_scores,
    read_query_vectors,
)
from modelward.sources.tables import read_table
from modelward.streaming.feeds import read_stream
from modelward.streaming.scores import SkewedPatientKeys, match_outcomes, track_fairness
from tests.support.compare import assert_same_rows


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def make_skewed_df(spark, n_rows: int = 6000):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    return spark.range(n_rows).selectExpr("id", key_expr)


def test_running_totals_accumulate_across_range_partitions(session):
    totals = running_totals(
        make_skewed_df(session, 600), ["key"], [F.desc("id")], ["id"]
    ).collect()
    assert len(totals) == 600
    for key in (7, None, 10):
        rows = sorted((row for row in totals if row.key == key), reverse=True)
        *prefix_sums, total = itertools.accumulate((row.id for row in rows), initial=0)
        assert [(row.id_before, row.id_total) for row in rows] == [
            (s, total) for s in prefix_sums
        ]


def test_range_partitions_are_balanced_with_skewed_keys(cramped):
    sizes = (
        partition_by_range(make_skewed_df(cramped), ["key"], ["id"])
        .groupBy(RANGE_ID_COL)
        .count()
        .collect()
    )
    assert len(sizes) == 4 and max(size for _, size in sizes) < 6000 / 3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_regular_join(cramped, how):
    fact_df = make_skewed_df(cramped, 600)
    lookup_df = cramped.range(300).selectExpr("id AS key", "-id AS value")
    assert_same_rows(
        lookup_join(fact_df, lookup_df, ["key"], how),
        fact_df.join(lookup_df, "key", how),
    )


def test_salting_splits_hot_keys_including_null(spark):
    fact_df = make_skewed_df(spark)
    salted_df, _ = add_salt(
        fact_df, fact_df, ["key"], find_hot_keys(fact_df, ["key"]), 8, "lane"
    )
    assert (
        max(row["count"] for row in salted_df.groupBy("key", "lane").count().collect())
        < 2000 / 6
    )


def test_find_frequent_keys_scans_input_once(cramped):
    rows_read = cramped.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    fact_df = make_skewed_df(cramped)
    hashes_df = (
        fact_df.filter("key = 7 OR key IS NULL").selectExpr("xxhash64(key)").distinct()
    )
    expected = sorted(row[0] for row in hashes_df.collect())
    assert (
        find_frequent_keys(fact_df.mapInArrow(count_rows, fact_df.schema), ["key"], 1)
        == expected
    )
    assert rows_read.value == 6000
    assert find_frequent_keys(fact_df, ["key"], 2002) == []
    assert find_frequent_keys(fact_df.filter("id < 0"), ["key"], 1) == []
    # Each key's share of the rows is exactly at the threshold for splitting a key.
    assert (
        len(find_frequent_keys(fact_df.selectExpr("id % 16 AS key"), ["key"], 1)) == 16
    )


def test_lookup_is_broadcast_only_when_small(spark, cramped, odd_dir, capsys):
    assert "BroadcastHashJoin" in get_query_plan(
        fairness.logged_fairness_report(spark, odd_dir), capsys
    )
    assert "Broadcast" not in get_query_plan(
        fairness.logged_fairness_report(cramped, odd_dir), capsys
    )


def test_stratified_split_and_small_similarity_join_do_not_shuffle(
    spark, odd_dir, capsys
):
    for job in (training.stratified_split, retrieval.similarity_join):
        assert not re.search(
            "Exchange|Join|Cartesian", get_query_plan(job(spark, odd_dir), capsys)
        )


@pytest.mark.parametrize("larger", ["corpus", "queries"])
def test_search_above_broadcast_threshold_does_not_shuffle_vectors(
    spark, cramped, odd_dir, monkeypatch, capsys, larger
):
    def run_search(session):
        inputs = [
            read_query_vectors(session, odd_dir),
            read_document_vectors(session, odd_dir),
        ]
        queries, docs = inputs if larger == "corpus" else inputs[::-1]
        return search_top_k(
            queries.toDF("q_id", "embedding"), docs.toDF("doc_id", "embedding")
        )

    def checkpoint_spy(df):
        plans.append(get_query_plan(df, capsys))
        return workspace.checkpoint(df)

    plans = []
    monkeypatch.setattr(tiles, "checkpoint", checkpoint_spy)
    assert_same_rows(run_search(cramped), run_search(spark), tolerance=0)
    assert len(plans) > 1 and not any("Exchange" in plan for plan in plans)


def test_auc_range_partitions_scores_once(spark, odd_dir, capsys):
    plan = get_query_plan(evaluation.logged_model_metrics(spark, odd_dir), capsys)
    # There must be no extra shuffle between the range shuffle and the per-range aggregate.
    nodes = re.findall(r"\+- (\w+) \(\d+\)", plan)
    map_index = nodes.index("MapInArrow")
    nearby_nodes = nodes[map_index - 2 : map_index + 3]
    assert nearby_nodes == [
        "HashAggregate",
        "Project",
        "MapInArrow",
        "Sort",
        "Exchange",
    ]
    assert plan.count("rangepartitioning") == 1


def test_fairness_stream_broadcasts_micro_batch_in_patient_join(
    spark, odd_dir, tmp_path, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    score_log = read_stream(session, odd_dir, "score_log", str(tmp_path))
    feed = track_fairness(
        score_log, read_table(session, odd_dir, "patients_shifted"), str(tmp_path)
    )
    feed.changes(
        read_labeled_scores(session, odd_dir, "patient_id", "scored_at"), 0
    ).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning(patient_id" not in plan
    assert "FileScan" not in plan


def test_match_outcomes_prefilters_only_potentially_skewed_streams(
    spark, odd_dir, tmp_path, capsys
):
    work_dir = str(tmp_path)
    streams = [
        read_stream(spark, odd_dir, name, work_dir)
        for name in ("score_log", "outcome_reports")
    ]
    for skewed_keys, n_prefiltered in (
        (SkewedPatientKeys(), 0),
        (SkewedPatientKeys([1], (), 4), 1),
        (None, 2),
    ):
        match_outcomes(*streams, work_dir, skewed_keys).stream.explain()
        plan = capsys.readouterr().out
        assert (plan.count("MapInArrow"), plan.count("StreamingDeduplicate")) == (
            n_prefiltered,
            2,
        )


def test_connected_components_on_path_and_star_graphs(session):
    path = np.random.default_rng(0).permutation(1500).tolist()
    edges = [
        *zip(path, path[1:]),
        *((9999, n) for n in range(2000, 3000)),
        (5000, 5000),
    ]
    components_df = connected_components(
        session.createDataFrame(edges, "a long, b long")
    )
    expected = [(n, 0) for n in range(1, 1500)] + [
        (n, 2000) for n in (*range(2001, 3000), 9999)
    ]
    assert sorted(components_df.collect()) == expected


def test_cleanup_removes_only_unused_intermediate_tables(spark, odd_dir):
    def count_tables() -> int:
        shared_dir = Path(workspace.get_shared_folder(spark).removeprefix("file:"))
        return len([*shared_dir.glob("**/rdd-*"), *shared_dir.glob("**/scratch-*")])

    source_df = spark.read.parquet(f"{odd_dir}/sites.parquet")
    initial_count = count_tables()
    with workspace.scratch_scope() as retain:
        retained_df = retain(
            workspace.checkpoint(
                workspace.write_scratch_table(workspace.checkpoint(source_df))
            )
        )
        workspace.release(source_df)
    assert (retained_df.count(), count_tables()) == (
        source_df.count(),
        initial_count + 1,
    )
    indexing.index_cells(spark, odd_dir)
    assert count_tables() == initial_count + 3


def test_scans_use_column_pruning_and_predicate_pushdown(spark, odd_dir, capsys):
    plan = get_query_plan(evaluation.logged_model_metrics(spark, odd_dir), capsys)
    assert (
        "ReadSchema: struct<score_id:bigint,model_name:string,y_true:int,y_score:double>"
        in plan
    )
    assert "GreaterThanOrEqual(y_score,0.0)" in plan and "In(y_true, [0,1])" in plan


def test_top_k_limit_is_applied_before_shuffle(spark, odd_dir, capsys):
    plan = get_query_plan(evaluation.top_risk_patients(spark, odd_dir), capsys)
    assert "row_number(), 20, Partial" in plan


def test_two_stage_term_aggregation_matches_single_stage(cramped, odd_dir, monkeypatch):
    corpus = fit_corpus(
        cramped.read.parquet(f"{odd_dir}/guide_docs.parquet"), "doc_id", "text"
    )
    single_stage_values = svd.decompose(corpus, 40).singular_values
    monkeypatch.setattr(sparse_blocks, "_MAX_FAN_IN", 1)
    np.testing.assert_allclose(
        svd.decompose(corpus, 40).singular_values, single_stage_values, rtol=1e-5
    )


def test_checkpoint_on_cluster_requires_shared_directory(spark, monkeypatch):
    monkeypatch.setattr(workspace, "CHECKPOINT_SETTING", "spark.modelward.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="all executors share"):
        workspace.checkpoint(spark.range(1))
