"""Test source mixing against a Python reference, and the splitting tree against its expected distribution."""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from modelward.llm import jobs, mixing
from modelward.llm.columns import word_count
from modelward.llm.mixing import sample_mix, plan_mix
from modelward.llm.splitting_tree import (
    allocate_blocks_to_shards,
    sample_hypergeometric_sql,
)
from tests.llm.support import (
    to_multiset,
    make_edge_case_documents,
    make_random_text,
    table,
    with_conflicting_columns,
    words,
)

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def reference_mixing_targets(sizes: dict, total_share: float = 1.5) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining_budget = total_share * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        targets = {
            s: remaining_budget * weights[s] / uncapped_weight
            for s in weights
            if s not in capped
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source, t in targets.items()
            if t > 2 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_mix_meets_source_targets_with_balanced_shards(spark, cramped):
    sources = ["big", "big", "big", "Zed", "é", None, "big", "\U0001f600", "\uffee"]
    docs = [
        (n, make_random_text(n, 5 + n % 40), sources[n % 9]) for n in range(20, 920)
    ]
    docs += [
        (n, text, "Zed" if words(text) else "wordless")
        for n, text in make_edge_case_documents()[:12]
    ]
    sizes = Counter()
    for _, text, source in docs:
        sizes[source] += len(words(text))

    def run_mix(session, data):
        data = with_conflicting_columns(
            table(session, data, SOURCE_DOCUMENT_SCHEMA), "row", "draw", "shard"
        )
        settings = {
            "total_share": 1.5,
            "max_repeats": 2,
            "block_size": 100,
            "shard_blocks": 50,
        }
        plan = plan_mix(
            data, (5, 2, 1), word_count("text"), jobs.document_key(), **settings
        )
        return plan, sample_mix(data, plan, jobs.document_key())

    plan, mixed_df = run_mix(spark, docs)
    rows = mixed_df.collect()
    targets = reference_mixing_targets(sizes)
    assert {
        row.source: row.target for row in plan.targets().collect()
    } == pytest.approx(targets)
    assert to_multiset(rows) == to_multiset(run_mix(cramped, docs[::-1])[1]) and rows[
        0
    ][3:5] == ("own row", "own draw")
    assert not to_multiset(row[:3] for row in rows) - to_multiset(docs * 2)

    counts_by_shard = defaultdict(Counter)
    for row in rows:
        counts_by_shard[row.shard][row.source] += len(words(row.text))
    total_counts = sum(counts_by_shard.values(), Counter())
    assert all(
        abs(total_counts[source] - target) <= 60 for source, target in targets.items()
    )
    assert len(counts_by_shard) == plan.n_shards > 5
    for shard_counts in counts_by_shard.values():
        assert shard_counts.total() == pytest.approx(
            total_counts.total() / plan.n_shards, rel=0.25
        )
        big_share = total_counts["big"] / total_counts.total()
        assert shard_counts["big"] / shard_counts.total() == pytest.approx(
            big_share, abs=0.2
        )


def test_named_weights_exclude_unlisted_sources(spark):
    docs_df = table(
        spark, [(n, "word", "abc"[n % 3]) for n in range(300)], SOURCE_DOCUMENT_SCHEMA
    )
    plan = plan_mix(
        docs_df, {"a": 3, "b": 1}, word_count("text"), F.col("doc_id"), total_share=0.4
    )
    counts_df = sample_mix(docs_df, plan, F.col("doc_id")).groupBy("source").count()
    assert dict(counts_df.collect()) == {"a": 90, "b": 30}


def test_hypergeometric_sampling_matches_inverse_cdf(spark):
    samples_df = spark.range(10_000).selectExpr(
        sample_hypergeometric_sql("30L", "20L", "14L", "(id + 0.5) / 10000")
    )
    counts = Counter(row[0] for row in samples_df.collect())
    for k in range(15):
        probability = math.comb(20, k) * math.comb(10, 14 - k) / math.comb(30, 14)
        assert counts[k] == pytest.approx(10_000 * probability, abs=1)
    billion = "1000000000L"
    sample_sql = sample_hypergeometric_sql(
        f"4 * {billion}", billion, f"2 * {billion}", "0.5"
    )
    median_df = spark.range(1).selectExpr(sample_sql)
    assert median_df.first()[0] == pytest.approx(5e8, abs=1)


def test_allocation_meets_exact_quotas_with_random_permutation_variance(spark):
    quotas = {0: 10_000, 1: 0, 2: 1, 3: 19_999}
    n_shards = 300
    quotas_df = table(spark, quotas.items(), "source_number int, quota bigint")
    allocation = (
        allocate_blocks_to_shards(quotas_df, 30_000, n_shards)
        .toPandas()
        .sort_values("first")
    )
    assert allocation.groupby("shard").n.sum().to_dict() == dict.fromkeys(
        range(n_shards), 100
    )
    for source, source_rows in allocation.groupby("source_number"):
        assert [*source_rows["first"], quotas[source]] == [0, *source_rows.n.cumsum()]
    assert np.var(allocation.n[allocation.source_number == 0]) == pytest.approx(
        100 * 2 / 9, rel=0.25
    )


def test_allocation_of_many_sources_runs_in_multiple_tasks(spark):
    quotas_df = spark.range(30_000).selectExpr(
        "int(id) AS source_number", "1 + id % 3 AS quota"
    )
    allocation = (
        allocate_blocks_to_shards(quotas_df, 60_000, 16)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert (
        allocation.groupby("shard").n.sum().tolist() == [3750] * 16
        and allocation.task.nunique() == 8
    )
    assert allocation.groupby("source_number").n.sum().tolist() == [1, 2, 3] * 10_000
    blocks_by_source_range = allocation.groupby(
        ["shard", allocation.source_number // 10_000]
    ).n.sum()
    assert blocks_by_source_range.std() == pytest.approx(
        math.sqrt(3750 * 2 / 9 * 15 / 16), rel=0.3
    )


@pytest.mark.parametrize("docs", [[], make_edge_case_documents()], ids=["empty", "odd"])
def test_job_reports_edge_case_rows_and_very_long_texts(spark, tmp_path, docs):
    docs = [(*row, [None, "a", "b"][i % 3]) for i, row in enumerate(docs)]
    docs_df = with_conflicting_columns(
        table(spark, docs, SOURCE_DOCUMENT_SCHEMA), "size", "row", "key"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    report = jobs.source_mix(spark, str(tmp_path)).collect()
    sizes = Counter()
    for _, text, source in docs:
        sizes[source] += len(words(text))
    assert to_multiset(row[:3] for row in report) == to_multiset(
        (n, len(words(t)), sizes[s]) for n, t, s in docs
    )
    for source, target in reference_mixing_targets(sizes).items():
        source_rows = [row for row in report if row.source_size == sizes[source]]
        assert all(
            row.target == pytest.approx(target) and row.taken <= 2 * row.size
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_accepts_empty_input_and_rejects_too_many_sources(spark, monkeypatch):
    empty_df = table(spark, [], SOURCE_DOCUMENT_SCHEMA)
    size = word_count("text")
    key = jobs.document_key()
    assert sample_mix(empty_df, plan_mix(empty_df, [1], size, key), key).collect() == []
    monkeypatch.setattr(mixing, "MAX_SOURCES", 1)
    with pytest.raises(ValueError, match="at most 1 sources"):
        plan_mix(
            table(spark, [(1, "a", "a"), (2, "b", "b")], SOURCE_DOCUMENT_SCHEMA),
            [1],
            size,
            key,
        )


def test_job_reports_every_document(spark, sample_dir):
    docs = pd.read_parquet(f"{sample_dir}/documents.parquet")
    report = jobs.source_mix(spark, sample_dir).toPandas().merge(docs)
    assert len(report) == len(docs)
    assert report["size"].tolist() == [len(words(text)) for text in report.text]
    assert (report.taken / report["size"]).isin([0, 1, 2]).all()
    targets = reference_mixing_targets(report.groupby("source")["size"].sum().to_dict())
    for source, source_rows in report.groupby("source"):
        assert set(source_rows.source_size) == {source_rows["size"].sum()}
        assert source_rows.target.tolist() == pytest.approx(
            [targets[source]] * len(source_rows)
        )
        assert (
            abs(source_rows.taken.sum() - targets[source])
            <= source_rows["size"].max() / 2
        )
