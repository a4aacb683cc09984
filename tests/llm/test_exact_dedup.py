"""Test exact deduplication against Python and SQL reference implementations."""

import hashlib
from collections import defaultdict

import duckdb
import pytest

from modelward.llm import exact_dedup, jobs
from modelward.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    fold_case_and_spaces,
)
from modelward.llm.jobs_sql import EXACT_DUPLICATE_GROUPS
from tests.llm.support import (
    to_multiset,
    make_edge_case_documents,
    table,
    with_conflicting_columns,
)

SKEWED_DUPLICATES = [
    (n, "copy " * 20 if n % 3 else "copy " * 20 + str(n // 6)) for n in range(100, 700)
]


def reference_exact_dedup(docs: list[tuple], select_id) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in docs:
        ids_by_text[text or ""].append(doc_id)
    rows = []
    for text, ids in ids_by_text.items():
        keep_id = select_id((n for n in ids if n is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        keep_index = ids.index(keep_id)
        rows += [
            (n, keep_id, len(ids), i == keep_index, digest) for i, n in enumerate(ids)
        ]
    return rows


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_duplicate_groups_span_partitions_and_batches(session, keep, choose):
    docs = make_edge_case_documents() + SKEWED_DUPLICATES
    result_df = find_exact_duplicates(
        with_conflicting_columns(table(session, docs), "id", "kept"), keep=keep
    )
    assert to_multiset(result_df) == to_multiset(reference_exact_dedup(docs, choose))


def test_skewed_group_is_split_across_range_partitions(cramped):
    df = table(cramped, SKEWED_DUPLICATES).selectExpr(
        "doc_id AS id", "binary(text) AS content"
    )
    max_size_row = (
        exact_dedup._sort_and_label_runs(df, "smallest").selectExpr("max(size)").first()
    )
    assert max_size_row[0] < 400 / 2


def test_drop_duplicates_keeps_one_full_row_per_text(session):
    conflicting_cols = "id", "content", "payload", "run", "a.b"
    df = with_conflicting_columns(
        table(session, make_edge_case_documents() + SKEWED_DUPLICATES),
        *conflicting_cols,
    )
    deduped_df = drop_exact_duplicates(df)
    texts = {
        hashlib.sha256((t or "").encode()).hexdigest(): t
        for _, t in make_edge_case_documents() + SKEWED_DUPLICATES
    }
    passthrough_values = tuple(f"own {name}" for name in conflicting_cols)
    reference_rows = reference_exact_dedup(
        make_edge_case_documents() + SKEWED_DUPLICATES, min
    )
    expected = [
        (n, texts[digest], *passthrough_values)
        for n, _, _, is_kept, digest in reference_rows
        if is_kept
    ]
    assert deduped_df.columns == df.columns and to_multiset(deduped_df) == to_multiset(
        expected
    )


def test_deduplicates_on_normalised_text_and_preserves_original(spark):
    df = table(spark, [(1, " A  b"), (2, "a\tB\n"), (3, "a b"), (4, "ab")])
    deduped_df = drop_exact_duplicates(df, normalise=fold_case_and_spaces)
    assert to_multiset(deduped_df) == to_multiset([(1, " A  b"), (4, "ab")])


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(table(spark, [])).collect() == []
    assert drop_exact_duplicates(table(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(EXACT_DUPLICATE_GROUPS).fetchall()
    assert to_multiset(jobs.exact_duplicate_groups(spark, sample_dir)) == to_multiset(
        expected
    )
