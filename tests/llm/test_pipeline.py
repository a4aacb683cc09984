"""Test the corpus pipeline, validating each stage against its own input."""

import zlib
from pathlib import Path

import pandas as pd
import pytest

import corpus_pipeline
from modelward.llm.packing import assemble_sequences
from modelward.workspace import write_scratch_table, get_shared_folder
from tests.llm.support import (
    apply_random_edits,
    make_edge_case_documents,
    make_random_text,
    table,
    with_conflicting_columns,
)
from tests.llm.test_packing import tokenize_document

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_inputs(spark, input_dir, texts: list[tuple]) -> str:
    docs = [
        (n, text, None, [None, "a", "b"][i % 3], None)
        for i, (n, text) in enumerate(texts)
    ]
    docs_df = with_conflicting_columns(
        table(spark, docs, DOCUMENT_SCHEMA), "kept", "shard", "size", "_lane"
    )
    docs_df.write.parquet(f"{input_dir}/documents.parquet")
    labels = [(n, 1, None) for n, _ in texts[:20]] + [(None, None, None)]
    labels = table(spark, labels, "doc_id bigint, quality int, toxic int")
    labels.write.parquet(f"{input_dir}/labels.parquet")
    return str(input_dir)


def test_stages_produce_expected_rows_and_preserve_schema(session, tmp_path):
    clean = [(n, make_random_text(n, 150)) for n in range(100, 160)]
    low_quality = [
        (200, make_random_text(200, 150).replace(" ", "### ")),
        (201, "again and " * 90),
        (202, "short"),
    ]
    duplicates = [
        (300, clean[0][1]),
        (301, apply_random_edits(clean[1][1], 0, 1)),
        clean[2],
    ]
    input_dir = write_inputs(
        session,
        tmp_path,
        clean + low_quality + duplicates + make_edge_case_documents()[:12],
    )

    docs_df = session.read.parquet(f"{input_dir}/documents.parquet")
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = write_scratch_table(stage(session, docs_df, input_dir))
        assert (
            name == "packing"
            or result_df.dtypes == docs_df.dtypes
            and result_df.subtract(docs_df).isEmpty()
        )
        docs_df, ids_by_stage[name] = result_df, sorted(
            (row.doc_id or 0 for row in result_df.collect())
        )

    assert ids_by_stage["quality"] == sorted(
        [0, 0, 7, 7, 7, *range(100, 160), 102, 300, 301]
    )
    assert ids_by_stage["exact_dedup"] == [0, 7, 7, *range(101, 160), 300, 301]
    assert ids_by_stage["near_dedup"] == [0, 7, 7, *range(101, 160), 300]
    assert 1.4 < len(ids_by_stage["mixing"]) / len(ids_by_stage["near_dedup"]) < 1.6
    assert ids_by_stage["packing"] == ids_by_stage["mixing"]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_without_truncating_long_texts(
    spark, tmp_path, name, stage
):
    edge_cases = make_edge_case_documents()
    input_dir, (longest_id, longest_text) = (
        write_inputs(spark, tmp_path, edge_cases),
        edge_cases[12],
    )
    result = stage(
        spark, spark.read.parquet(f"{input_dir}/documents.parquet"), input_dir
    ).collect()
    longest_doc_rows = [row for row in result if row.doc_id == longest_id]
    if name == "packing":
        assert sum(row.length for row in result) == sum(
            len(tokenize_document(text)) for _, text in edge_cases
        )
        ids = b"".join(
            row.ids for row in sorted(longest_doc_rows, key=lambda row: row.start)
        )
        assert ids == tokenize_document(longest_text).tobytes()
    else:
        assert {row.text for row in longest_doc_rows} == {longest_text} and {
            row[:2] for row in result
        } <= set(edge_cases)
        expected_counts = {"quality": 6, "exact_dedup": 10, "near_dedup": 11}
        assert name == "mixing" or len(result) == expected_counts[name]


def test_run_cleans_up_intermediate_files_and_yields_training_sequences(
    spark, tmp_path, monkeypatch
):
    texts = {n: make_random_text(n, 150) for n in range(100, 130)} | {
        130: make_random_text(130, 5000)
    }
    # Other applications may share the configured directory, so write only to this application's subdirectory.
    monkeypatch.setattr(
        "modelward.workspace.CHECKPOINT_SETTING", "spark.modelward.unset"
    )
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    existing_files = set(shared_dir.rglob("part-*"))
    chunks_df = corpus_pipeline.run(
        spark, write_inputs(spark, tmp_path, list(texts.items()))
    )
    new_files = {
        file.as_uri() for file in set(shared_dir.rglob("part-*")) - existing_files
    }
    assert new_files == set(chunks_df.inputFiles())
    assert (
        chunks_df.groupBy("sequence_id", "doc_id", "start")
        .count()
        .where("count > 1")
        .isEmpty()
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(chunks_df).collect()
    }
    assert len(sequences) > 1
    for chunk in chunks_df.collect():
        expected = tokenize_document(texts[chunk.doc_id])[chunk.start :][
            :4096
        ].tobytes()
        assert (
            sequences[chunk.sequence_id][4 * chunk.offset :][: 4 * chunk.length]
            == expected
        )
        assert chunk.ids_crc32 == zlib.crc32(expected)


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [])).collect() == []


def test_sample_corpus_is_filtered_deduplicated_and_packed(spark, sample_dir):
    docs, labels = (
        pd.read_parquet(f"{sample_dir}/{t}.parquet") for t in ("documents", "labels")
    )
    chunks = corpus_pipeline.run(spark, sample_dir).toPandas()
    retained_docs = docs[docs.doc_id.isin(chunks.doc_id)]
    assert retained_docs.text.is_unique and len(retained_docs) > 0.6 * len(docs)
    assert retained_docs.merge(labels).quality.mean() > 0.99
    assert chunks.groupby(["doc_id", "start"]).size().max() == 2
    assert chunks.groupby("sequence_id").length.sum().max() <= 4096
