"""Sort-based exact deduplication.

Rows are range-partitioned on the normalised content and each partition is sorted externally, so
equal texts become adjacent. A single scan then compares each full text with the previous one. A run
is a sequence of equal texts within a partition, and its first row is the leader.

The partition key is the text's prefix, digest and id. This keeps the sampled range boundaries small
regardless of text length, and spreads heavily duplicated texts across partitions to avoid skew.
Only the first and last run of a partition can continue in another one; these boundary runs are
merged afterwards, again by comparing the full content.
"""

from collections.abc import Callable, Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelward.functions.matrices import blocks_of
from modelward.llm.columns import column
from modelward.operators.joins import lookup_join
from modelward.workspace import checkpoint

SPLITTER_BYTES = 48
_SCAN_BYTES = 4 << 20

KeepStrategy = Literal["smallest", "largest"]
Normalizer = Callable[[Column], Column]


def fold_case_and_spaces(text: Column) -> Column:
    """Lowercase the text, collapse whitespace and trim it. Intended as a ``normalise`` function."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def find_exact_duplicates(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    normalise: Normalizer | None = None,
    keep: KeepStrategy = "smallest",
) -> DataFrame:
    """Return each input row's id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Exactly one row is kept per group of equal texts: the one with the smallest or largest id, chosen
    arbitrarily if that id is repeated. NULL text is treated as empty. A NULL id is kept only if its
    group has no non-NULL id. Other columns are ignored, and empty input returns no rows.
    """
    runs = _sort_and_label_runs(
        docs.select(column(id).alias("id"), _normalize_content(text, normalise)), keep
    )
    rows = lookup_join(
        runs.drop("content"), _merge_boundary_runs(runs), ["run"], "left"
    )
    return rows.select(
        F.col("id").alias(id),
        F.expr("if(whole IS NULL, leader, whole.leader) AS keep_id"),
        F.expr("coalesce(whole.size, size) AS group_size"),
        F.expr("leads AND run = coalesce(whole.run, run) AS kept"),
        F.expr("lower(hex(digest)) AS text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    normalise: Normalizer | None = None,
    keep: KeepStrategy = "smallest",
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns unchanged.

    Full rows are carried through the sort, so the corpus is shuffled once and needs no join back.
    """
    content = _normalize_content(text, normalise)
    # Omit already-normalised text from the payload to avoid shuffling it twice.
    is_normalized = column(text).cast("binary").eqNullSafe(content)
    fields = {name: column(name) for name in docs.columns}
    fields[text] = F.when(~is_normalized, column(text))
    row = F.struct(*(value.alias(name) for name, value in fields.items()))
    payload = F.struct(row.alias("row"), is_normalized.alias("is_normal")).alias(
        "payload"
    )
    runs = _sort_and_label_runs(
        docs.select(column(id).alias("id"), content, payload), keep
    )

    leaders = lookup_join(
        runs.filter("leads"), _merge_boundary_runs(runs), ["run"], "left"
    )
    output_columns = {name: F.col("payload.row")[name] for name in docs.columns}
    normalized_text = F.when(
        F.col("payload.is_normal"), F.col("content").cast("string")
    )
    output_columns[text] = F.coalesce(normalized_text, output_columns[text])
    deduplicated = leaders.filter("run = coalesce(whole.run, run)")
    return deduplicated.select(
        *(value.alias(name) for name, value in output_columns.items())
    )


def _normalize_content(text: str, normalise: Normalizer | None) -> Column:
    raw_text = F.coalesce(column(text).cast("string"), F.lit(""))
    normalized = (
        raw_text if normalise is None else F.coalesce(normalise(raw_text), F.lit(""))
    )
    return normalized.cast("binary").alias("content")


def _sort_and_label_runs(rows: DataFrame, keep: KeepStrategy) -> DataFrame:
    """Sort rows of ``id, content`` and an optional ``payload``, and label each with its run.

    ``content`` and ``payload`` are retained only where needed downstream: on the leaders of
    boundary runs, or on all leaders if there is a payload.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep is 'smallest' or 'largest', not {keep!r}")
    id_order = F.asc_nulls_last("id") if keep == "smallest" else F.desc_nulls_last("id")
    prefix = F.substring("content", 1, SPLITTER_BYTES)
    digest = F.unhex(F.sha2("content", 256))
    sorted_rows = (
        rows.withColumns({"head": prefix, "digest": digest})
        .repartitionByRange("head", "digest", id_order)
        .sortWithinPartitions("head", "digest", "content", id_order)
        .drop("head")
    )
    output_template = sorted_rows.selectExpr(
        "*",
        "true AS leads",
        "0L AS run",
        "id AS leader",
        "0L AS size",
        "true AS at_edge",
    )
    return checkpoint(
        sorted_rows.mapInArrow(_scan_range, output_template.schema.toNullable())
    )


def _scan_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label the runs in a sorted partition. A pending run buffers its ids but only one text."""
    first_run = next_run = TaskContext.get().partitionId() << 32
    pending, last_text = [], None
    for block in blocks_of(batches, _SCAN_BYTES):
        texts = block["content"]
        text_changed = pc.not_equal(texts[1:], texts[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_leader = np.concatenate([[texts[0].as_py() != last_text], text_changed])
        last_text = texts[-1].as_py()
        block = _nullify_large_columns(block, ~is_leader).append_column(
            "leads", pa.array(is_leader)
        )
        if is_leader.any():
            last_run_start = np.flatnonzero(is_leader)[-1]
            completed = pa.concat_batches([*pending, block[:last_run_start]])
            if len(completed):
                yield _label_runs(completed, next_run, edge_run=first_run)
                next_run += completed["leads"].true_count
            pending, block = [], block[last_run_start:]
        pending.append(block)
    if pending:
        yield _label_runs(pa.concat_batches(pending), next_run, edge_run=next_run)


def _label_runs(batch: pa.RecordBatch, first_run: int, edge_run: int) -> pa.RecordBatch:
    """Add the run id, leader, size and boundary flag to each row in a batch of complete runs."""
    is_leader = batch["leads"].to_numpy(zero_copy_only=False)
    run_index = np.cumsum(is_leader) - 1
    is_boundary = first_run + run_index == edge_run
    if "payload" not in batch.schema.names:
        batch = _nullify_large_columns(batch, ~is_boundary)
    run_columns = {
        "run": first_run + run_index,
        "leader": batch["id"].take(np.flatnonzero(is_leader)[run_index]),
        "size": np.bincount(run_index)[run_index],
        "at_edge": is_boundary,
    }
    return pa.record_batch(dict(zip(batch.schema.names, batch.columns)) | run_columns)


def _nullify_large_columns(
    batch: pa.RecordBatch, null_mask: np.ndarray
) -> pa.RecordBatch:
    """Set ``content`` and ``payload`` to NULL in the rows where ``null_mask`` is true."""
    take_indices = pa.array(np.arange(len(batch)), mask=null_mask)
    for index, name in enumerate(batch.schema.names):
        if name in ("content", "payload"):
            batch = batch.set_column(index, name, batch[name].take(take_indices))
    return batch


def _merge_boundary_runs(runs: DataFrame) -> DataFrame:
    """Map each boundary run to ``whole``: the first run, leader and size of its merged group."""
    boundary_runs = checkpoint(
        runs.filter("at_edge AND leads").select("content", "run", "leader", "size")
    )
    group_agg = "struct(min(run) AS run, min_by(leader, run) AS leader, sum(size) AS size) AS whole"
    # A group has at most one run per partition, which bounds the size of the collected list.
    groups = boundary_runs.groupBy("content").agg(
        F.expr(group_agg), F.collect_list("run").alias("runs")
    )
    return groups.select(F.explode("runs").alias("run"), "whole")
