"""Remove boilerplate lines by finding templates that recur across documents.

A first pass computes the size of each template tree leaf. Most leaves have too few lines to reach
the threshold and are skipped. The remaining lines are shuffled once into pools (groups of bounded
size) and parsed there. A large leaf is salted across several pools, which then exchange their vote
counts, so leaf size is not limited.

Long lines rarely repeat by chance, so an exact match between two texts is enough to flag them.
These lines are compared by hash. Long lines are also likely to be real content, so one occurrence
is always retained, regardless of how many texts share the line or its template.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from modelward.functions.matrices import blocks_of
from modelward.functions.sql import unique_column_name, named
from modelward.llm.columns import column, sanitize_text
from modelward.llm.template_tree import (
    TemplateTree,
    compute_vote_keys,
    tokenize_and_mask,
)
from modelward.llm.tokens import CHUNK_BYTES, segment_positions
from modelward.operators.joins import lookup_join
from modelward.workspace import (
    block_bytes,
    checkpoint,
    scratch_scope,
    write_scratch_table,
    get_shuffle_partitions,
    repartition_across_cores,
)

MIN_DOCUMENTS = 5
MAX_SHORT_WORDS = 50

# Per-line storage overhead in a pool, excluding the line's own bytes.
_LINE_OVERHEAD_BYTES = 48
_LINES_SCHEMA = "text_key binary, line_number int, line string, leaf bigint"
_DIGESTS_SCHEMA = "text_key binary, line_number int, digest binary"
_TEMPLATES_SCHEMA = (
    "template string, n_texts bigint, text_keys array<binary>, line_numbers array<int>"
)


def find_recurring_lines(
    docs: DataFrame,
    text: str = "text",
    min_documents: int = MIN_DOCUMENTS,
    tree: TemplateTree = TemplateTree(),
    max_short_words: int = MAX_SHORT_WORDS,
) -> DataFrame:
    """Find lines whose template occurs in at least ``min_documents`` texts, plus long duplicates.

    The result has ``text_key`` (a hash of the text), the zero-based ``line_number``, the
    ``template`` and its ``n_documents``. Identical texts count once, so duplicate documents are not
    mistaken for boilerplate. Blank lines and lines containing only variables have no template.

    Any other line longer than ``max_short_words`` that appears verbatim in two distinct texts is
    returned with a NULL template. For these lines, and for templates of that length, the first
    occurrence in the text with the smallest key is excluded, so that no paragraph is removed from
    the corpus entirely.
    """
    texts = repartition_across_cores(
        docs.select(*named(text_key=_text_key(text), text=sanitize_text(text)))
    )
    lines = texts.mapInArrow(partial(_route_lines, tree=tree), _LINES_SCHEMA)
    with scratch_scope() as keep:
        pooled_lines = _assign_pools(lines, min_documents)
        # Each vote key (cell) has at most one row per pool, which bounds the window partition size.
        vote_counts = _group_by_pool(pooled_lines.filter("is_split")).applyInArrow(
            _count_votes, "pool int, cell bigint, votes bigint"
        )
        external_votes_sql = "sum(votes) OVER (PARTITION BY cell) - votes AS n"
        external_votes = vote_counts.selectExpr("pool", "cell", external_votes_sql)
        cogrouped = _group_by_pool(pooled_lines).cogroup(
            _group_by_pool(external_votes.filter("n > 0"))
        )
        parsed = cogrouped.applyInArrow(
            lambda pool, votes: _extract_pool_templates(
                pool, votes, tree, min_documents
            ),
            _TEMPLATES_SCHEMA,
        )
        template_dups = _find_template_duplicates(
            write_scratch_table(parsed), min_documents, max_short_words
        )
        exact_dups = _find_long_line_duplicates(texts, max_short_words)
        exact_dups = exact_dups.join(
            template_dups, ["text_key", "line_number"], "left_anti"
        )
        return keep(
            checkpoint(template_dups.unionByName(exact_dups, allowMissingColumns=True))
        )


def drop_lines(docs: DataFrame, lines: DataFrame, text: str = "text") -> DataFrame:
    """Remove the lines found by ``find_recurring_lines`` and add ``n_lines`` and ``n_dropped_lines``.

    All rows are retained, and the remaining lines are preserved byte for byte. A NULL text stays
    NULL and has zero lines; a text with all lines removed becomes empty. Texts and lines may be of
    any length, and identical texts get the same result regardless of id. Existing columns with the
    added names are overwritten. Empty input returns no rows.
    """
    key_col = unique_column_name(docs, "_text_key")
    dropped_col = unique_column_name(docs, "_dropped")
    dropped_by_text = lines.groupBy(F.col("text_key").alias(key_col))
    dropped_by_text = checkpoint(
        dropped_by_text.agg(F.collect_list("line_number").alias(dropped_col))
    )
    joined = lookup_join(
        docs.withColumn(key_col, _text_key(text)), dropped_by_text, [key_col], "left"
    )

    lines_col = unique_column_name(joined, "_lines")
    joined = joined.withColumn(lines_col, F.split(column(text), "\n"))
    n_lines = F.array_size(lines_col)
    retained_indices = F.array_except(F.sequence(F.lit(0), n_lines - 1), dropped_col)
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda index: F.col(lines_col)[index]), "\n"
    )
    output_columns = {
        text: F.when(F.col(dropped_col).isNull(), column(text)).otherwise(cleaned_text),
        "n_lines": F.coalesce(n_lines, F.lit(0)).cast("bigint"),
        "n_dropped_lines": F.coalesce(F.array_size(dropped_col), F.lit(0)).cast(
            "bigint"
        ),
    }
    return joined.withColumns(output_columns).drop(key_col, dropped_col, lines_col)


def _text_key(text: str) -> Column:
    return F.substring(F.unhex(F.sha2(sanitize_text(text), 256)), 1, 16)


def _split_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield trimmed, non-blank lines, deduplicating texts per task to limit skew from duplicates."""
    seen_keys = set()
    for block in blocks_of(batches, 4 * CHUNK_BYTES):
        unseen_rows = {
            key: row
            for row, key in enumerate(block["text_key"].tolist())
            if key not in seen_keys
        }
        seen_keys.update(unseen_rows)
        block = block.take(pa.array(unseen_rows.values(), pa.int64()))
        split_texts = pc.split_pattern(block["text"], "\n")
        lines = {
            "text_key": block["text_key"].take(pc.list_parent_indices(split_texts)),
            "line_number": segment_positions(split_texts.offsets.to_numpy()).astype(
                np.int32
            ),
            "line": pc.ascii_trim_whitespace(split_texts.flatten()),
        }
        yield pa.record_batch(lines).filter(pc.not_equal(lines["line"], ""))


def _route_lines(
    batches: Iterator[pa.RecordBatch], tree: TemplateTree
) -> Iterator[pa.RecordBatch]:
    for lines in _split_lines(batches):
        yield lines.append_column("leaf", pa.array(tree.leaves(lines["line"])))


def _hash_long_lines(
    batches: Iterator[pa.RecordBatch], max_short_words: int
) -> Iterator[pa.RecordBatch]:
    for lines in _split_lines(batches):
        n_words = pc.list_value_length(pc.ascii_split_whitespace(lines["line"]))
        long_lines = lines.filter(pc.greater(n_words, max_short_words))
        digests = [
            hashlib.sha256(line.encode()).digest()[:16]
            for line in long_lines["line"].tolist()
        ]
        yield long_lines.drop_columns("line").append_column(
            "digest", pa.array(digests, pa.binary())
        )


def _find_template_duplicates(
    parsed: DataFrame, min_documents: int, max_short_words: int
) -> DataFrame:
    """Return all occurrences of each recurring template, excluding the first for long templates."""
    occurrences_sql = "arrays_zip(text_keys, line_numbers)"
    is_long = f"size(split(template, ' ')) > {max_short_words:d}"
    first_occurrence_sql = f"min(array_min({occurrences_sql})) FILTER (WHERE {is_long})"
    templates = parsed.groupBy("template").agg(
        *named(n_documents="sum(n_texts)", kept=first_occurrence_sql)
    )
    recurring = write_scratch_table(
        templates.filter(F.col("n_documents") >= min_documents)
    )
    duplicates_sql = f"inline(filter({occurrences_sql}, place -> NOT place <=> kept)) AS (text_key, line_number)"
    matched = lookup_join(parsed, recurring, ["template"])
    return matched.selectExpr(duplicates_sql, "template", "n_documents")


def _find_long_line_duplicates(texts: DataFrame, max_short_words: int) -> DataFrame:
    """Return all but the first occurrence of each long line shared by distinct texts."""
    hash_lines = partial(_hash_long_lines, max_short_words=max_short_words)
    lines = write_scratch_table(texts.mapInArrow(hash_lines, _DIGESTS_SCHEMA))
    occurrence_sql = "(text_key, line_number)"
    aggregates = named(
        n_documents="count(DISTINCT text_key)", kept=f"min({occurrence_sql})"
    )
    shared_digests = write_scratch_table(
        lines.groupBy("digest").agg(*aggregates).filter("n_documents > 1")
    )
    duplicates = lookup_join(lines, shared_digests, ["digest"]).filter(
        f"{occurrence_sql} != kept"
    )
    return duplicates.select("text_key", "line_number", "n_documents")


def _assign_pools(lines: DataFrame, min_lines: int) -> DataFrame:
    """Filter to leaves with at least ``min_lines`` lines, and add ``pool`` and ``is_split``.

    ``is_split`` marks leaves salted across several pools. Within a leaf, all lines of a text go to
    the same pool, so distinct text counts can be summed across pools.
    """
    spark = lines.sparkSession
    size_aggs = named(
        n_lines="count(*)", n_bytes=f"sum(octet_length(line) + {_LINE_OVERHEAD_BYTES})"
    )
    leaves = write_scratch_table(
        lines.groupBy("leaf").agg(*size_aggs).filter(F.col("n_lines") >= min_lines)
    )
    total_bytes = leaves.agg(F.sum("n_bytes")).first()[0] or 1
    n_pools = max(4 * total_bytes // block_bytes(spark), get_shuffle_partitions(spark))
    n_salt_buckets = F.least(
        F.ceil(F.col("n_bytes") * (2 * n_pools / total_bytes)), F.lit(n_pools)
    )
    candidates = lookup_join(
        lines, leaves.select("leaf", n_salt_buckets.alias("lanes")), ["leaf"]
    )
    pool_sql = (
        f"int((pmod(leaf, {n_pools}) + pmod(xxhash64(text_key), lanes)) % {n_pools})"
    )
    return write_scratch_table(
        candidates.select(*lines.columns, *named(pool=pool_sql, is_split="lanes > 1"))
    )


def _group_by_pool(df: DataFrame) -> GroupedData:
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), "pool").groupBy(
        "pool"
    )


def _deduplicate_lines(lines: pa.Table) -> pa.RecordBatch:
    """Drop duplicate lines emitted when several tasks process copies of the same text."""
    indexed = lines.append_column("row", pa.array(np.arange(len(lines))))
    grouped = indexed.group_by(["text_key", "line_number"], use_threads=False)
    first_rows = grouped.aggregate([("row", "min")])
    return pa.concat_batches(lines.take(first_rows["row_min"]).to_batches())


def _count_votes(pool: pa.Table) -> pa.Table:
    lines = _deduplicate_lines(pool)
    vote_keys = compute_vote_keys(
        tokenize_and_mask(lines["line"]), lines["leaf"].to_numpy()
    )
    vote_keys, votes = np.unique(vote_keys, return_counts=True)
    return pa.table(
        {
            "pool": pa.repeat(pool["pool"][0], len(vote_keys)),
            "cell": vote_keys,
            "votes": votes,
        }
    )


def _extract_pool_templates(
    pool: pa.Table, external_votes: pa.Table, tree: TemplateTree, min_votes: int
) -> pa.Table:
    """Group a pool's lines by template, combining local votes with those from other pools."""
    lines = _deduplicate_lines(pool)
    tokens = tokenize_and_mask(lines["line"])
    vote_keys = pa.array(
        compute_vote_keys(tokens, lines["leaf"].to_numpy())
    ).dictionary_encode()
    votes = np.bincount(vote_keys.indices)
    votes[
        pc.index_in(external_votes["cell"], vote_keys.dictionary).to_numpy()
    ] += external_votes["n"].to_numpy()

    line_indices, templates = tree.templates(
        tokens, votes[vote_keys.indices], min_votes
    )
    parsed = pa.table(lines.take(line_indices).append_column("template", templates))
    aggregates = [
        ("text_key", "count_distinct"),
        ("text_key", "list"),
        ("line_number", "list"),
    ]
    by_template = parsed.group_by("template", use_threads=False).aggregate(aggregates)
    return by_template.rename_columns(
        ["template", "n_texts", "text_keys", "line_numbers"]
    )
