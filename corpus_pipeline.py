"""Corpus pipeline: filter, deduplicate, mix and pack raw documents into training sequences.

Every stage takes ``(spark, docs, sf_dir)``. All but the last preserve the schema of ``docs``,
including extra columns of any name. No stage truncates its input texts, and an empty input
produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from modelward.llm import jobs
from modelward.llm.columns import word_count
from modelward.llm.exact_dedup import drop_exact_duplicates
from modelward.llm.mixing import resample
from modelward.llm.near_dedup import drop_near_duplicates
from modelward.llm.quality import filter_by_quality
from modelward.workspace import release, scratch_scope, write_scratch_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and low-quality documents; NULL and empty texts count as short."""
    return filter_by_quality(docs, jobs.fit_quality_model(docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id; NULL is treated as empty text."""
    return drop_exact_duplicates(docs, keep=jobs.DEDUP_KEEP_STRATEGY)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates.

    NULL texts and texts with no words never match another document, so they are all kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, emitting each row up to twice with the same id.

    NULL is treated as its own source. NULL texts and texts with no words do not count towards a
    source's size, but are sampled like any other row. Documents are never split, so a very long
    one can make its source miss the target by half of that document's word count.
    """
    plan = jobs.plan_source_mix(docs, word_count("text"), jobs.document_key())
    return resample(docs, plan, jobs.document_key())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row, including duplicates, into sequences of 4,096 tokens.

    Each output row is a chunk with ``ids``, ``sequence_id`` and ``offset``, which is all that
    ``assemble_sequences`` needs to build one padded row per sequence. A NULL or empty text yields
    only the end-of-document token, long texts are split, and duplicates of a row are placed in
    different sequences.
    """
    return jobs.pack_with_ids(docs)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet to the shared scratch directory, read by the next
    stage, and deleted once that stage finishes. Only the final output remains on disk.
    """
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope() as retain:
            previous_docs, docs = docs, retain(
                write_scratch_table(stage(spark, docs, sf_dir))
            )
        release(previous_docs)
    return docs
