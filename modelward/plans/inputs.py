"""Readers for the cleaned inputs shared by several jobs."""

from pyspark.sql import DataFrame, SparkSession

from modelward.operators.embeddings import filter_valid_vectors
from modelward.operators.joins import lookup_join
from modelward.operators.judgements import parse_id_list
from modelward.operators.score_log import filter_labelled_scores
from modelward.sources.schemas import FEATURES, LABEL
from modelward.sources.tables import read_table

SCORE_COLUMNS = ("score_id", "model_name", "y_true", "y_score")


def read_patients(
    spark: SparkSession, data_dir: str, table: str, *extra_columns: str
) -> DataFrame:
    """Read the id, features, label and any ``extra_columns`` from a patient snapshot."""
    return read_table(
        spark, data_dir, table, ["patient_id", *FEATURES, LABEL, *extra_columns]
    )


def read_snapshots(
    spark: SparkSession, data_dir: str, *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Read the same columns from the baseline and production snapshots."""
    return (
        read_table(spark, data_dir, "patients", columns),
        read_table(spark, data_dir, "patients_shifted", columns),
    )


def score_log(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Read ``SCORE_COLUMNS`` and any ``extra_columns`` from the raw score log."""
    return read_table(spark, data_dir, "score_log", [*SCORE_COLUMNS, *extra_columns])


def read_labeled_scores(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read the deduplicated log rows that have a valid score and a known outcome."""
    return filter_labelled_scores(score_log(spark, data_dir, *extra_columns)).distinct()


def read_scores_with_attributes(
    spark: SparkSession,
    data_dir: str,
    attributes: list[str],
    *extra_columns: str,
    how: str = "inner"
) -> DataFrame:
    """Read deduplicated labelled scores joined to patient attributes in the production snapshot."""
    scores = filter_labelled_scores(
        score_log(spark, data_dir, "patient_id", *extra_columns)
    )
    patients = read_table(
        spark, data_dir, "patients_shifted", ["patient_id", *attributes]
    )
    return lookup_join(
        scores.distinct(), patients, ["patient_id"], how, key_source=scores
    )


def read_document_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents that have a valid embedding."""
    return filter_valid_vectors(read_table(spark, data_dir, "doc_vectors"))


def read_query_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the queries that have a valid embedding."""
    return filter_valid_vectors(read_table(spark, data_dir, "query_vectors"))


def read_judgements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each question's ``q_id`` and its set of ground-truth document ids, ``gt_ids``."""
    qa_pairs = read_table(spark, data_dir, "qa_pairs", ["q_id", "gt_doc_ids"])
    return parse_id_list(qa_pairs, "gt_doc_ids").drop("gt_doc_ids")
