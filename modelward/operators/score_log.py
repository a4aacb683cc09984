"""Clean the score log of deployed models. Rows with the same ``score_id`` are duplicates."""

from pyspark.sql import DataFrame

from modelward.operators.ordering import latest_per_group


def filter_valid_scores(log_df: DataFrame) -> DataFrame:
    """Return the records whose score is between 0 and 1."""
    return log_df.filter("y_score BETWEEN 0D AND 1D")


def filter_labelled_scores(log_df: DataFrame) -> DataFrame:
    """Return the records with a valid score and a label of 0 or 1."""
    return filter_valid_scores(log_df).filter("y_true IN (0, 1)")


def get_latest_scores(log_df: DataFrame) -> DataFrame:
    """Return the latest record per model and patient, breaking ties by highest ``score_id``."""
    return latest_per_group(
        log_df, ["model_name", "patient_id"], ["scored_at", "score_id"]
    )
