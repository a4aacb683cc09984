"""Streaming jobs over the score log, which contains late, duplicate and out-of-order rows."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelward.functions.measures import f1
from modelward.functions.sql import constant, named
from modelward.operators.fairness import (
    GAP_COLUMNS,
    group_count_exprs,
    with_fairness_gaps,
)
from modelward.operators.joins import (
    find_frequent_keys,
    salt_bucket_count,
    lookup_join,
    add_salt,
)
from modelward.operators.metrics import CONFUSION_COUNTS, SQUARED_ERROR
from modelward.operators.score_log import filter_labelled_scores, filter_valid_scores
from modelward.operators.scoring import apply_threshold
from modelward.operators.split import labelled
from modelward.plans.inputs import SCORE_COLUMNS
from modelward.sources.schemas import LABEL, PROTECTED_ATTRIBUTE
from modelward.sources.tables import read_table
from modelward.sources.versioned_table import VersionedTable
from modelward.streaming.feeds import (
    TableFeed,
    deduplicate_stream,
    create_aggregate_feed,
    read_stream,
)
from modelward.workspace import (
    block_bytes,
    checkpoint,
    run_concurrently,
    resolve_output_folder,
)

__all__ = [
    "stream_model_metrics",
    "stream_fairness_monitor",
    "stream_latest_risk",
    "stream_outcome_matching",
]

WINDOW_DAYS = 7
OUTCOME_WINDOW_DAYS = 60

# Estimated size of a join state row. A patient key is skewed if its rows would fill a block.
_STATE_ROW_BYTES = 512
_LOG_COLUMNS = (*SCORE_COLUMNS, "patient_id", "scored_at")
_REPORT_COLUMNS = ("report_id", "patient_id", LABEL, "reported_at")


class SkewedPatientKeys(NamedTuple):
    """The ``key_hash`` of each patient whose scores or reports are salted into ``lanes`` buckets.

    Each ``generation`` of these lists has its own output table and streaming state.
    """

    often_scored: Sequence[int] = ()
    often_reported: Sequence[int] = ()
    lanes: int = 1
    generation: int = 0


def track_model_metrics(
    score_log: DataFrame, folder: str, max_delay: str | None = None
) -> TableFeed:
    """Maintain ``model_metrics``: each model's daily confusion matrix, F1 and Brier score."""
    scores = deduplicate_stream(
        filter_labelled_scores(score_log), "score_id", "scored_at", max_delay
    )
    daily = (
        apply_threshold(scores)
        .groupBy("model_name", *named(score_date="date(scored_at)"))
        .agg(*named(**CONFUSION_COUNTS, brier=f"avg({SQUARED_ERROR})"))
        .select("model_name", "score_date", *CONFUSION_COUNTS, *named(f1=f1()), "brier")
    )
    return create_aggregate_feed(
        daily, folder, "model_metrics", ["model_name", "score_date"]
    )


def stream_model_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each deployed model's daily performance metrics as scores are logged."""
    folder = resolve_output_folder(spark, output_dir, "stream_model_metrics")
    return (
        track_model_metrics(_read_score_stream(spark, data_dir, folder), folder)
        .catch_up()
        .drop("batch")
    )


def track_fairness(
    score_log: DataFrame, patients: DataFrame, folder: str, max_delay: str | None = None
) -> TableFeed:
    """Maintain ``fairness_windows``: both fairness gaps per model and sliding seven-day window.

    Each micro-batch is pre-aggregated by patient and day before the join to avoid key skew, then by
    day before it is exploded into windows. Its counts are added to the stored totals. The patient
    table is projected and checkpointed once; each batch's counts are sized and broadcast to avoid
    shuffling it.
    """
    patient_groups = checkpoint(patients.select("patient_id", PROTECTED_ATTRIBUTE))
    count_exprs = {
        "n_rows": "sum(n)",
        **group_count_exprs(PROTECTED_ATTRIBUTE, size="n"),
    }

    def compute_window_counts(batch_df: DataFrame, batch_id: int) -> DataFrame:
        by_patient = checkpoint(
            apply_threshold(batch_df)
            .groupBy(
                "model_name",
                "patient_id",
                "y_true",
                "y_pred",
                *named(day="date(scored_at)"),
            )
            .agg(*named(n="count(*)"))
        )
        joined = lookup_join(patient_groups, by_patient, ["patient_id"])
        daily = joined.groupBy("model_name", "day").agg(*named(**count_exprs))
        start_expr = f"explode(transform(sequence(0, {WINDOW_DAYS - 1}), age -> date_sub(day, age)))"
        windows = daily.select(
            "model_name", *named(window_start=start_expr), *count_exprs
        )
        return with_fairness_gaps(windows, PROTECTED_ATTRIBUTE)

    def merge_window_counts(df: DataFrame) -> DataFrame:
        totals = named(**{name: f"sum({name})" for name in count_exprs})
        return with_fairness_gaps(
            df.groupBy("model_name", "window_start").agg(*totals), PROTECTED_ATTRIBUTE
        )

    scores = deduplicate_stream(
        filter_labelled_scores(score_log), "score_id", "scored_at", max_delay
    )
    return TableFeed(
        scores,
        folder,
        "fairness_windows",
        compute_window_counts,
        merge_window_counts,
        snapshot_every=1,
    )


def stream_fairness_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor each deployed model's fairness gaps over sliding seven-day windows."""
    folder = resolve_output_folder(spark, output_dir, "stream_fairness_monitor")
    patients = read_table(
        spark, data_dir, "patients_shifted", ["patient_id", PROTECTED_ATTRIBUTE]
    )
    windows = track_fairness(
        _read_score_stream(spark, data_dir, folder), patients, folder
    ).catch_up()
    return windows.select("model_name", "window_start", "n_rows", *GAP_COLUMNS)


def track_latest_risk(score_log: DataFrame, folder: str) -> TableFeed:
    """Maintain ``latest_risk``: the latest and highest score per patient and model.

    Both are max aggregates, unaffected by duplicates or arrival order, so the stream is stateless.
    """

    def aggregate_patient_risk(df: DataFrame) -> DataFrame:
        agg_exprs = named(
            newest="max(struct(scored_at, score_id, y_score))",
            peak_score="max(peak_score)",
        )
        latest = df.groupBy("model_name", "patient_id").agg(*agg_exprs)
        return apply_threshold(
            latest.select("model_name", "patient_id", "newest.*", "peak_score")
        )

    scores = filter_valid_scores(score_log).selectExpr("*", "y_score AS peak_score")
    return TableFeed(
        scores,
        folder,
        "latest_risk",
        changes=lambda batch_df, batch_id: aggregate_patient_risk(batch_df),
        merge=aggregate_patient_risk,
    )


def stream_latest_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain every patient's current and peak risk under each deployed model."""
    folder = resolve_output_folder(spark, output_dir, "stream_latest_risk")
    risks = track_latest_risk(
        _read_score_stream(spark, data_dir, folder), folder
    ).catch_up()
    return risks.select(
        "model_name",
        "patient_id",
        "score_id",
        "scored_at",
        "y_score",
        "y_pred",
        "peak_score",
    )


def match_outcomes(
    score_log: DataFrame,
    reports: DataFrame,
    folder: str,
    skew: SkewedPatientKeys | None = None,
    max_delay: str | None = None,
) -> TableFeed:
    """Join pending scores to reports from the next 60 days and append to ``matched_outcomes``.

    The stream-stream join buffers both sides in state, so ``skew`` must not change for the lifetime
    of the feed. Duplicates share a patient ID, so a side with no skewed patients has no heavily
    duplicated rows and skips map-side deduplication. Without ``skew`` the key distribution is
    unknown, so both sides are deduplicated map-side.
    """
    scores_skewed = skew is None or bool(skew.often_scored)
    reports_skewed = skew is None or bool(skew.often_reported)
    skew = skew or SkewedPatientKeys()
    pending = _filter_pending_scores(score_log).drop("y_true")
    outcomes = labelled(reports, LABEL)
    pending = deduplicate_stream(
        pending, "score_id", "scored_at", max_delay, may_flood=scores_skewed
    )
    outcomes = deduplicate_stream(
        outcomes, "report_id", "reported_at", max_delay, may_flood=reports_skewed
    )
    join_key = ["patient_id"]
    pending, outcomes = add_salt(
        pending, outcomes, join_key, skew.often_scored, skew.lanes, "score_lane"
    )
    outcomes, pending = add_salt(
        outcomes, pending, join_key, skew.often_reported, skew.lanes, "report_lane"
    )

    conditions = [
        f"s.{name} = r.{name}" for name in ("patient_id", "score_lane", "report_lane")
    ]
    conditions.append(
        f"reported_at BETWEEN scored_at AND scored_at + INTERVAL {OUTCOME_WINDOW_DAYS} DAYS"
    )
    if max_delay is not None:
        # Repeating the range on the watermarked columns lets Spark evict state. The extra day on
        # each side prevents the session time zone from affecting which rows match.
        conditions += [
            "reported_at_mark >= scored_at_mark - INTERVAL 1 DAY",
            f"reported_at_mark <= scored_at_mark + INTERVAL {OUTCOME_WINDOW_DAYS + 1} DAYS",
        ]
    joined = pending.alias("s").join(
        outcomes.alias("r"), F.expr(" AND ".join(conditions))
    )
    columns = (
        "score_id",
        "report_id",
        "model_name",
        "s.patient_id",
        f"{LABEL} AS y_true",
        "y_score",
    )
    table_name = (
        f"matched_outcomes_{skew.generation}" if skew.generation else "matched_outcomes"
    )
    return TableFeed(apply_threshold(joined.selectExpr(*columns)), folder, table_name)


def stream_outcome_matching(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join scores with a pending outcome to the outcome reports that arrive weeks later.

    Every run detects skewed patient keys and records them in ``hot_patients``. Rows in the join
    state cannot be re-salted, so a newly skewed key starts generation n: the history is replayed
    into the table ``matched_outcomes_<n>``, which supersedes the previous one.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_outcome_matching")
    score_log, reports, skew = run_concurrently(
        spark,
        lambda: _read_score_stream(spark, data_dir, folder),
        lambda: read_stream(
            spark, data_dir, "outcome_reports", folder, _REPORT_COLUMNS
        ),
        lambda: _get_skewed_patient_keys(spark, data_dir, f"{folder}/hot_patients"),
    )
    return match_outcomes(score_log, reports, folder, skew).catch_up()


def _get_skewed_patient_keys(
    spark: SparkSession, data_dir: str, path: str
) -> SkewedPatientKeys:
    """Return the stored skewed keys, committing a new generation if new ones are detected."""
    join_inputs = (
        _filter_pending_scores(read_table(spark, data_dir, "score_log", _LOG_COLUMNS)),
        read_table(spark, data_dir, "outcome_reports", _REPORT_COLUMNS),
    )
    row_threshold = block_bytes(spark) // _STATE_ROW_BYTES
    skew_table = VersionedTable(spark, path)
    keys_by_side = [
        find_frequent_keys(df, ["patient_id"], row_threshold) for df in join_inputs
    ]
    if skew_table.next_version:
        stored = SkewedPatientKeys(*skew_table.read().head())
        # Keys are never removed, so one that fluctuates around the threshold causes only one replay.
        keys_by_side = [
            sorted({*previous, *current})
            for previous, current in zip(stored, keys_by_side)
        ]
        if keys_by_side == list(stored[:2]):
            return stored
    skew = SkewedPatientKeys(
        *keys_by_side, salt_bucket_count(spark), skew_table.next_version
    )
    schema = "often_scored array<bigint>, often_reported array<bigint>, lanes int, generation int"
    skew_df = spark.range(0, 1, 1, 1).select(
        constant(skew._asdict(), schema).alias("hot")
    )
    skew_table.replace(skew_df.select("hot.*"))
    return skew


def _filter_pending_scores(score_log: DataFrame) -> DataFrame:
    return filter_valid_scores(score_log).filter("y_true IS NULL")


def _read_score_stream(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    return read_stream(spark, data_dir, "score_log", folder, _LOG_COLUMNS)
