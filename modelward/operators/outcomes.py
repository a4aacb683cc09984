"""Merge late-arriving and corrected outcome reports into the label table."""

from pyspark.sql import DataFrame

from modelward.functions.sql import named, quoted
from modelward.operators.split import labelled


def snapshot_labels(snapshot: DataFrame, id_col: str, label: str) -> DataFrame:
    """Convert a snapshot's labels to the label table schema."""
    return snapshot.select(
        id_col,
        label,
        *named(
            reported_at="CAST(NULL AS timestamp_ntz)",
            report_id="bigint(NULL)",
            in_snapshot="true",
            snapshot_label=quoted(label),
        ),
    )


def reported_labels(reports: DataFrame, id_col: str, label: str) -> DataFrame:
    """Return each id's latest report with a valid label (0 or 1), in the label table schema."""
    snapshot_defaults = named(in_snapshot="false", snapshot_label="int(NULL)")
    valid_reports = labelled(reports, label).select(
        id_col, label, "reported_at", "report_id", *snapshot_defaults
    )
    return merge_labels(valid_reports, id_col, label)


def merge_labels(labels: DataFrame, id_col: str, label: str) -> DataFrame:
    """Deduplicate to one row per id, keeping the label from the latest report.

    Ties are broken by the highest ``report_id``, and any report takes precedence over the snapshot.
    The merge is idempotent: row order and duplicate reports do not affect the result.
    """
    latest_report = f"max(struct(reported_at, report_id, {quoted(label)}))"
    return labels.groupBy(id_col).agg(
        *named(
            **{
                name: f"{latest_report}.{quoted(name)}"
                for name in (label, "reported_at", "report_id")
            },
            in_snapshot="any(in_snapshot)",
            snapshot_label="max(snapshot_label)",
        )
    )


def with_label_status(labels: DataFrame, id_col: str, label: str) -> DataFrame:
    """Return each id's label, ``report_id`` and change ``status`` relative to the snapshot."""
    status = f"""CASE
        WHEN NOT in_snapshot THEN 'inserted'
        WHEN {quoted(label)} <=> snapshot_label THEN 'unchanged'
        WHEN snapshot_label IS NULL THEN 'filled'
        ELSE 'corrected'
    END"""
    return labels.select(id_col, label, "report_id", *named(status=status))
