"""Helpers for reading runtime metrics from a query's executed plan."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute the query and return the number of rows written by each shuffle."""
    return _collect_metric_values(df, "shuffleRecordsWritten")


def count_files_read(df: DataFrame) -> int:
    """Execute the query and return the total number of files read by its scans."""
    return sum(_collect_metric_values(df, "numFiles"))


def _collect_metric_values(df: DataFrame, metric_name: str) -> list[int]:
    df.collect()
    metrics = (
        node.metrics().get(metric_name)
        for node in _walk_plan(df._jdf.queryExecution().executedPlan())
    )
    return [metric.get().value() for metric in metrics if metric.isDefined()]


def _walk_plan(node) -> Iterator:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    for i in range(node.children().size()):
        yield from _walk_plan(node.children().apply(i))
