"""Stage tables that Spark cannot stream directly: single files and numbered .npy shards."""

import hashlib
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from modelward.sources.folders import (
    create_marker,
    exists,
    list_files,
    move_file,
    list_part_files,
)
from modelward.sources.schemas import TABLE_SCHEMAS
from modelward.sources.sinks import replace_folder
from modelward.sources.tables import InputError, read_table, resolve_table_path

BACKLOG_BATCHES = 3

_ARRIVAL_TIME_COLUMNS = ("received_at", "delivered_at")


def stage_new_rows(
    spark: SparkSession,
    data_dir: str,
    name: str,
    folder: str,
    columns: Sequence[str],
    filter_fn: Callable[[DataFrame], DataFrame],
) -> str:
    """Copy the table's new rows to a Parquet folder in arrival order and return its path.

    The source is compared with the staged copy only if its files have changed since the last call.
    It must be append-only: ``InputError`` is raised if already staged rows were updated or deleted.
    """
    source_path = resolve_table_path(spark, data_dir, name)
    arrivals_dir = f"{folder}/{name}_arrivals"
    fingerprint = hashlib.sha256(
        repr(list_files(spark, source_path)).encode()
    ).hexdigest()
    marker_path = f"{folder}/{name}_staged/{fingerprint}"
    if exists(spark, marker_path):
        return arrivals_dir

    df = filter_fn(_read_with_arrival_time(spark, data_dir, name, columns))
    n_files = BACKLOG_BATCHES * max(df.rdd.getNumPartitions(), 1)
    if exists(spark, arrivals_dir):
        staged_df = spark.read.schema(df.schema).parquet(arrivals_dir)
        if not staged_df.exceptAll(df).isEmpty():
            raise InputError(
                f"rows of {source_path} that were already streamed have changed or gone; "
                "start again with a new output folder"
            )
        df = df.exceptAll(staged_df)
    time_cols = [column for column in _ARRIVAL_TIME_COLUMNS if column in df.columns]
    # Without an arrival time, rows are range-partitioned by ID (the first column) alone.
    partitioned_df = df.repartitionByRange(n_files, *time_cols, df.columns[0])
    _publish_in_order(partitioned_df, f"{folder}/{name}_staging", arrivals_dir)
    create_marker(spark, marker_path)
    return arrivals_dir


def _read_with_arrival_time(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str]
) -> DataFrame:
    time_cols = [
        column for column in _ARRIVAL_TIME_COLUMNS if column in TABLE_SCHEMAS[name]
    ]
    try:
        return read_table(spark, data_dir, name, [*columns, *time_cols])
    except InputError:
        return read_table(spark, data_dir, name, columns)


def _publish_in_order(df: DataFrame, staging_dir: str, arrivals_dir: str) -> None:
    """Write one file per partition and move the files to ``arrivals_dir``.

    Spark's file source reads files in modification time order, so each gets a later timestamp.
    """
    spark = df.sparkSession
    file_prefix = uuid.uuid4().hex[:12]
    replace_folder(df, staging_dir)
    now_ms = time.time_ns() // 1_000_000
    for index, part_file in enumerate(list_part_files(spark, staging_dir)):
        target_path = f"{arrivals_dir}/{file_prefix}-{index:06d}.parquet"
        move_file(spark, part_file.location, target_path, modified_ms=now_ms + index)
