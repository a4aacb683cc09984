"""Read stored tables as streams and write streams to tables with exactly-once semantics."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from modelward.operators.ordering import latest_per_group
from modelward.sources.folders import exists, count_files, is_folder
from modelward.sources.schemas import FREE_TEXT_TABLES, get_column_types
from modelward.sources.tables import (
    conform_to_schema,
    read_csv_stream,
    resolve_table_path,
)
from modelward.sources.versioned_table import VersionedTable
from modelward.streaming.staging import BACKLOG_BATCHES, stage_new_rows
from modelward.workspace import is_local, scratch_scope

MAX_FILES_PER_BATCH = 4096

# Unbounded deduplication state outgrows the executor heap, so clusters use the RocksDB state store
# unless the session configures another provider.
CLUSTER_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a local disk the default checkpoint manager spawns several processes for each file it commits.
LOCAL_STATE_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class TableFeed:
    """A stream and its sink, the versioned table ``name`` in ``folder``.

    ``changes`` transforms a micro-batch into the rows to commit, or into the whole table in
    'complete' mode; set ``cache`` if it reads the batch more than once. ``merge`` and
    ``snapshot_every`` are passed to ``VersionedTable``. The batch ID is used as the table version,
    so writes are idempotent when Spark replays a batch.
    """

    stream: DataFrame
    folder: str
    name: str
    changes: Callable[[DataFrame, int], DataFrame] = lambda batch_df, batch_id: batch_df
    merge: Callable[[DataFrame], DataFrame] | None = None
    snapshot_every: int = 16
    output_mode: str = "append"
    cache: bool = False

    def table(self) -> VersionedTable:
        """Open the sink table at its latest version."""
        path = f"{self.folder}/{self.name}"
        return VersionedTable(
            self.stream.sparkSession, path, self.merge, self.snapshot_every
        )

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the stream, for example with ``processingTime='5 minutes'``."""
        spark = self.stream.sparkSession
        table = self.table()
        checkpoint_dir = f"{self.folder}/{self.name}_progress"
        if table.next_version and not exists(spark, checkpoint_dir):
            raise ValueError(
                f"{table.path} cannot be continued without its checkpoint {checkpoint_dir}"
            )

        write = table.replace if self.output_mode == "complete" else table.commit

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id < table.next_version:
                # Already committed, but the batch must still run to update Spark's state store.
                batch_df.write.save(format="noop", mode="append")
                return
            try:
                with scratch_scope():
                    write(
                        self.changes(
                            batch_df.persist() if self.cache else batch_df, batch_id
                        ),
                        batch_id,
                    )
            finally:
                batch_df.unpersist()

        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            commit_batch
        )
        writer = writer.trigger(**trigger) if trigger else writer
        with _default_state_settings(spark):
            return writer.start(checkpointLocation=checkpoint_dir)

    def catch_up(self, compact: bool = True) -> DataFrame:
        """Process all available data, stop, and return the table's rows.

        A table with ``merge`` is then compacted into one snapshot, as is an append-only table with
        at least ``snapshot_every`` change sets. Pass ``compact=False`` to avoid that cost for
        frequent runs on a large table.
        """
        self.start(availableNow=True).awaitTermination()
        table = self.table()
        if compact and (
            self.merge is not None or table.n_changes >= self.snapshot_every
        ):
            table.compact()
        return table.read()


def create_aggregate_feed(
    agg_df: DataFrame, folder: str, name: str, key_cols: Sequence[str]
) -> TableFeed:
    """Create a feed that upserts the updated groups of a streaming aggregate by ``key_cols``.

    Aggregate tables are small, so each version is a full snapshot. The ``batch`` column holds the
    ID of the micro-batch that last wrote each row.
    """
    return TableFeed(
        agg_df,
        folder,
        name,
        changes=lambda batch_df, batch_id: batch_df.selectExpr(
            "*", f"{batch_id}L AS batch"
        ),
        merge=lambda df: latest_per_group(df, key_cols, ["batch"]),
        snapshot_every=1,
        output_mode="update",
    )


def deduplicate_stream(
    stream: DataFrame,
    id_col: str,
    event_time_col: str,
    max_delay: str | None = None,
    may_flood: bool = True,
) -> DataFrame:
    """Deduplicate a stream by ``id_col``.

    By default rows are accepted however late they arrive, so every ID stays in state. A
    ``max_delay`` such as '45 days' sets a watermark that bounds the state and drops later rows.

    Set ``may_flood=False`` if the IDs are known not to be skewed. This skips the map-side
    deduplication and its Python serialization overhead, and changes neither result nor state.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[id_col], return_index=True)[1])

    # Streaming deduplication has no map-side step, so all duplicates of a hot ID would go to one task.
    if may_flood:
        stream = stream.mapInArrow(deduplicate_batches, stream.schema)
    if max_delay is None:
        return stream.dropDuplicates([id_col])
    watermark_col = f"{event_time_col}_mark"
    timestamped_df = stream.selectExpr(
        "*", f"timestamp({event_time_col}) AS {watermark_col}"
    )
    return timestamped_df.withWatermark(watermark_col, max_delay).dropDuplicates(
        [id_col, watermark_col]
    )


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    folder: str,
    columns: Sequence[str] | None = None,
    wanted: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Stream a declared table filtered by ``wanted``, splitting its backlog into micro-batches.

    A folder of Parquet or CSV files is streamed in place, including files that arrive later. For a
    single file or .npy shards, each call stages the new rows first; see ``stage_new_rows``.
    """
    path = resolve_table_path(spark, data_dir, name)
    column_types = get_column_types(name, columns)
    if path.endswith(".npy") or not is_folder(spark, path):
        path = stage_new_rows(spark, data_dir, name, folder, list(column_types), wanted)
        n_files = len(spark.read.parquet(path).inputFiles())
    else:
        n_files = count_files(spark, path)
    rate_limit = {
        "maxFilesPerTrigger": min(n_files // BACKLOG_BATCHES or 1, MAX_FILES_PER_BATCH)
    }
    if path.endswith(".csv"):
        return wanted(
            read_csv_stream(
                spark, path, column_types, name in FREE_TEXT_TABLES, **rate_limit
            )
        )
    source_schema = ", ".join(
        f"{column} {dtype}" for column, dtype in column_types.items()
    )
    source_schema = spark.read.parquet(path).schema if n_files else source_schema
    stream_df = (
        spark.readStream.schema(source_schema).options(**rate_limit).parquet(path)
    )
    return wanted(conform_to_schema(stream_df, column_types, path))


@contextmanager
def _default_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state configs; a query copies them when it starts."""
    defaults = CLUSTER_STATE_SETTINGS
    if is_local(spark):
        # State partitions are never coalesced, and the default of 200 is too many for one machine.
        n_cores = str(spark.sparkContext.defaultParallelism)
        defaults = {**LOCAL_STATE_SETTINGS, "spark.sql.shuffle.partitions": n_cores}
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
