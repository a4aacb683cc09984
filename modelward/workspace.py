"""Shared storage for intermediate data, and the size limits used to choose physical plans."""

import pickle
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import Broadcast, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession

from modelward.functions.sql import named

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_SETTING = "spark.modelward.broadcastBytes"
BLOCK_SETTING = "spark.modelward.blockBytes"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_BUCKETS_SETTING = "spark.sql.sources.bucketing.maxBuckets"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH_BYTES = 1 << 20
_BLOCKS_PER_SPLIT = 4
_LARGE_SPLIT_BYTES = 128 << 20
# Packed values do not benefit from encoding. By default, Parquet would also buffer 100 rows at a time.
_UNCOMPRESSED_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
}

# Maps each intermediate table written by this process to its storage folder.
_scratch_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# Intermediate tables and broadcast variables owned by the innermost ``scratch_scope``.
_scratch_resources: ContextVar[list[DataFrame | Broadcast]] = ContextVar(
    "scratch_scope"
)


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum size to collect or broadcast; larger inputs are shuffled instead."""
    return int(spark.conf.get(BROADCAST_SETTING, str(64 << 20)))


def block_bytes(spark: SparkSession) -> int:
    """Return the maximum size of an input block in a Python worker; larger groups are split."""
    return int(spark.conf.get(BLOCK_SETTING, str(32 << 20)))


def get_split_bytes(spark: SparkSession) -> int:
    """Return the number of bytes a task reads or writes as a stream, a small multiple of the block size."""
    return _BLOCKS_PER_SPLIT * block_bytes(spark)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. Results must never depend on it."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` folder, which must be accessible to every executor.

    The setting is optional only in local mode, where it defaults to a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not folder:
        if not is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="modelward-")
    if checkpoint_dir is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for this run under the shared folder."""
    if output_dir is not None:
        return str(output_dir).rstrip("/")
    return f"{get_shared_folder(spark)}/modelward/{job}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    saved = df.checkpoint()
    # New attribute IDs avoid ambiguous columns when the result is joined back to its source.
    return _register_scratch_folder(
        saved.toDF(*df.columns),
        saved._jdf.logicalPlan().rdd().getCheckpointFile().get(),
    )


def checkpoint_measuring(
    df: DataFrame, **aggregates: str | Column
) -> tuple[DataFrame, Row]:
    """Checkpoint ``df`` and return it with the aggregates observed during the write."""
    observation = Observation()
    return checkpoint(df.observe(observation, *named(**aggregates))), Row(
        **observation.get
    )


def write_scratch_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, which unlike ``checkpoint`` gives column pruning and accurate size statistics.

    Spark's ContextCleaner does not track these files, so call ``release`` once the table is no longer needed.
    """
    folder = resolve_output_folder(df.sparkSession, None, "scratch")
    df.write.parquet(folder, mode="errorifexists")
    return _register_scratch_folder(
        df.sparkSession.read.schema(df.schema).parquet(folder), folder
    )


def bucketed_table(df: DataFrame, column: str, n_buckets: int) -> DataFrame:
    """Write packed values to a bucketed scratch table, so grouping or joining by ``column`` needs no shuffle.

    Each task writes one file per bucket it has rows for, so ``df`` should already be hash-partitioned
    by that column into ``n_buckets`` partitions.
    """
    spark = df.sparkSession
    table_name = f"modelward_{uuid.uuid4().hex}"
    folder = resolve_output_folder(spark, None, "scratch")
    # Spark's default bucket limit would be reached at a few terabytes.
    if n_buckets > int(spark.conf.get(_MAX_BUCKETS_SETTING)):
        spark.conf.set(_MAX_BUCKETS_SETTING, n_buckets)
    writer = df.write.bucketBy(n_buckets, column)
    writer.saveAsTable(
        table_name,
        "parquet",
        "errorifexists",
        path=folder,
        **_UNCOMPRESSED_PARQUET_OPTIONS,
    )
    # Spark reads bucketing metadata only from the catalog, but a resolved plan no longer needs the entry.
    try:
        return _register_scratch_folder(spark.table(table_name), folder)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _register_scratch_folder(table: DataFrame, folder: str) -> DataFrame:
    _scratch_folders[table] = folder
    _scratch_resources.get([]).append(table)
    return table


def broadcast(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a value whose size has been checked; it is destroyed when the ``scratch_scope`` exits."""
    broadcast_var = spark.sparkContext.broadcast(value)
    _scratch_resources.get([]).append(broadcast_var)
    return broadcast_var


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Release the intermediate tables and broadcast variables created in this scope on exit.

    Yields a ``keep`` function that transfers ownership of a table to the enclosing scope and returns the table.
    """
    resources = []
    parent_resources = _scratch_resources.get([])

    def keep(table: DataFrame) -> DataFrame:
        if table in resources:
            resources.remove(table)
            parent_resources.append(table)
        return table

    token = _scratch_resources.set(resources)
    try:
        yield keep
    finally:
        _scratch_resources.reset(token)
        for resource in resources:
            if isinstance(resource, Broadcast):
                resource.destroy()
            else:
                release(resource)


def release(*tables: DataFrame) -> None:
    """Delete the files of intermediate tables written by this module, ignoring any other tables.

    No pending computation may depend on the released tables.
    """
    for table in tables:
        if folder := _scratch_folders.pop(table, None):
            spark = table.sparkSession
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as soon as each table write in this context completes.

    Otherwise they remain until the driver's next garbage collection and accumulate across
    iterations.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches sent to Python to 1 MiB in this context, unless the session already sets a size.

    Spark defaults to 10,000 rows regardless of row width, and a worker holds several batches in memory.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_BATCH_BYTES_SETTING, _SMALL_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_BYTES_SETTING)


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition a small scan or a micro-batch across all cores before expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming:
        return df.repartition(cores)
    # Counting partitions executes any shuffles in the plan, so skip it for large inputs.
    if estimate_size_bytes(df) > cores * _LARGE_SPLIT_BYTES:
        return df
    n_partitions = df.rdd.getNumPartitions()
    # Spark divides small files into one split per core, but splits without a row group are empty.
    has_idle_cores = n_partitions < cores or (n_partitions == cores and df.inputFiles())
    return df.repartition(cores) if has_idle_cores else df


def run_on_executors(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run each small dense computation in its own executor task and return the results.

    A task has one core and single-threaded BLAS. The driver's BLAS starts a thread per visible core,
    which is tens of times slower on small problems when those cores are contended.
    """

    def run_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index in (index for batch in batches for index in batch["id"].to_pylist()):
            yield pa.record_batch({"result": [pickle.dumps(steps[index]())]})

    results = spark.range(0, len(steps), 1, len(steps)).mapInArrow(
        run_steps, "result binary"
    )
    return [pickle.loads(row.result) for row in results.collect()]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that their tasks can use otherwise idle cores."""
    with ThreadPoolExecutor(len(steps)) as pool:
        # Each step gets its own copy of the caller's job group and other thread-local properties.
        targets = [inheritable_thread_target(spark)(step) for step in steps]
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
