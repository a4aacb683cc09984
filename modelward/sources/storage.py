"""Executor-side file I/O: listing, byte-range reads and writes that bypass the driver.

Spark's built-in readers can only load a binary file whole, as one row of at most 2 GB. Tasks
therefore open files through PyArrow, which supports mounted disks, HDFS, S3, GCS and Azure storage.
"""

import logging
import os
import posixpath
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelward.functions.matrices import blocks_of
from modelward.operators.joins import union_by_name
from modelward.operators.ordering import exclusive_prefix_sum
from modelward.sources.folders import qualify_path
from modelward.workspace import checkpoint_measuring, scratch_scope, get_split_bytes

CHUNK_BYTES = 8 << 20
# SQL predicate: ``file_path`` has no path traversal and is within common file system limits.
IS_SAFE_PATH = """octet_length(file_path) <= 900 AND NOT contains(file_path, chr(0)) AND forall(
    split(file_path, '/'), name -> octet_length(name) <= 255 AND name NOT IN ('', '.', '..'))"""

# Maps Hadoop URI schemes to their PyArrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# A listing task stops recursing into subfolders once it has seen this many entries.
_ENTRIES_PER_TASK = 4096
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 1 << 20
# A NULL ``n_bytes`` marks a folder that has not been listed yet.
_LISTING_SCHEMA = pa.schema({"file_path": pa.string(), "n_bytes": pa.int64()})

# Encodes a record batch as a file offset and the bytes to write at that offset.
Encoder = Callable[[pa.RecordBatch], tuple[int, bytes]]

logger = logging.getLogger(__name__)


class Location(NamedTuple):
    """A path on a file system that tasks can access directly."""

    store: FileSystem
    path: str

    @property
    def is_mounted(self) -> bool:
        """Whether this is a mounted file system, which allows concurrent writes to one file."""
        return isinstance(self.store, LocalFileSystem)

    def below(self, file_path: str) -> str:
        """Return the full path of ``file_path`` within this folder."""
        return posixpath.join(self.path, file_path)

    def open(self, file_path: str) -> pa.NativeFile:
        """Open a file in this folder for random-access reads."""
        return self.store.open_input_file(self.below(file_path))

    def chunks(self, file_path: str) -> Iterator[pa.Buffer]:
        """Stream a file in this folder in chunks of ``CHUNK_BYTES``, without decompressing it."""
        with self.store.open_input_stream(
            self.below(file_path), compression=None
        ) as file:
            while chunk := file.read_buffer(CHUNK_BYTES):
                yield chunk


class FileListing(NamedTuple):
    """The ``files`` in a ``folder`` (relative ``file_path`` and ``n_bytes``), with totals."""

    folder: Location
    files: DataFrame
    n_files: int
    n_bytes: int

    def dealt(self, whole: bool) -> DataFrame:
        """Repartition the files by estimated cost: a full read if ``whole``, else just an open."""
        spark = self.files.sparkSession
        cost_bytes = self.n_files * _OPEN_COST_BYTES + (self.n_bytes if whole else 0)
        n_tasks = max(
            cost_bytes // get_split_bytes(spark), spark.sparkContext.defaultParallelism
        )
        return self.files.repartition(max(min(n_tasks, self.n_files), 1))


def resolve_location(spark: SparkSession, path: str) -> Location | None:
    """Resolve a Spark path to a ``Location``, or return None if only Hadoop can open it."""
    scheme, authority, fs_path = qualify_path(spark, path)
    if scheme == "file":
        return Location(LocalFileSystem(), fs_path)
    uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(fs_path)}"
    try:
        location = Location(*FileSystem.from_uri(uri))
        location.store.get_file_info(location.path)
    except (pa.ArrowException, OSError) as exc:
        logger.warning(
            "tasks cannot open %s, so its files cannot be split: %s", path, exc
        )
        return None
    return location


def resolve_output_location(spark: SparkSession, path: str) -> Location:
    """Like ``resolve_location``, but raise on failure: direct writes have no Hadoop fallback."""
    if (location := resolve_location(spark, path)) is None:
        raise ValueError(
            f"tasks cannot write to {path}; only folders of parts can be put there"
        )
    return location


def list_files_distributed(spark: SparkSession, location: Location) -> FileListing:
    """Recursively list all files at or under a location, including empty and hidden files.

    Each iteration distributes the pending folders across the executors. A task recurses into
    subfolders until it reaches ``_ENTRIES_PER_TASK``, so a small tree needs only one iteration.
    """
    root_info = location.store.get_file_info(location.path)
    if root_info.type == FileType.NotFound:
        raise FileNotFoundError(f"there is nothing at {location.path}")
    if root_info.is_file:
        file_df = spark.createDataFrame(
            pa.table([[root_info.base_name], [root_info.size]], schema=_LISTING_SCHEMA)
        )
        return FileListing(
            location._replace(path=posixpath.dirname(location.path)),
            file_df,
            1,
            root_info.size,
        )

    pending_df = spark.range(0, 1, 1, 1).select(F.lit("").alias("file_path"))
    listing_dfs, n_files, n_bytes = [], 0, 0
    while True:
        entries_df, metrics = checkpoint_measuring(
            pending_df.mapInArrow(
                partial(_walk_folders, location), "file_path string, n_bytes bigint"
            ),
            n_files="count(n_bytes)",
            n_bytes="coalesce(sum(n_bytes), 0)",
            n_folders="count_if(n_bytes IS NULL)",
        )
        listing_dfs.append(entries_df.filter("n_bytes IS NOT NULL"))
        n_files = n_files + metrics.n_files
        n_bytes = n_bytes + metrics.n_bytes
        if not metrics.n_folders:
            return FileListing(location, union_by_name(*listing_dfs), n_files, n_bytes)
        n_tasks = min(metrics.n_folders, spark.sparkContext.defaultParallelism)
        pending_df = entries_df.filter("n_bytes IS NULL").repartition(n_tasks)


def _walk_folders(
    root: Location, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_seen = 0
    for start_folder in (
        path for batch in batches for path in batch["file_path"].to_pylist()
    ):
        pending = [start_folder]
        while pending == [start_folder] or (pending and n_seen < _ENTRIES_PER_TASK):
            folder, file_sizes = pending.pop(), {}
            for entry in root.store.get_file_info(FileSelector(root.below(folder))):
                n_seen += 1
                if entry.is_file:
                    file_sizes[posixpath.join(folder, entry.base_name)] = entry.size
                elif entry.type == FileType.Directory:
                    pending.append(posixpath.join(folder, entry.base_name))
            yield pa.record_batch(
                [list(file_sizes), list(file_sizes.values())], _LISTING_SCHEMA
            )
        yield pa.record_batch([pending, [None] * len(pending)], _LISTING_SCHEMA)


def write_single_file(
    rows: DataFrame, encode: Encoder, head: bytes, n_bytes: int, target: Location
) -> None:
    """Write a file of ``n_bytes``: ``head``, followed by one contiguous byte range per partition.

    On a mounted file system, all tasks write their ranges in place. Other stores allow only one
    writer per file, so each range is written to a part file and a single task concatenates them.
    Output goes to a staging file, which replaces any existing target only once it is complete.
    """
    staging = target._replace(path=f"{target.path}.partial")
    target.store.create_dir(posixpath.dirname(target.path))
    write_fn = _write_in_place if target.is_mounted else _write_parts_and_merge
    if (n_written := len(head) + write_fn(rows, encode, head, staging)) != n_bytes:
        raise OSError(f"{staging.path} got {n_written} bytes instead of {n_bytes}")
    target.store.move(staging.path, target.path)


def write_concatenated(df: DataFrame, head: bytes, target: Location) -> None:
    """Write ``head`` and then a DataFrame's only (binary) column, in order, to a file of any size.

    The data is not shuffled. Each partition's offset in the file is computed from a prefix sum of
    the partition sizes.
    """

    def concat_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for block in blocks_of(batches, CHUNK_BYTES):
            data = b"".join(block.column(0).to_pylist())
            yield pa.record_batch(
                {"part": [partition_id], "offset": [offset], "data": [data]}
            )
            offset += len(data)

    def encode(batch: pa.RecordBatch) -> tuple[int, bytes]:
        return len(head) + batch["position"][0].as_py(), b"".join(
            batch["data"].to_pylist()
        )

    with scratch_scope():
        concatenated_df = df.mapInArrow(
            concat_chunks, "part bigint, offset bigint, data binary"
        )
        chunks_df, metrics = checkpoint_measuring(
            concatenated_df, n_bytes="coalesce(sum(length(data)), 0)"
        )
        # Only one row per partition, so the global window and the broadcast are cheap.
        sizes_df = chunks_df.groupBy("part").agg(
            F.sum(F.length("data")).alias("n_bytes")
        )
        start_offset = exclusive_prefix_sum(
            "n_bytes", Window.partitionBy(F.lit(0)).orderBy("part")
        )
        joined_df = chunks_df.join(
            F.broadcast(sizes_df.select("part", start_offset.alias("start"))), "part"
        )
        positioned_df = joined_df.selectExpr("start + offset AS position", "data")
        write_single_file(
            positioned_df, encode, head, len(head) + metrics.n_bytes, target
        )


def write_files(files: DataFrame, folder: Location) -> None:
    """Write each ``payload`` to its ``file_path`` within a folder, directly from the executors.

    Each file is staged and moved into place once complete. Paths that fail ``IS_SAFE_PATH`` raise
    an error.
    """
    staging_dir = folder._replace(path=f"{folder.path}.partial-{uuid.uuid4().hex[:12]}")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> int:
        n_written = 0
        for file in (row for batch in batches for row in batch.to_pylist()):
            staging_path = staging_dir.below(uuid.uuid4().hex)
            target_path = folder.below(file["file_path"])
            with folder.store.open_output_stream(
                staging_path, compression=None
            ) as stream:
                n_written += stream.write(file["payload"])
            folder.store.create_dir(posixpath.dirname(target_path))
            folder.store.move(staging_path, target_path)
        return n_written

    error_expr = "raise_error(concat('this is no plain relative path: ', file_path))"
    validated_df = files.selectExpr(
        f"if({IS_SAFE_PATH}, file_path, {error_expr}) AS file_path", "payload"
    )
    for location in (folder, staging_dir):
        location.store.create_dir(location.path)
    try:
        _sum_over_partitions(validated_df, write_partition)
    finally:
        staging_dir.store.delete_dir(staging_dir.path)


def _write_in_place(
    rows: DataFrame, encode: Encoder, head: bytes, draft: Location
) -> int:
    def write_partition(batches: Iterator[pa.RecordBatch]) -> int:
        n_written = 0
        with open(draft.path, "r+b") as file:
            for offset, data in map(encode, batches):
                file.seek(offset)
                n_written += file.write(data)
            # Make the write durable before the task reports success, in case its node fails.
            file.flush()
            os.fsync(file.fileno())
        return n_written

    with open(draft.path, "wb") as file:
        file.write(head)
    return _sum_over_partitions(rows, write_partition)


def _write_parts_and_merge(
    rows: DataFrame, encode: Encoder, head: bytes, draft: Location
) -> int:
    parts_dir = draft._replace(path=f"{draft.path}-{uuid.uuid4().hex[:12]}")

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = map(encode, filter(len, batches))
        part_name = uuid.uuid4().hex
        if first_segment := next(segments, None):
            with parts_dir.store.open_output_stream(
                parts_dir.below(part_name), compression=None
            ) as file:
                for _, data in chain([first_segment], segments):
                    file.write(data)
            yield pa.record_batch({"position": [first_segment[0]], "name": [part_name]})

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> int:
        part_names = (
            name for batch in batches for name in batch["name"].drop_null().to_pylist()
        )
        with draft.store.open_output_stream(draft.path, compression=None) as file:
            file.write(head)
            return sum(
                file.write(chunk)
                for name in part_names
                for chunk in parts_dir.chunks(name)
            )

    parts_dir.store.create_dir(parts_dir.path)
    try:
        # Add a placeholder row for the header so that the merge task runs even with no part files.
        header_df = rows.sparkSession.sql("SELECT 0L AS position")
        parts_df = union_by_name(
            header_df, rows.mapInArrow(write_part, "position bigint, name string")
        )
        return _sum_over_partitions(
            parts_df.repartition(1).sortWithinPartitions("position"), merge_parts
        )
    finally:
        parts_dir.store.delete_dir(parts_dir.path)


def _sum_over_partitions(
    rows: DataFrame, partition_fn: Callable[[Iterator[pa.RecordBatch]], int]
) -> int:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"amount": [partition_fn(filter(len, batches))]})

    return (
        rows.mapInArrow(process_partition, "amount bigint")
        .agg(F.sum("amount"))
        .collect()[0][0]
        or 0
    )
