"""Driver-side file utilities for any Hadoop-compatible file system.

``storage`` is the executor-side equivalent. The whole-file readers here are a fallback for file
systems that it cannot access.
"""

from collections.abc import Iterator
from contextlib import closing
from fnmatch import fnmatchcase
from typing import NamedTuple
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelward.workspace import block_bytes

# Hadoop's default LocalFileSystem hides its checksum files and fails to read a modified file.
_RAW_LOCAL_FS_CONF = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class StoredFile(NamedTuple):
    """A file's path relative to the listed folder, size, modification time and full location."""

    file_path: str
    n_bytes: int
    modified_ms: int
    location: str


def _resolve_hadoop_path(
    spark: SparkSession, path: str, as_stored: bool = False
) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    for key, value in _RAW_LOCAL_FS_CONF.items() if as_stored else ():
        hadoop_conf.set(key, value)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> tuple[str, str, str]:
    """Return the scheme, authority and absolute path that Spark resolves a path to."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getScheme(), uri.getAuthority() or "", uri.getPath()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a folder rather than a single file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def count_files(spark: SparkSession, path: str) -> int:
    """Count the files at or below a path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getFileCount()


def get_folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files at or below a path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def has_non_spark_data(spark: SparkSession, path: str) -> bool:
    """Return whether the path has files but no sign of a completed or interrupted Spark write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path) or is_write_complete(spark, path):
        return False
    spark_outputs = fs.globStatus(hadoop_path.suffix("/{_temporary,part-*,*=*}"))
    return not spark_outputs and count_files(spark, path) > 0


def list_completed_folders(spark: SparkSession, path: str) -> list[str]:
    """List the names of the subfolders that contain a ``_SUCCESS`` marker."""
    fs, marker_glob = _resolve_hadoop_path(spark, f"{path}/*/_SUCCESS")
    markers = fs.globStatus(marker_glob) or ()
    return [marker.getPath().getParent().getName() for marker in markers]


def list_files(spark: SparkSession, path: str) -> list[StoredFile]:
    """List all files at or below a path, including hidden and empty ones, sorted by path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path, as_stored=True)

    def walk(folder, prefix: str) -> Iterator[StoredFile]:
        for status in fs.listStatus(folder):
            full_path = status.getPath().toString()
            relative_path = prefix + full_path.rpartition("/")[2]
            if status.isDirectory():
                yield from walk(status.getPath(), f"{relative_path}/")
            else:
                yield StoredFile(
                    relative_path,
                    status.getLen(),
                    status.getModificationTime(),
                    full_path,
                )

    return sorted(walk(hadoop_path, ""))


def list_part_files(spark: SparkSession, path: str) -> list[StoredFile]:
    """List the non-empty part files in a Spark output folder, in partition order."""
    parts = (
        f
        for f in list_files(spark, path)
        if f.file_path.startswith("part-") and f.n_bytes
    )
    return sorted(parts, key=lambda part: int(part.file_path.split("-")[1]))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def move_file(
    spark: SparkSession, source: str, target: str, modified_ms: int = -1
) -> None:
    """Move a newly written file to its final path, optionally setting its modification time."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    target_path = spark._jvm.org.apache.hadoop.fs.Path(target)
    fs.setTimes(source_path, modified_ms, -1)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"{source} could not be moved to {target}")


def scan_files(
    spark: SparkSession, path: str, pattern: str = "*"
) -> tuple[DataFrame, list[StoredFile]]:
    """Return the files Spark reads, as ``file_path, n_bytes, payload``, and the files it skips.

    Spark skips empty files and names that start with a dot or an underscore. Each file it reads
    becomes one row and must be under 2 GB.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    folder = fs.makeQualified(
        hadoop_path if is_folder(spark, path) else hadoop_path.getParent()
    )
    depth = folder.toString().rstrip("/").count("/") + 1
    root = folder.toUri().getPath().rstrip("/")
    options = {
        "recursiveFileLookup": True,
        "pathGlobFilter": pattern,
        **_RAW_LOCAL_FS_CONF,
    }
    binary_df = spark.read.load(path, "binaryFile", **options)
    input_paths = {
        unquote(urlparse(uri).path).removeprefix(f"{root}/")
        for uri in binary_df.inputFiles()
    }
    matching_files = (
        file for file in list_files(spark, path) if fnmatchcase(file.file_path, pattern)
    )
    skipped_files = [
        file
        for file in matching_files
        if file.n_bytes == 0 or file.file_path not in input_paths
    ]
    relative_path = F.regexp_replace("path", f"^([^/]*/){{{depth}}}", "").alias(
        "file_path"
    )
    files_df = binary_df.select(
        relative_path, F.expr("length AS n_bytes"), F.expr("content AS payload")
    )
    return files_df.filter("n_bytes > 0"), skipped_files


def read_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Read all files at or below a path as ``file_path`` (relative to it), ``n_bytes, payload``.

    Files that Spark skips are read on the driver, so their total size must fit in one block.
    """
    files_df, skipped_files = scan_files(spark, path, pattern)
    if not skipped_files:
        return files_df
    if sum(file.n_bytes for file in skipped_files) > block_bytes(spark):
        raise ValueError(
            f"{path} holds large files whose names start with '.' or '_'; rename them"
        )

    def read_bytes(file: StoredFile) -> bytes:
        with closing(_open_file(spark, file)) as stream:
            return stream.readAllBytes()

    skipped_rows = [
        (file.file_path, file.n_bytes, read_bytes(file)) for file in skipped_files
    ]
    return files_df.union(
        spark.createDataFrame(skipped_rows, files_df.schema).coalesce(1)
    )


def compute_file_checksum(spark: SparkSession, file: StoredFile) -> str:
    """Compute the SHA-256 of a file that Spark's readers skip, streaming it to support any size."""
    with closing(_open_file(spark, file)) as stream:
        return spark._jvm.org.apache.commons.codec.digest.DigestUtils.sha256Hex(stream)


def _open_file(spark: SparkSession, file: StoredFile):
    fs, hadoop_path = _resolve_hadoop_path(spark, file.location, as_stored=True)
    return fs.open(hadoop_path)
