"""Jobs that publish the dataset as CSV and .npy files with checksum manifests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from modelward.functions.sql import literal, to_sql_literals, named
from modelward.operators.embeddings import find_invalid_vectors, filter_valid_vectors
from modelward.operators.joins import lookup_join, checkpoint_with_size, union_by_name
from modelward.operators.ordering import latest_per_group, with_position
from modelward.plans.deliveries import read_origin_files, read_origin_shards
from modelward.sources.folders import exists
from modelward.sources.manifests import (
    verify_folder,
    compute_checksums,
    compare_manifests,
    file_manifest,
    read_manifest,
    write_manifest,
)
from modelward.sources.npy import read_embeddings
from modelward.sources.npy_export import write_embeddings, write_matrix
from modelward.sources.range_manifests import (
    RANGE_BYTES,
    compare_ranges,
    build_range_manifest,
)
from modelward.sources.schemas import FREE_TEXT_TABLES, PATIENT_SCHEMA, TABLE_SCHEMAS
from modelward.sources.sinks import (
    load_table,
    write_csv,
    write_csv_file,
    write_report,
    write_table,
)
from modelward.sources.storage import (
    IS_SAFE_PATH,
    list_files_distributed,
    resolve_output_location,
    write_files,
)
from modelward.sources.tables import InputError, read_table
from modelward.workspace import (
    checkpoint,
    run_concurrently,
    resolve_output_folder,
    scratch_scope,
)

__all__ = [
    "publish_dataset_release",
    "export_table_file",
    "consolidate_embedding_matrix",
    "load_embedding_matrix",
    "folder_manifest",
    "folder_range_manifest",
    "verify_folder_ranges",
    "unpack_dataset_files",
]

MATRIX_FILE = "embeddings.npy"

RECORD_TABLES = {
    "patients": PATIENT_SCHEMA,
    "patients_shifted": PATIENT_SCHEMA,
    "guide_docs": TABLE_SCHEMAS["guide_docs"],
    "qa_pairs": TABLE_SCHEMAS["qa_pairs"],
}
VECTOR_TABLES = ("doc_vectors", "query_vectors")

_RELEASE_FOLDERS = (
    *(f"{name}.csv" for name in RECORD_TABLES),
    *(
        name + suffix
        for name in VECTOR_TABLES
        for suffix in (".npy", "_ids.csv", "_left_out.csv")
    ),
)


def publish_dataset_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish snapshots, guides, questions and embeddings as files, and return their records.

    Writes the ``release`` folder, its ``manifest``, and a ``problems`` report of mismatches between
    the two. Any mismatch fails the job before the records are read back.
    """
    folder = resolve_output_folder(spark, output_dir, "publish_dataset_release")
    release = f"{folder}/release"
    manifest_path = f"{folder}/manifest"
    table_names = (*RECORD_TABLES, *VECTOR_TABLES)
    tables = [
        read_table(spark, data_dir, name, RECORD_TABLES.get(name))
        for name in table_names
    ]
    written = run_concurrently(
        spark,
        *(partial(_publish_table, release, *args) for args in zip(table_names, tables)),
    )

    is_release_file = (
        f"substring_index(file_path, '/', 1) IN ({to_sql_literals(_RELEASE_FOLDERS)})"
    )
    write_manifest(file_manifest(spark, release).filter(is_release_file), manifest_path)
    problems = write_report(
        verify_folder(spark, release, manifest_path), f"{folder}/problems"
    )
    if first_problem := problems.head():
        raise InputError(
            f"{release} does not match its manifest: {first_problem.file_path} is {first_problem.status}; "
            f"{folder}/problems lists all such files"
        )
    readers = (
        partial(_read_published_records, release, *args)
        for args in zip(table_names, written)
    )
    return union_by_name(*run_concurrently(spark, *readers))


def export_table_file(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "guide_docs",
) -> DataFrame:
    """Export a table of any size as a single CSV file, for tools that cannot read part files.

    Writes ``<table>.csv``, sorted by the first column, and ``<table>_manifest``. Returns the
    records read back from the file, each with the file's size and checksum.
    """
    folder = resolve_output_folder(spark, output_dir, "export_table_file")
    df = read_table(spark, data_dir, table)
    path = f"{folder}/{table}.csv"
    records = write_csv_file(df, path, df.columns[:1])
    write_manifest(file_manifest(spark, path), f"{folder}/{table}_manifest")
    return _with_manifest_entry(
        records, read_manifest(spark, f"{folder}/{table}_manifest")
    )


def consolidate_embedding_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the corpus vectors and delivered shards into a single .npy matrix of any size.

    Documents come first, ordered by id, followed by shard rows in path order. Writes the ``matrix``
    folder and its ``manifest``. The folder also contains row lineage (``origins``), invalid vectors
    (``left_out``) and ``rejected`` shards. Returns the rows read back from the file, each with its
    origin and the file's size and checksum.
    """
    folder = resolve_output_folder(spark, output_dir, "consolidate_embedding_matrix")
    origins = _consolidate_shards(spark, data_dir, f"{folder}/matrix")
    manifest = folder_manifest(spark, f"{folder}/matrix", folder)
    vectors = read_embeddings(spark, f"{folder}/matrix/{MATRIX_FILE}").toDF(
        "vec_id", "embedding"
    )
    joined = lookup_join(vectors, origins, ["vec_id"], key_source=origins)
    matrix_entry = manifest.filter(f"file_path = {literal(MATRIX_FILE)}")
    return _with_manifest_entry(
        joined.select(*origins.columns, "embedding"), matrix_entry
    )


def load_embedding_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    matrix: str | None = None,
) -> DataFrame:
    """Load a .npy matrix of any size and width into the ``vectors`` table, keyed by row position.

    ``matrix`` is a file or a folder of shards. If omitted, the corpus is consolidated first.
    """
    folder = resolve_output_folder(spark, output_dir, "load_embedding_matrix")
    if matrix is None:
        _consolidate_shards(spark, data_dir, f"{folder}/matrix")
    vectors = read_embeddings(
        spark, matrix or f"{folder}/matrix/{MATRIX_FILE}", width=None
    )
    return write_table(vectors.toDF("vec_id", "embedding"), f"{folder}/vectors")


def folder_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a ``manifest`` with the size and SHA-256 of every file under an arbitrary folder."""
    path = f"{resolve_output_folder(spark, output_dir, 'folder_manifest')}/manifest"
    write_manifest(file_manifest(spark, data_dir), path)
    return read_manifest(spark, path)


def folder_range_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Write ``ranges``, with a SHA-256 per ``range_bytes`` chunk of each file under a folder.

    Unlike ``folder_manifest``, this parallelizes a single large file across all executors.
    """
    path = f"{resolve_output_folder(spark, output_dir, 'folder_range_manifest')}/ranges"
    with scratch_scope():
        ranges = build_range_manifest(spark, data_dir, range_bytes)
        return write_table(
            ranges.selectExpr("*", f"{range_bytes:d}L AS range_bytes"), path
        )


def verify_folder_ranges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    manifest_dir: str | None = None,
) -> DataFrame:
    """Verify a copy of a folder by byte range and report how many bytes to refetch per file.

    ``manifest_dir`` is the output of ``folder_range_manifest`` for the original. If omitted, the
    folder is read twice, which detects concurrent modification and unreliable storage reads.
    Writes ``damaged_ranges`` and returns one row per file in either the original or the copy.
    """
    folder = resolve_output_folder(spark, output_dir, "verify_folder_ranges")
    if manifest_dir is None:
        folder_range_manifest(spark, data_dir, folder)
    expected = load_table(spark, f"{manifest_dir or folder}/ranges")
    first_range = expected.select("range_bytes").head()
    with scratch_scope() as keep:
        actual = build_range_manifest(
            spark, data_dir, first_range.range_bytes if first_range else RANGE_BYTES
        )
        statuses = keep(checkpoint(compare_ranges(expected, actual)))
    write_table(statuses.filter("status != 'ok'"), f"{folder}/damaged_ranges")
    aggregations = named(
        expected_bytes="sum(origin_bytes)",
        found_bytes="sum(mirror_bytes)",
        n_ranges="count(*)",
        n_damaged="count_if(status != 'ok')",
        bytes_to_fetch="coalesce(sum(origin_bytes) FILTER (WHERE status != 'ok'), 0)",
    )
    return statuses.groupBy("file_path").agg(*aggregations)


def unpack_dataset_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the origin store's files into the ``files`` folder and verify their checksums.

    Only missing files are written, so a rerun resumes an interrupted run and picks up new
    deliveries. Modified and unexpected files are left untouched. Paths that would escape the
    folder, or that collide with another file's parent directory, are skipped and reported as
    missing. Writes the folder's ``manifest`` and a ``problems`` report, and returns each path's
    ``status`` with its size and checksum on disk.
    """
    folder = resolve_output_folder(spark, output_dir, "unpack_dataset_files")
    files = read_origin_files(spark, data_dir)
    target = resolve_output_location(spark, f"{folder}/files")
    expected = checkpoint(
        latest_per_group(compute_checksums(files), ["file_path"], ["file_id"])
    )
    safe_files = expected.filter(IS_SAFE_PATH)
    depths_expr = "sequence(0, size(split(file_path, '/')) - 1)"
    parents_expr = (
        f"transform({depths_expr}, depth -> substring_index(file_path, '/', depth))"
    )
    excluded_paths = safe_files.selectExpr(
        f"explode({parents_expr}) AS file_path"
    ).distinct()
    if exists(spark, f"{folder}/files"):
        excluded_paths = union_by_name(
            excluded_paths, list_files_distributed(spark, target).files
        )
    pending_ids = checkpoint_with_size(
        safe_files.join(excluded_paths, "file_path", "left_anti").select("file_id")
    )
    write_files(lookup_join(files, pending_ids, ["file_id"], "left_semi"), target)

    actual = folder_manifest(spark, f"{folder}/files", folder)
    statuses = compare_manifests(expected, actual).select("file_path", "status")
    statuses = checkpoint(statuses.join(actual, "file_path", "left"))
    write_report(statuses.filter("status != 'ok'"), f"{folder}/problems")
    return statuses


def _with_manifest_entry(df: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add the size and checksum from a single-file manifest to every row."""
    entry = manifest.head()
    return df.selectExpr(
        "*", f"{entry.n_bytes}L AS n_bytes", f"'{entry.sha256}' AS sha256"
    )


def _consolidate_shards(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Write the matrix and its sidecar tables, and return the origin of each row."""
    shards = read_origin_shards(spark, data_dir)
    docs = read_table(spark, data_dir, "doc_vectors")
    docs = docs.selectExpr("0", "doc_id", "'doc'", "doc_id", "0L", "embedding")
    delivered = shards.vectors.selectExpr(
        "1", "vec_id", "'delivered'", "* EXCEPT (vec_id)"
    )
    sort_cols = ["section", "place"]
    vectors = docs.union(delivered).toDF(
        *sort_cols, "kind", "item_id", "row_no", "embedding"
    )

    def write_vectors() -> DataFrame:
        matrix_rows = write_matrix(
            filter_valid_vectors(vectors), sort_cols, f"{folder}/{MATRIX_FILE}"
        )
        origins = matrix_rows.selectExpr("id AS vec_id", "kind", "item_id", "row_no")
        return write_table(origins, f"{folder}/origins")

    return run_concurrently(
        spark,
        write_vectors,
        partial(
            write_report,
            find_invalid_vectors(vectors.drop(*sort_cols)),
            f"{folder}/left_out",
        ),
        partial(write_report, shards.rejected, f"{folder}/rejected"),
    )[0]


def _publish_table(release: str, name: str, table: DataFrame) -> DataFrame:
    """Write one table and return its CSV records, or the exported ids for a vector table."""
    id_col = table.columns[0]
    if name in RECORD_TABLES:
        select_exprs = (
            f"nanvl({c}, NULL) AS {c}" if dtype == "double" else c
            for c, dtype in table.dtypes
        )
        records = table.selectExpr(*select_exprs)
        is_free_text = name in FREE_TEXT_TABLES
        return write_csv(
            records, f"{release}/{name}.csv", [id_col], quote_all=is_free_text
        )
    valid_vectors = filter_valid_vectors(table)
    ids = write_embeddings(
        valid_vectors, id_col, f"{release}/{name}.npy", f"{release}/{name}_ids.csv"
    )
    excluded_ids = checkpoint_with_size(
        table.select(id_col).join(ids, id_col, "left_anti")
    )
    write_csv(excluded_ids, f"{release}/{name}_left_out.csv", [id_col])
    return ids


def _read_published_records(release: str, name: str, written: DataFrame) -> DataFrame:
    """Read a published table back as ``table_name, item_id, row_no, numbers, texts`` rows."""
    if name in RECORD_TABLES:
        (id_col, _), *fields = written.dtypes
        # The files are sorted, so each input split covers a contiguous range of ids.
        split_expr = (
            "xxhash64(_metadata.file_name, _metadata.file_block_start) AS split"
        )
        records = with_position(
            written.selectExpr("*", split_expr), [], [id_col], run="split"
        )
        records = records.selectExpr("*", "position + 1 AS row_no")
        numbers_expr = (
            f"array({', '.join(field for field, dtype in fields if dtype != 'string')})"
        )
        texts_expr = ", ".join(
            f"nullif({field}, '')" for field, dtype in fields if dtype == "string"
        )
    else:
        vectors = read_embeddings(written.sparkSession, f"{release}/{name}.npy")
        records = lookup_join(
            vectors.withColumnRenamed("id", "row_no"), written, ["row_no"]
        )
        id_col = written.columns[1]
        numbers_expr = "embedding"
        texts_expr = ""
    return records.selectExpr(
        f"{literal(name)} AS table_name",
        f"{id_col} AS item_id",
        "row_no",
        f"CAST({numbers_expr} AS array<double>) AS numbers",
        f"CAST(array({texts_expr}) AS array<string>) AS texts",
    )
