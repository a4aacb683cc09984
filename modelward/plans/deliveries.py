"""Jobs that ingest delivered files, and that summarise and verify a dataset release."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelward.functions.sql import named
from modelward.functions.text import terms
from modelward.operators.drift import BinningConfig, compare_bins, with_psi
from modelward.operators.embeddings import embedding_shape
from modelward.operators.joins import lookup_join, combine_reports, checkpoint_with_size
from modelward.operators.metrics import label_summary
from modelward.operators.ordering import latest_per_group
from modelward.sources.csv_records import (
    parse_patient_records,
    filter_quarantined_records,
    parse_question_records,
    filter_valid_records,
)
from modelward.sources.manifests import compute_checksums, compare_manifests
from modelward.sources.npy import DecodedShards, decode_shards
from modelward.sources.range_manifests import compare_ranges, compute_range_checksums
from modelward.sources.schemas import (
    LABEL,
    MEDIAN_IMPUTED_FEATURES,
    MONITORED_FEATURES,
    PATIENT_SCHEMA,
)
from modelward.sources.sinks import write_report, write_table
from modelward.sources.tables import read_table
from modelward.workspace import (
    checkpoint,
    run_concurrently,
    resolve_output_folder,
    scratch_scope,
    repartition_across_cores,
)

__all__ = [
    "ingest_patient_csv",
    "ingest_qa_csv",
    "ingest_npy_vectors",
    "delivery_quality",
    "file_manifest",
    "verify_mirror_files",
    "locate_mirror_damage",
    "dataset_summary",
]


def ingest_patient_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered patient files into a typed table, quarantining schema violations.

    Writes valid rows to ``records``, and invalid rows to ``quarantine`` with their raw text and
    rejection reason.
    """
    folder = resolve_output_folder(spark, output_dir, "ingest_patient_csv")
    records = parse_patient_records(
        delivered(_read_dataset_files(spark, data_dir), "patients.csv")
    )
    return _load_with_quarantine(records, ["file_id", *PATIENT_SCHEMA], folder)


def ingest_qa_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered question files into ``records``; invalid rows go to ``quarantine``."""
    folder = resolve_output_folder(spark, output_dir, "ingest_qa_csv")
    records = read_origin_questions(spark, data_dir)
    return _load_with_quarantine(
        records, ["file_id", "q_id", "question", "answer", "gt_ids"], folder
    )


def ingest_npy_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered .npy shards into ``vectors``, and list invalid shards in ``rejected``."""
    folder = resolve_output_folder(spark, output_dir, "ingest_npy_vectors")
    shards = read_origin_shards(spark, data_dir)
    write_report(shards.rejected, f"{folder}/rejected")
    return write_table(shards.vectors, f"{folder}/vectors")


def delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data quality of each delivered patient file before it is used for training.

    Returns one row per file that has records: the total and valid record counts, the monitored
    feature whose valid values have the highest PSI against the baseline, and that PSI. PSI is noisy
    for small files, so interpret ``max_psi`` together with ``n_valid``.
    """
    files = delivered(_read_dataset_files(spark, data_dir), "patients.csv")
    columns = "file_id", "file_path", "reason", *MONITORED_FEATURES
    records = checkpoint(parse_patient_records(files).select(*columns))
    baseline = read_table(spark, data_dir, "patients", MONITORED_FEATURES)
    bins = compare_bins(
        baseline,
        filter_valid_records(records),
        BinningConfig(MONITORED_FEATURES, MEDIAN_IMPUTED_FEATURES),
        per=["file_id"],
    )
    max_psi_struct = "max(if(psi IS NULL, NULL, struct(psi, feature)))"
    drift_aggs = named(
        max_psi=f"{max_psi_struct}.psi", worst_feature=f"{max_psi_struct}.feature"
    )
    count_aggs = named(n_records="count(*)", n_valid="count_if(reason IS NULL)")
    return (
        records.groupBy("file_id", "file_path")
        .agg(*count_aggs)
        .join(with_psi(bins).groupBy("file_id").agg(*drift_aggs), "file_id", "left")
    )


def file_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the size and SHA-256 of every dataset file. Writes ``manifest``, partitioned by store."""
    folder = resolve_output_folder(spark, output_dir, "file_manifest")
    manifest = compute_checksums(_read_dataset_files(spark, data_dir)).drop("file_id")
    return write_report(manifest, f"{folder}/manifest", partition_by=["store"])


def verify_mirror_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Verify the mirror against the origin and flag every missing, unexpected or modified file.

    Writes the origin's ``manifest`` and the ``problems`` report. Duplicate paths within a store are
    deduplicated by keeping the highest file id.
    """
    folder = resolve_output_folder(spark, output_dir, "verify_mirror_files")
    files = latest_per_group(
        compute_checksums(_read_dataset_files(spark, data_dir)),
        ["store", "file_path"],
        ["file_id"],
    )
    origin, mirror = (
        files.filter(f"store = '{store}'").drop("store", "file_id")
        for store in ("origin", "mirror")
    )
    statuses = checkpoint(
        compare_manifests(write_report(origin, f"{folder}/manifest"), mirror)
    )
    write_report(statuses.filter("status != 'ok'"), f"{folder}/problems")
    return statuses


def locate_mirror_damage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    range_bytes: int = 4096,
) -> DataFrame:
    """Find the byte ranges where the mirror differs from the origin, so only those are resent.

    Whole-file checksums identify mismatched paths, and only those files are checksummed by range.
    Duplicate paths within a store are deduplicated by keeping the highest file id. Writes
    ``damaged_ranges``.
    """
    folder = resolve_output_folder(spark, output_dir, "locate_mirror_damage")
    files = _read_dataset_files(spark, data_dir)
    latest_checksums = latest_per_group(
        compute_checksums(files), ["store", "file_path"], ["file_id"]
    )
    paths = latest_checksums.filter("store IN ('origin', 'mirror')").groupBy(
        "file_path"
    )
    is_intact = "count(*) = 2 AND min(sha256) = max(sha256)"
    paths = paths.agg(*named(file_ids="collect_list(file_id)", is_intact=is_intact))
    with scratch_scope():
        mismatched_ids = paths.filter("NOT is_intact").selectExpr(
            "explode(file_ids) AS file_id"
        )
        files = lookup_join(
            files, checkpoint_with_size(mismatched_ids), ["file_id"], "left_semi"
        )
        ranges = compute_range_checksums(files, range_bytes)
        statuses = compare_ranges(
            *(ranges.filter(f"store = '{store}'") for store in ("origin", "mirror"))
        )
        return write_table(
            statuses.filter("status != 'ok'"), f"{folder}/damaged_ranges"
        )


def dataset_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise a release's positive label rates, vocabulary size and embedding shapes.

    Writes the ``summary`` report.
    """

    def compute_positive_rate(table: str, output_col: str) -> DataFrame:
        labels = read_table(spark, data_dir, table, [LABEL])
        return label_summary(labels, LABEL).selectExpr(f"positive_rate AS {output_col}")

    def compute_shape(table: str, output_col: str) -> DataFrame:
        vectors = read_table(spark, data_dir, table, ["embedding"])
        shape_expr = f"array(n_vectors, coalesce(max_dim, 0)) AS {output_col}"
        return embedding_shape(vectors).selectExpr(shape_expr)

    folder = resolve_output_folder(spark, output_dir, "dataset_summary")
    guide_docs = repartition_across_cores(
        read_table(spark, data_dir, "guide_docs", ["text"])
    )
    terms_df = guide_docs.select(F.explode(terms("text")).alias("term"))
    summary = combine_reports(
        compute_positive_rate("patients", "readmission_positive_rate"),
        compute_positive_rate("patients_shifted", "shifted_positive_rate"),
        terms_df.selectExpr("count(DISTINCT term) AS n_terms"),
        compute_shape("doc_vectors", "doc_embeddings_shape"),
        compute_shape("query_vectors", "query_embeddings_shape"),
    )
    return write_report(summary, f"{folder}/summary")


def delivered(files: DataFrame, suffix: str) -> DataFrame:
    """Filter to the files in the origin store whose path ends with ``suffix``."""
    return files.filter(f"store = 'origin' AND endswith(file_path, '{suffix}')")


def read_origin_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all files in the origin store."""
    return delivered(_read_dataset_files(spark, data_dir), "")


def read_origin_shards(spark: SparkSession, data_dir: str) -> DecodedShards:
    """Decode the origin's .npy files, returning the valid files' vectors and the rejected files."""
    return decode_shards(delivered(_read_dataset_files(spark, data_dir), ".npy"))


def read_origin_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the origin's question files, returning both valid and invalid records."""
    return parse_question_records(
        delivered(_read_dataset_files(spark, data_dir), "qa.csv")
    )


def _read_dataset_files(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["file_id", "store", "file_path", "payload"]
    return read_table(spark, data_dir, "dataset_files", columns)


def _load_with_quarantine(
    records: DataFrame, columns: list[str], folder: str
) -> DataFrame:
    """Checkpoint to parse only once, then write each row to either ``records`` or ``quarantine``."""
    parsed_df = checkpoint(records)
    valid_df, _ = run_concurrently(
        parsed_df.sparkSession,
        lambda: write_table(
            filter_valid_records(parsed_df).select(columns), f"{folder}/records"
        ),
        lambda: write_table(
            filter_quarantined_records(parsed_df), f"{folder}/quarantine"
        ),
    )
    return valid_df
