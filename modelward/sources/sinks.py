"""Writers for tables, CSV exports, JSON reports and models.

Each writer overwrites its previous output and returns the data read back with the schema it was
written with. This also truncates the lineage of the result.
"""

import csv
import io
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from modelward.functions.sql import quoted
from modelward.operators.range_cuts import sort_deterministically
from modelward.sources.folders import (
    list_completed_folders,
    has_non_spark_data,
    is_write_complete,
)
from modelward.sources.schemas import TABLE_SCHEMAS
from modelward.sources.storage import resolve_output_location, write_concatenated
from modelward.sources.tables import InputError, conform_to_schema, read_csv
from modelward.workspace import scratch_scope

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def replace_folder(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    **options: str | bool,
) -> None:
    """Overwrite an output folder and write its ``_SUCCESS`` marker.

    Raises if the path contains non-Spark data, so that a mistyped output path cannot delete it.
    """
    if has_non_spark_data(df.sparkSession, path):
        raise FileExistsError(
            f"{path} is not the output of an earlier run and is not replaced"
        )
    overwrite_options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    df.write.save(
        path,
        file_format,
        "overwrite",
        list(partition_by),
        **overwrite_options,
        **options,
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table partitioned by the ``partition_by`` columns, which must be non-null."""
    return _write(df, path, "parquet", partition_by)


def write_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    quote_all: bool = False,
) -> DataFrame:
    """Write CSV files with headers, sorted in ascending order within and across files.

    Use ``quote_all`` for free text, where other readers would treat a bare CR as a line ending.
    """
    has_string_cols = any(
        dtype == "string" and name not in partition_by for name, dtype in df.dtypes
    )
    options = {**_CSV_OPTIONS, "multiLine": has_string_cols, "quoteAll": quote_all}
    return _write(df, path, "csv", partition_by, order_by, **options)


def write_csv_file(df: DataFrame, path: str, order_by: Sequence[str]) -> DataFrame:
    """Like ``write_csv``, but write a single file of any size from parallel tasks.

    Strings are always quoted; NULL and NaN become empty fields. The same rows always produce
    byte-identical output.
    """
    spark, header = df.sparkSession, io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(df.columns)
    fields = (F.coalesce(_format_csv_field(field), F.lit("")) for field in df.schema)
    record = F.concat(F.concat_ws(",", *fields), F.lit("\n"))
    # Quote an empty single-column record, because readers skip blank lines.
    record = (
        F.when(record == "\n", '""\n').otherwise(record)
        if len(df.columns) == 1
        else record
    )
    with scratch_scope():
        records_df = sort_deterministically(df, order_by).select(record.cast("binary"))
        write_concatenated(
            records_df, header.getvalue().encode(), resolve_output_location(spark, path)
        )
    column_types = dict(df.dtypes)
    return read_csv(
        spark, path, column_types, multi_line="string" in column_types.values()
    )


def _format_csv_field(field: StructField) -> Column:
    value = F.col(quoted(field.name))
    if isinstance(field.dataType, StringType):
        return F.concat(
            F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
        )
    if isinstance(field.dataType, (BinaryType, ArrayType, MapType, StructType)):
        raise ValueError(f"a CSV file cannot hold the column {field.name}")
    return F.nullif(value.cast("string"), F.lit("NaN"))


def write_report(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write JSON Lines, preserving nested values and NULLs."""
    return _write(df, path, "json", partition_by, ignoreNullFields=False)


def _write(
    df: DataFrame,
    path: str,
    file_format: str,
    partition_by: Sequence[str],
    order_by: Sequence[str] = (),
    **options: str | bool,
) -> DataFrame:
    # URL-encode string partition values so that folder names are valid on every file system.
    # Spark writes empty strings to the NULL partition, so restore them on read.
    string_partition_cols = [
        name for name, dtype in df.dtypes if name in partition_by and dtype == "string"
    ]
    encoded_cols = {name: F.url_encode(name) for name in string_partition_cols}
    decoded_cols = {
        name: F.expr(f"coalesce(url_decode({quoted(name)}), '')")
        for name in string_partition_cols
    }

    output_df = df.withColumns(encoded_cols) if string_partition_cols else df
    output_df = (
        sort_deterministically(output_df, [*partition_by, *order_by])
        if order_by
        else output_df
    )
    replace_folder(output_df, path, file_format, partition_by, **options)
    written_df = df.sparkSession.read.load(path, file_format, df.schema, **options)
    return (
        written_df.withColumns(decoded_cols).select(df.columns)
        if partition_by
        else written_df
    )


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Load a table written by ``write_table``, raising if the write is incomplete."""
    if not is_write_complete(spark, path):
        raise InputError(f"there is no completely written table at {path}")
    return spark.read.parquet(path)


def save_model(params: DataFrame, path: str, model_name: str = "model") -> DataFrame:
    """Write a single model using the ``saved_models`` schema."""
    return write_table(to_saved_model_schema(params, model_name), path)


def to_saved_model_schema(params: DataFrame, model_name: str) -> DataFrame:
    """Conform a model's terms to the ``saved_models`` schema, as a single small partition."""
    model_df = params.withColumn("model_name", F.lit(model_name))
    return conform_to_schema(
        model_df, TABLE_SCHEMAS["saved_models"], "the model"
    ).coalesce(1)


def load_model(spark: SparkSession, path: str) -> DataFrame:
    """Load the output of ``save_model``, or the latest complete snapshot of a published model."""
    if not is_write_complete(spark, path):
        versions = [
            name
            for name in list_completed_folders(spark, path)
            if name.endswith("-snapshot")
        ]
        if not versions:
            raise InputError(f"there is no completely written model at {path}")
        path = f"{path}/{max(versions)}"
    return conform_to_schema(
        spark.read.parquet(path), TABLE_SCHEMAS["saved_models"], path
    )
