"""Read the input tables from Parquet, CSV or .npy files using their declared schemas."""

from collections.abc import Mapping, Sequence
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelward.functions.sql import literal, to_sql_literals, quoted
from modelward.sources.csv_records import NULL_MARKERS
from modelward.sources.folders import exists
from modelward.sources.npy import read_embeddings
from modelward.sources.quoted_csv import split_records
from modelward.sources.schemas import FREE_TEXT_TABLES, TABLE_SCHEMAS, get_column_types

_CSV_OPTIONS = {"header": True, "escape": '"', "enforceSchema": False}


class InputError(ValueError):
    """Raised when an input table or one of its required columns is missing."""


def read_table(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read the declared ``columns`` (all by default) of a table in ``data_dir``.

    The table is the file or folder ``<name>.parquet``, ``<name>.csv`` or, for vectors,
    ``<name>.npy``. Only the requested columns have to exist.
    """
    path = resolve_table_path(spark, data_dir, name)
    schema = get_column_types(name, columns)
    if path.endswith(".csv"):
        return read_csv(spark, path, schema, multi_line=name in FREE_TEXT_TABLES)
    if path.endswith(".npy"):
        return conform_to_schema(
            read_embeddings(spark, path).toDF(*TABLE_SCHEMAS[name]), schema, path
        )
    return conform_to_schema(spark.read.parquet(path), schema, path)


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the table's path in the first supported format that exists."""
    formats = ("parquet", "npy" if "embedding" in TABLE_SCHEMAS[name] else "csv")
    candidates = [f"{data_dir}/{name}.{extension}" for extension in formats]
    for path in candidates:
        if exists(spark, path):
            return path
    raise InputError(
        f"the table {name} is absent: found neither {' nor '.join(candidates)}"
    )


def conform_to_schema(
    df: DataFrame, schema: Mapping[str, str], source: str
) -> DataFrame:
    """Select and cast the columns in ``schema``, raising an error that lists any missing ones."""
    _require_columns(df, schema, source)
    cast_exprs = (
        f"CAST({quoted(name)} AS {dtype}) AS {quoted(name)}"
        for name, dtype in schema.items()
    )
    return df.selectExpr(*cast_exprs)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str] | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with a common header, matching ``schema`` by name or inferring the types.

    Numeric values that are empty, 'NA' or 'NaN' become NULL. ``multi_line`` allows newlines in
    quoted fields; large files are then scanned twice so that they can still be read in parallel.
    """
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=multi_line)
    raw_df = reader.csv(path, nullValue="")
    records_df = split_records(spark, path) if multi_line else None
    if schema is None:
        if records_df is None:
            inferred_df = reader.csv(path, inferSchema=True, nullValue="NA")
        else:
            # Prepend an all-null record, because the first record determines the column count.
            null_record_df = spark.sql(
                f"SELECT {literal(','.join(['NA'] * len(raw_df.columns)))}"
            )
            records_rdd = null_record_df.union(records_df).rdd.map(itemgetter(0))
            inferred_df = spark.read.csv(
                records_rdd, escape='"', inferSchema=True, nullValue="NA"
            )
        schema = {
            name: dtype for name, (_, dtype) in zip(raw_df.columns, inferred_df.dtypes)
        }
    if records_df is not None:
        fields = F.from_csv(
            "record", raw_df.schema.toDDL(), {"escape": '"', "nullValue": ""}
        )
        raw_df = records_df.select(fields.alias("fields")).select("fields.*")
    return _cast_text_columns(raw_df, schema, path)


def read_csv_stream(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str],
    multi_line: bool,
    **options: int,
) -> DataFrame:
    """Like ``read_csv``, but stream the existing and newly arriving files in a folder."""
    options = {**_CSV_OPTIONS, "multiLine": multi_line, "nullValue": "", **options}
    raw_schema = spark.read.options(**options).csv(path).schema
    return _cast_text_columns(
        spark.readStream.options(**options).csv(path, raw_schema), schema, path
    )


def read_id_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read ``q_id, listed_ids`` from CSV files whose last column holds space-separated ids."""
    columns = spark.read.options(**_CSV_OPTIONS).csv(path).columns
    id_lists_df = read_csv(
        spark, path, {"q_id": "bigint", **dict.fromkeys(columns[-1:], "string")}
    )
    return id_lists_df.toDF("q_id", "listed_ids")


def _cast_text_columns(
    raw_df: DataFrame, schema: Mapping[str, str], source: str
) -> DataFrame:
    _require_columns(raw_df, schema, source)
    return raw_df.selectExpr(
        *(_cast_text_sql(name, dtype) for name, dtype in schema.items())
    )


def _cast_text_sql(name: str, dtype: str) -> str:
    if dtype == "string":
        return quoted(name)
    trimmed = f"trim({quoted(name)})"
    # Tools without nullable integers write 1 as 1.0 in columns that contain nulls.
    normalized = (
        f"regexp_replace({trimmed}, '[.]0+$', '')"
        if dtype in ("int", "bigint")
        else trimmed
    )
    value_or_null = (
        f"if({trimmed} IN ({to_sql_literals(NULL_MARKERS)}), NULL, {normalized})"
    )
    return f"CAST({value_or_null} AS {dtype}) AS {quoted(name)}"


def _require_columns(df: DataFrame, schema: Mapping[str, str], source: str) -> None:
    missing_cols = [name for name in schema if name not in df.columns]
    if missing_cols:
        raise InputError(f"{source} lacks the columns {', '.join(missing_cols)}")
