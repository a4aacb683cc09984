"""Parse and validate raw CSV files, given as rows with a binary ``payload`` column.

Lines and fields are split with SQL expressions because Spark's CSV reader cannot handle a
different header per file, and every rejected record needs a reason. The parsers return one row per
record with its ``line_no``, its ``raw`` text and a ``reason`` that is NULL for valid records.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelward.functions.sql import literal, to_sql_literals, named
from modelward.functions.text import ID_PATTERN, parse_id_set
from modelward.sources.schemas import (
    PATIENT_BINARY_COLUMNS,
    PATIENT_NULLABLE_COLUMNS,
    PATIENT_SCHEMA,
)
from modelward.workspace import repartition_across_cores

# Accepted formats for missing values, integers and decimals.
NULL_MARKERS = ("", "NA", "NaN")
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

QUARANTINE_COLUMNS = ("file_id", "file_path", "line_no", "raw", "reason")

# Matches a field and its comma: an optional quoted part ("" escapes a quote), then unquoted text.
_FIELD_PATTERN = r'(?:"((?:[^"]++|"")*+)")?+([^,]*+),'


def split_records(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Split files into one row per non-empty line after the header, with a ``fields`` array.

    ``fields`` is NULL if the line has an unclosed quote. ``n_columns`` is the header's column count
    and ``places`` holds the 1-based header position of each of ``columns``, or 0 if it is missing.
    """
    passthrough_cols = [name for name in files.columns if name != "payload"]
    text_sql = r"regexp_replace(make_valid_utf8(string(payload)), r'\A\x{FEFF}', '')"
    positions_sql = f"transform(array({to_sql_literals(columns)}), name -> int(array_position(header, name)))"
    lines = (
        files.selectExpr(*passthrough_cols, rf"split({text_sql}, '\r?\n') AS lines")
        .withColumn(
            "header_no", F.expr("array_position(transform(lines, l -> l != ''), true)")
        )
        .withColumn("header", F.expr("get(lines, int(header_no) - 1)"))
        .withColumn("header", F.expr(_fields("header")))
        .select("*", *named(n_columns="array_size(header)", places=positions_sql))
        .selectExpr("*", "posexplode_outer(lines) AS (at, raw)")
        .filter("at >= header_no AND raw != ''")
        .selectExpr(
            *passthrough_cols, "n_columns", "places", "at + 1 AS line_no", "raw"
        )
    )
    # Repartition lines rather than files so that a large file is not validated by a single task.
    return repartition_across_cores(lines).withColumn("fields", F.expr(_fields("raw")))


def _fields(line_col: str) -> str:
    quoted_parts, unquoted_parts = (
        f"regexp_extract_all(concat({line_col}, ','), {literal(_FIELD_PATTERN)}, {group})"
        for group in (1, 2)
    )
    return f"""CASE
        WHEN NOT contains({line_col}, '"') THEN split({line_col}, ',')
        WHEN NOT exists({unquoted_parts}, part -> startswith(part, '"'))
        THEN zip_with({quoted_parts}, {unquoted_parts}, (a, b) -> concat(replace(a, '""', '"'), b))
    END"""


def parse_patient_records(files: DataFrame) -> DataFrame:
    """Parse typed patient records, matching columns by header name and trimming spaces."""
    records = split_records(files, list(PATIENT_SCHEMA))
    text_exprs = {
        f"{name}_text": f"trim(get(fields, places[{index}] - 1))"
        for index, name in enumerate(PATIENT_SCHEMA)
    }
    cast_exprs = {
        name: _try_cast_sql(f"{name}_text", dtype)
        for name, dtype in PATIENT_SCHEMA.items()
    }
    validation_clauses = " ".join(
        f"WHEN ({_is_valid_sql(name)}) IS NOT TRUE THEN 'invalid {name}'"
        for name in PATIENT_SCHEMA
    )
    reason_sql = f"""CASE
        WHEN array_contains(places, 0) IS NOT FALSE THEN 'header lacks a column'
        WHEN fields IS NULL THEN 'unclosed quote'
        WHEN size(fields) != n_columns THEN 'wrong number of fields'
        {validation_clauses}
    END"""
    return (
        records.select("*", *named(**text_exprs))
        .select("*", *named(**cast_exprs))
        .withColumn("reason", F.expr(reason_sql))
        .drop("n_columns", "places", "fields", *text_exprs)
    )


def _try_cast_sql(text_col: str, dtype: str) -> str:
    pattern = DECIMAL_PATTERN if dtype == "double" else INTEGER_PATTERN
    return f"if({text_col} RLIKE {literal(pattern)}, try_cast({text_col} AS {dtype}), NULL)"


def _is_valid_sql(column: str) -> str:
    if column in PATIENT_BINARY_COLUMNS:
        return f"{column} IN (0, 1)"
    is_finite = f"abs(double({column})) < double('inf')"
    if column in PATIENT_NULLABLE_COLUMNS:
        return f"{is_finite} OR {column}_text IN ({to_sql_literals(NULL_MARKERS)})"
    return is_finite


def parse_question_records(files: DataFrame) -> DataFrame:
    """Parse four positional fields as ``q_id, question, answer, gt_ids``, without trimming text."""
    has_valid_id = f"get(fields, 0) RLIKE {literal(ID_PATTERN)}"
    parsed_cols = named(
        q_id=f"if({has_valid_id}, try_cast(get(fields, 0) AS bigint), NULL)",
        question="nullif(get(fields, 1), '')",
        answer="nullif(get(fields, 2), '')",
        gt_ids=parse_id_set("get(fields, 3)"),
        reason=f"""CASE
            WHEN fields IS NULL THEN 'unclosed quote'
            WHEN size(fields) != 4 THEN 'wrong number of fields'
            WHEN NOT {has_valid_id} THEN 'invalid q_id'
        END""",
    )
    return (
        split_records(files, ["q_id"])
        .select("*", *parsed_cols)
        .drop("n_columns", "places", "fields")
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return records.filter("reason IS NULL")


def filter_quarantined_records(records: DataFrame) -> DataFrame:
    """Return the invalid records with their file, line number, raw text and rejection reason."""
    return records.filter("reason IS NOT NULL").select(*QUARANTINE_COLUMNS)
