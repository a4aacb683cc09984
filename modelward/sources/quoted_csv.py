"""Split large CSV files at record boundaries when quoted fields may contain newlines.

Whether a newline terminates a record depends on all preceding quotes, so Spark reads such a file
in a single task. This module first scans each byte range speculatively from both possible start
states, inside and outside quotes (Ge, Li, Eilebrecht, Chandramouli and Kossmann, 2019). Combining
the small per-range summaries in order resolves each range's actual start state, and thus the
offset of its first record. A second scan then reads complete records; no text is ever shuffled.

A line's state transition is determined by its quote parity, except that a quote in the middle of
an unquoted field is treated as a literal character, matching Spark.
"""

import codecs
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from modelward.sources.folders import exists, get_folder_size
from modelward.sources.storage import Location, list_files_distributed, resolve_location
from modelward.workspace import (
    block_bytes,
    checkpoint,
    checkpoint_measuring,
    scratch_scope,
)

_QUOTED = r'(?:[^"]|"")*'
_BARE = r'(?:[^,"][^,]*)?'
_UNCLOSED_QUOTE_PATTERN = rf'(?:(?:"{_QUOTED}")?{_BARE},)*"{_QUOTED}'
# Match lines that end inside quotes. One pattern per start state: (outside quotes, inside quotes).
_ENDS_IN_QUOTES_PATTERNS = (
    rf"\A{_UNCLOSED_QUOTE_PATTERN}\z",
    rf'\A{_QUOTED}(?:"{_BARE},{_UNCLOSED_QUOTE_PATTERN})?\z',
)

_IS_DATA_FILE = "n_bytes > 0 AND NOT file_path RLIKE '(^|/)[._]'"
_NESTED_OR_COMPRESSED = "(?i)/|[.](gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"
_LOOKAHEAD_BYTES = 1 << 16
_RANGE_SCHEMA = """file_path string, n_bytes bigint, is_crlf boolean, start bigint,
    ends_inside array<boolean>, first_record array<bigint>"""


def split_records(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a CSV file or folder into a raw ``record`` column, using multiple tasks per file.

    Headers and empty lines are skipped. Returns None if the caller should fall back to Spark's
    built-in reader: when no file is larger than a block, or when files are compressed, are in
    subfolders, have different headers, use bare CR line endings or cannot be opened by tasks.
    """
    step = block_bytes(spark)
    is_large = exists(spark, path) and get_folder_size(spark, path) > step
    if not is_large or (location := resolve_location(spark, path)) is None:
        return None
    with scratch_scope() as retain:
        listing = list_files_distributed(spark, location)
        data_files_df = listing.dealt(whole=False).filter(_IS_DATA_FILE)
        headers_df, metrics = checkpoint_measuring(
            data_files_df.mapInArrow(
                partial(_read_headers, listing.folder),
                "file_path string, n_bytes bigint, header binary, is_crlf boolean, body bigint",
            ),
            is_plain=f"every(header IS NOT NULL AND NOT file_path RLIKE '{_NESTED_OR_COMPRESSED}')",
            is_worthwhile=f"min(header) = max(header) AND max(n_bytes) > {step}",
            n_ranges=f"sum((n_bytes - body) div {step} + 1)",
        )
        if not (metrics.is_plain and metrics.is_worthwhile):
            return None
        ranges_df = headers_df.selectExpr(
            "*", f"explode(sequence(body, n_bytes, {step}L)) AS start"
        )
        ranges_df = ranges_df.drop("header", "body").repartition(metrics.n_ranges)
        scanned_df = ranges_df.mapInArrow(
            partial(_scan_ranges, listing.folder, step), _RANGE_SCHEMA
        )
        aligned_df = retain(
            checkpoint(_align_ranges(scanned_df).repartition(metrics.n_ranges))
        )
    records_df = aligned_df.mapInArrow(
        partial(_read_records, listing.folder), "record binary"
    )
    return records_df.selectExpr("string(record) AS record")


def _align_ranges(scanned_df: DataFrame) -> DataFrame:
    """Align each file's ranges to record boundaries, returned as ``start`` and ``stop`` offsets.

    The quote state is propagated across ranges as ``_compute_quote_states`` does across lines.
    """
    file_window = "PARTITION BY file_path ORDER BY start"
    preceding_window = f"{file_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    flip_count = (
        f"count_if(ends_inside[0] AND NOT ends_inside[1]) OVER ({preceding_window})"
    )
    reset_state = (
        "if(ends_inside[0] = ends_inside[1], int(ends_inside[0]) + n_flips, NULL)"
    )
    starts_in_quotes = f"int((coalesce(last({reset_state}, true) OVER ({preceding_window}), 0) + n_flips) % 2)"
    next_boundary = f"lead(cut) OVER ({file_window})"
    return (
        scanned_df.selectExpr("*", f"{flip_count} AS n_flips")
        .selectExpr("*", f"first_record[{starts_in_quotes}] AS cut")
        .filter("cut IS NOT NULL")
        .selectExpr(
            "file_path", "is_crlf", "cut", f"coalesce({next_boundary}, n_bytes)"
        )
        .toDF("file_path", "is_crlf", "start", "stop")
    )


def _read_headers(
    folder: Location, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append each file's ``header`` (NULL if unsupported), line ending style and body offset."""
    header_type = pa.struct(
        {"header": pa.binary(), "is_crlf": pa.bool_(), "body": pa.int64()}
    )

    def parse_header(file_path: str) -> tuple:
        with folder.open(file_path) as file:
            head = file.read(_LOOKAHEAD_BYTES)
        text = head.removeprefix(codecs.BOM_UTF8)
        line = text[: min(_find_record_ends(text), default=0)]
        header = line.removesuffix(b"\n").removesuffix(b"\r")
        is_single_line = (
            header
            and line.endswith(b"\n")
            and b"\r" not in header
            and b"\n" not in header
        )
        body_offset = len(head) - len(text) + len(line)
        return header if is_single_line else None, line.endswith(b"\r\n"), body_offset

    for batch in batches:
        headers = pa.array(
            map(parse_header, batch["file_path"].to_pylist()), header_type
        )
        yield pa.record_batch(
            batch.columns + headers.flatten(), batch.schema.names + header_type.names
        )


def _scan_ranges(
    folder: Location, step: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append each range's final quote state and first record offset, for both start states."""
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        with folder.open(row["file_path"][0].as_py()) as file:
            offset, data = _read_lines_in_range(file, row["start"][0].as_py(), step)
        line_ends, transitions = _lines(data)
        from_outside = _compute_quote_states(transitions, False)
        from_inside = _compute_quote_states(transitions, True)
        record_ends = offset + line_ends[~from_inside[1:]]
        first_offsets = [
            offset if data else None,
            record_ends[0] if len(record_ends) else None,
        ]
        row = row.append_column(
            "ends_inside", pa.array([[from_outside[-1], from_inside[-1]]])
        )
        yield row.append_column(
            "first_record", pa.array([first_offsets], pa.list_(pa.int64()))
        )


def _read_records(
    folder: Location, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for byte_range in (row for batch in batches for row in batch.to_pylist()):
        with folder.open(byte_range["file_path"]) as file:
            data = file.read_at(
                byte_range["stop"] - byte_range["start"], byte_range["start"]
            )
        # Match Spark: normalize the file's line endings to LF, including inside quoted fields.
        data = data.replace(b"\r\n", b"\n") if byte_range["is_crlf"] else data
        record_ends = _find_record_ends(data)
        terminated_ends = record_ends[
            np.frombuffer(data, np.uint8)[record_ends - 1] == ord("\n")
        ]
        remainder = pa.array(
            [data[terminated_ends.max(initial=0) :]], pa.large_binary()
        )
        records = pa.concat_arrays(
            [
                pc.binary_slice(_split_at_offsets(data, terminated_ends), 0, -1),
                remainder,
            ]
        )
        records = records.filter(pc.greater(pc.binary_length(records), 0)).cast(
            pa.binary()
        )
        yield pa.record_batch({"record": records})


def _read_lines_in_range(
    file: pa.NativeFile, start: int, length: int
) -> tuple[int, bytes]:
    """Return the offset and bytes of the complete lines that start within a byte range."""
    data = file.read_at(length, start - 1)
    first_line_start = data.find(b"\n") + 1
    if not first_line_start:
        return start, b""
    chunks = [data[first_line_start:]]
    offset = start - 1 + len(data)
    while lookahead := file.read_at(_LOOKAHEAD_BYTES, offset):
        line_tail, newline, _ = lookahead.partition(b"\n")
        chunks.append(line_tail + newline)
        offset += len(lookahead)
        if newline:
            break
    return start - 1 + first_line_start, b"".join(chunks)


def _lines(data: bytes) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return line end offsets and a match mask for each of ``_ENDS_IN_QUOTES_PATTERNS``."""
    newline_offsets = np.flatnonzero(np.frombuffer(data, np.uint8)[:-1] == ord("\n"))
    line_ends = np.append(newline_offsets + 1, len(data)) if data else newline_offsets
    matches = (
        pc.match_substring_regex(_split_at_offsets(data, line_ends), pattern)
        for pattern in _ENDS_IN_QUOTES_PATTERNS
    )
    return line_ends, [match.to_numpy(zero_copy_only=False) for match in matches]


def _compute_quote_states(
    transitions: list[np.ndarray], starts_in_quotes: bool
) -> np.ndarray:
    """Return whether the parser is inside quotes before the first line and after each line.

    Each line preserves the state, flips it, or resets it to a fixed value. The current state is
    therefore the value of the last reset XOR the parity of the flips since then.
    """
    from_outside, from_inside = (
        np.append(starts_in_quotes, transition) for transition in transitions
    )
    parity = np.logical_xor.accumulate(from_outside & ~from_inside)
    last_reset = np.maximum.accumulate(
        (from_outside == from_inside) * np.arange(len(parity))
    )
    return (from_outside ^ parity)[last_reset] ^ parity


def _find_record_ends(data: bytes) -> np.ndarray:
    line_ends, transitions = _lines(data)
    return line_ends[~_compute_quote_states(transitions, False)[1:]]


def _split_at_offsets(data: bytes, end_offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(np.append(0, end_offsets)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(end_offsets), buffers)
