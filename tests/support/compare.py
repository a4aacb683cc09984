"""Helpers for comparing results regardless of row order, with a floating-point tolerance."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame


def collect_rows(result: DataFrame | pa.Table | list[dict]) -> list[dict]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        mismatched = [
            name
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name], tolerance)
        ]
        assert not mismatched, f"{mismatched} differ:\n{actual_row}\n{expected_row}"


def _sort_key(row: dict) -> tuple:
    floats = [value for value in row.values() if isinstance(value, float)]
    exact_values = [
        str(value) for value in row.values() if not isinstance(value, (float, list))
    ]
    return exact_values, floats


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
