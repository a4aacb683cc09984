"""Helpers for building expressions as SQL strings, which need only one JVM call per expression."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def literal(value: str | float | int) -> str:
    """Format a Python scalar as a SQL literal; floats become doubles rather than decimals."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"double('{float(value)!r}')" if isinstance(value, float) else str(value)


def to_sql_literals(values: Iterable[str | float | int]) -> str:
    """Format Python scalars as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))


def finite_or_null_sql(name: str) -> str:
    """Return SQL that casts a numeric column to double, mapping NaN and infinities to NULL."""
    value = f"double({quoted(name)})"
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def named(**expressions: str | Column) -> list[Column]:
    """Build aliased columns from ``name=expression`` pairs, for ``select`` and ``agg``."""
    return [
        (
            F.expr(f"({value}) AS {quoted(name)}")
            if isinstance(value, str)
            else value.alias(name)
        )
        for name, value in expressions.items()
    ]


def constant(value: list | dict, data_type: DataType | str) -> Column:
    """Build a nested constant of any size, which the optimizer folds into a single literal."""
    return F.from_json(F.lit(json.dumps(value, default=str)), data_type)
