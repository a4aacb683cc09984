"""Test that range partitioning is balanced and deterministic for any key distribution."""

import re

import pytest
from pyspark.sql import functions as F

from modelward.operators.joins import estimate_row_bytes
from modelward.operators.range_cuts import sort_key_expr, sort_deterministically
from modelward.sources.sinks import write_csv
from modelward.workspace import BLOCK_SETTING, get_split_bytes
from tests.support.outputs import read_csv_records, list_part_files

SORTED_VALUES_BY_TYPE = {
    "bigint": ["-9223372036854775808", "-2", "0", "15", "16", "9223372036854775807"],
    "double": [
        "-inf",
        "-1e300",
        "-1",
        "-5e-324",
        "0",
        "5e-324",
        "0.5",
        "2",
        "inf",
        "NaN",
    ],
    "float": ["-inf", "-0.25", "0", "0.1", "NaN"],
    "decimal(38, 9)": [
        "-1e28",
        "-10",
        "-9.5",
        "-0.000000001",
        "0",
        "0.000000001",
        "1000",
        "1e28",
    ],
    "string": ["", " ", "a", "a ", "aa", "b", "é", "\uffff", "😀"],
    "boolean": ["false", "true"],
    "date": ["1600-01-01", "1969-12-31", "1970-01-01", "2024-03-10"],
    "timestamp": ["1969-12-31 23:59:59.999999", "1970-01-01", "2024-03-11"],
    "timestamp_ntz": ["1969-12-31", "2024-03-10 02:30", "2024-03-10 03:00:00.000001"],
}


@pytest.fixture(scope="module")
def small_parts(spark):
    session = spark.newSession()
    session.conf.set(BLOCK_SETTING, 8 << 10)
    return session


def make_edge_case_keys(spark, n_rows: int):
    """Build skewed keys: a third equal, a third dense, and the rest hashed, NULL or powers of two."""
    sparse_expr = "CASE id % 9 WHEN 2 THEN xxhash64(id) WHEN 5 THEN shiftleft(1L, int(id % 62)) END"
    key_expr = (
        f"CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id ELSE {sparse_expr} END AS code"
    )
    return spark.range(n_rows).selectExpr(
        "if(id % 10 = 0, 'é', '') AS bar", key_expr, "id AS `row.id`"
    )


@pytest.mark.parametrize("kind", SORTED_VALUES_BY_TYPE)
def test_sort_key_encoding_preserves_order(cramped, kind):
    values = F.posexplode(
        F.lit([None, *SORTED_VALUES_BY_TYPE[kind]]).cast(f"array<{kind}>")
    )
    df = cramped.range(1).select(values).selectExpr("col", "-pos AS later")
    sort_keys = [
        key for (key,) in df.selectExpr(sort_key_expr(df, ["col", "later"])).collect()
    ]
    assert sort_keys == sorted(set(sort_keys))


@pytest.mark.parametrize("plan, n_rows", [("small_parts", 12000), ("cramped", 6000)])
def test_partitions_are_ordered_and_balanced(request, plan, n_rows):
    spark = request.getfixturevalue(plan)
    df = make_edge_case_keys(spark, n_rows)
    sorted_df = sort_deterministically(df, ["bar", "code"])
    diagnostic_columns = {
        "part": F.spark_partition_id(),
        "size": estimate_row_bytes(df),
    }
    actual = sorted_df.withColumns(diagnostic_columns).toArrow()
    keys = [
        (row["bar"], row["code"] is not None, row["code"]) for row in actual.to_pylist()
    ]
    assert keys == sorted(keys)
    assert sorted(actual["row.id"].to_pylist()) == list(range(n_rows))
    size_ratios = actual.to_pandas().groupby("part")["size"].sum() / get_split_bytes(
        spark
    )
    assert (
        len(size_ratios) > 3
        and size_ratios.max() <= 1.5
        and size_ratios.iloc[:-1].min() >= 0.5
    )


def test_reruns_write_identical_files(small_parts, tmp_path):
    df = small_parts.range(9000).selectExpr("if(id % 3 = 0, 7, id) AS key", "id")
    outputs = []
    for name, input_df in {"first": df, "second": df.repartition(5, "id")}.items():
        write_csv(input_df, f"{tmp_path}/{name}", ["key"])
        outputs.append(
            [part_file.read_bytes() for part_file in list_part_files(tmp_path / name)]
        )
    assert outputs[0] == outputs[1] and len(outputs[0]) > 5
    keys = [int(record["key"]) for record in read_csv_records(tmp_path / "first")]
    assert keys == sorted(row.key for row in df.collect())


def test_query_plan_does_not_grow_with_input_size(small_parts, capsys):
    plans = []
    for n_rows in (16**3, 16**5):
        sort_deterministically(small_parts.range(n_rows), ["id"]).explain("formatted")
        plans.append(re.sub(r"\d+", "0", capsys.readouterr().out))
    assert plans[0] == plans[1]
