"""Test that parallel reads of quoted CSV files match sequential reads."""

import csv
import gzip
import io
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from modelward.sources import quoted_csv
from modelward.sources.tables import read_csv
from modelward.workspace import BLOCK_SETTING

SCHEMA = {"id": "bigint", "title": "string", "text": "string"}
# Synthetic text fragments that resemble CSV syntax or the start of a record.
TEXT_FRAGMENTS = [
    "word",
    " ",
    ",",
    '"',
    '""',
    "\n",
    "\n\n",
    "\r\n",
    '\n7,"a",',
    "é😀",
    "\\",
    "#",
    "NA",
]


@pytest.fixture(scope="module")
def splitting(spark):
    session = spark.newSession()
    session.conf.set(BLOCK_SETTING, 701)
    return session


def make_random_csv(line_end: str) -> str:
    rng, buffer = random.Random(0), io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_end)
    writer.writerow(SCHEMA)
    for row_id in range(200):
        lengths = rng.randrange(3), 1500 if row_id == 100 else rng.randrange(25)
        writer.writerow(
            [row_id, *("".join(rng.choices(TEXT_FRAGMENTS, k=n)) for n in lengths)]
        )
        malformed_lines = [
            "",
            f'-{row_id},a 5" pipe,x',
            f"-{row_id},too short",
            f'-{row_id},"",too,long',
        ]
        buffer.write(rng.choice(malformed_lines) + line_end if row_id % 9 == 1 else "")
    return buffer.getvalue()


@pytest.mark.parametrize(
    "mark, line_end, is_ended", [("", "\n", True), ("\ufeff", "\r\n", False)]
)
def test_parallel_read_matches_sequential_read(
    spark, splitting, tmp_path, mark, line_end, is_ended
):
    text = make_random_csv(line_end)
    path = tmp_path / "guides.csv"
    path.write_bytes(
        (mark + (text if is_ended else text.removesuffix(line_end))).encode()
    )
    sequential_df, parallel_df = (
        read_csv(session, str(path), SCHEMA, True) for session in (spark, splitting)
    )
    assert sorted(parallel_df.collect()) == sorted(sequential_df.collect())
    assert (
        parallel_df.count()
        == sum(map(bool, csv.reader(io.StringIO(text, newline="")))) - 1
    )
    assert sequential_df.rdd.getNumPartitions() == 1
    assert parallel_df.select(F.spark_partition_id()).distinct().count() > 10


def test_reads_directory_with_schema_inference(spark, splitting, tmp_path):
    rows = "".join(f'{n},{n / 4 if n % 5 else "NA"},"line\n{n}"\n' for n in range(120))
    files = {"a.csv": rows, "b.csv": "", "c.csv": "-1\n", "_ignored": "x,y,z\n"}
    for name, body in files.items():
        (tmp_path / name).write_text("n,x,note\n" + body)
    (tmp_path / "empty.csv").touch()
    assert quoted_csv.split_records(splitting, str(tmp_path)) is not None
    sequential_df, parallel_df = (
        read_csv(s, str(tmp_path), multi_line=True) for s in (spark, splitting)
    )
    assert (
        parallel_df.dtypes
        == sequential_df.dtypes
        == [("n", "int"), ("x", "double"), ("note", "string")]
    )
    assert sorted(parallel_df.collect()) == sorted(sequential_df.collect())


@pytest.mark.parametrize(
    "name, content",
    [
        ("b.csv.gz", gzip.compress(b"id,title,text\n", mtime=0)),
        ("b.csv", b"title,id,text\n"),
        ("b.csv", b"id,title,text\r1,a,b\r"),
    ],
    ids=["compressed", "another header", "bare CR"],
)
def test_unsupported_files_fall_back_to_spark_reader(
    splitting, tmp_path, name, content
):
    (tmp_path / "a.csv").write_text(make_random_csv("\n"))
    (tmp_path / name).write_bytes(content)
    assert quoted_csv.split_records(splitting, str(tmp_path)) is None


@given(st.text('a,"\n', max_size=40))
def test_record_boundaries_match_sequential_parser(text):
    # The appended line closes any open quote without opening a new one.
    lines = (text + '\na"\n').splitlines(keepends=True)
    reader = csv.reader(lines)
    expected = [len("".join(lines[: reader.line_num])) for _ in reader]
    assert quoted_csv._find_record_ends("".join(lines).encode()).tolist() == expected
