"""Small test tables covering edge cases. All patients, texts and corrupt files are synthetic."""

import io
import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from modelward.sources.schemas import FEATURES, PATIENT_SCHEMA, TABLE_SCHEMAS

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}
HOT_SITE, HOT_PATIENT = 7, 1005
PATIENT_HEADER = ",".join(PATIENT_SCHEMA)

# This wall-clock time does not exist in zones that start daylight saving that night.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)


class JobContext(NamedTuple):
    """The Spark session and input data directory used to run a job."""

    spark: SparkSession
    data_dir: str

    def run(self, job, *args):
        return job(self.spark, self.data_dir, *map(str, args))

    def frame(self, table: str) -> pd.DataFrame:
        return pd.read_parquet(f"{self.data_dir}/{table}.parquet")

    def rows(self, table: str) -> list[dict]:
        return pq.read_table(f"{self.data_dir}/{table}.parquet").to_pylist()

    def sql(self, query: str) -> list[dict]:
        with duckdb.connect() as connection:
            for path in Path(self.data_dir).glob("*.parquet"):
                connection.read_parquet(str(path)).create_view(path.stem)
            result = connection.sql(query)
            return [dict(zip(result.columns, row)) for row in result.fetchall()]


def to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in TABLE_SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(to_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def to_npy_bytes(matrix: np.ndarray, version: tuple[int, int] | None = None) -> bytes:
    stream = io.BytesIO()
    np.lib.format.write_array(stream, matrix, version)
    return stream.getvalue()


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate every input table, with nulls, non-finite numbers, ties, duplicates and hot keys."""
    rng = random.Random(seed)
    np_rng = np.random.default_rng(seed)
    centroids = np_rng.normal(size=(6, 384))
    vocabulary = [f"w{i}" for i in range(90)] + [
        "Été",
        "été",
        "ete",
        "µg",
        "x",
        "٣٤",
        "A1",
    ]
    return {
        "patients": [_make_patient_row(rng, i, 0) for i in range(-3, 700)],
        "patients_shifted": [
            (
                *_make_patient_row(rng, i, 9),
                _random_timestamp(rng),
                _random_timestamp(rng),
            )
            for i in range(690, 1090)
        ],
        "score_log": _add_duplicates(
            rng, [_make_score_row(rng, i) for i in range(1500)]
        ),
        "outcome_reports": _add_duplicates(
            rng, [_make_report_row(rng, i) for i in range(200)]
        ),
        "sites": [
            (n, f"Site {n}", [None, "north", "North", ""][n % 4]) for n in range(2, 14)
        ],
        "saved_models": _make_saved_model_rows(rng),
        "guide_docs": [
            (n, rng.choice([None, "Title"]), _text(rng, vocabulary))
            for n in range(3, 72)
        ],
        "doc_vectors": _make_vector_rows(np_rng, centroids, 70),
        "qa_pairs": [
            (n, _text(rng, vocabulary), None, _random_id_list(rng))
            for n in (2, 4, *range(6, 34))
        ],
        "query_vectors": _make_vector_rows(np_rng, centroids, 30),
        "retrieval_timings": _add_duplicates(
            rng, [_make_timing_row(rng, i) for i in range(600)]
        ),
        "dataset_files": _make_file_rows(rng, np_rng),
    }


def _maybe_edge_case(rng: random.Random, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.15 else default


def _maybe_hot_key(rng: random.Random, hot_key, default):
    return hot_key if rng.random() < 1 / 3 else default


def _random_timestamp(rng: random.Random) -> datetime:
    timestamp = datetime(2024, 1, 20) + timedelta(hours=12 * rng.randrange(170))
    return _maybe_edge_case(
        rng, timestamp, DST_GAP_TIMESTAMP, datetime(2024, 3, 31, 23, 59, 59, 999999)
    )


def _random_site_id(rng: random.Random) -> int | None:
    return _maybe_hot_key(
        rng,
        HOT_SITE,
        _maybe_edge_case(rng, rng.randrange(6), None, rng.randrange(8, 40)),
    )


def _random_patient_id(rng: random.Random) -> int:
    return _maybe_hot_key(rng, HOT_PATIENT, rng.randrange(950, 1100))


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.sample(rows, len(rows) // 10) + rows[:4] * 30
    return rng.sample(rows, len(rows))


def _make_patient_row(rng: random.Random, patient_id: int, shift: int) -> tuple:
    site_id = _random_site_id(rng)
    age = rng.randrange(30, 70) + shift
    smoker = int(rng.random() < 0.3)
    label = int(rng.random() < (age - 25) / 100 + smoker / 5)
    return (
        patient_id,
        age,
        _maybe_edge_case(rng, round(rng.gauss(27, 4), 1), nan, inf, 270.0),
        _maybe_hot_key(rng, 120, 10 * rng.randrange(9, 17)),
        80,
        (
            None
            if site_id == 3
            else _maybe_edge_case(rng, round(rng.gauss(6, 1), 1), None, nan, -inf)
        ),
        rng.randrange(4) + label,
        _maybe_edge_case(rng, smoker, 9),
        _maybe_edge_case(rng, rng.randrange(2), 9),
        rng.random() if shift else None,
        10**9 + rng.randrange(50),
        _maybe_edge_case(rng, label, 2, None if shift else -1),
        site_id,
    )


def _make_score_row(rng: random.Random, score_id: int) -> tuple:
    model = rng.choice(["fine", "Fine", "coarse", "narrow", "a/b=ü %", ""])
    model = {50: "only_ones", 51: "only_ones", 52: "007"}.get(score_id, model)
    label = 1 if model == "only_ones" else int(rng.random() < 0.4)
    score = rng.betavariate(2 + label, 3)
    score = {"coarse": round(score, 1), "narrow": 0.3 + score * 1e-9}.get(model, score)
    return (
        score_id,
        model,
        _random_patient_id(rng),
        _random_site_id(rng),
        _maybe_edge_case(rng, label, None, None, 2),
        _maybe_edge_case(
            rng, score, None, nan, -1.0, 57.0, inf, 0.0, 1.0, 0.5, 0.29, 0.57
        ),
        _random_timestamp(rng),
        _random_timestamp(rng),
    )


def _make_report_row(rng: random.Random, report_id: int) -> tuple:
    outcome = _maybe_edge_case(rng, rng.randrange(2), None, 3)
    return (
        report_id,
        _random_patient_id(rng),
        outcome,
        _random_timestamp(rng),
        _random_timestamp(rng),
    )


def _make_timing_row(rng: random.Random, batch_id: int) -> tuple:
    run_id = _maybe_hot_key(rng, 1, rng.randrange(40))
    elapsed = _maybe_edge_case(
        rng, round(rng.expovariate(0.1), 1), None, nan, inf, -1.0
    )
    started_at = DST_GAP_TIMESTAMP + timedelta(
        minutes=_maybe_edge_case(rng, rng.randrange(-200, 200), 50000)
    )
    backend = rng.choice(["flat", "Flat", None])
    n_queries = _maybe_edge_case(rng, 30, None, 0, -1, 7)
    return (
        batch_id,
        run_id,
        backend,
        n_queries,
        0.0 if run_id == 2 else elapsed,
        started_at,
        started_at,
    )


def _make_saved_model_rows(rng: random.Random) -> list[tuple]:
    def make_term_rows(model: str, terms: list[str]) -> list[tuple]:
        return [(model, term, 5.0, 20.0, 30.0, rng.uniform(-1, 1)) for term in terms]

    return [
        *make_term_rows("full", [*FEATURES[:-1], "intercept"]),
        *make_term_rows("a/b", ["age", "Age", "shoe_size"]),
        ("a/b", "smoker", 0.0, 0.5, 0.0, 0.4),
        *make_term_rows("nothing", ["unknown"]),
        *make_term_rows("broken", ["age"]),
        ("broken", "unknown", nan, 0.0, 1.0, 1.0),
    ]


def _text(rng: random.Random, vocabulary: list[str]) -> str | None:
    tokens = rng.choices(
        vocabulary, [1 / (1 + i % 30) for i in range(len(vocabulary))], k=12
    )
    text = _maybe_hot_key(
        rng, "W0 w1, w2-w2.", rng.choice([" ", "\u00a0", "_\n"]).join(tokens)
    )
    return _maybe_edge_case(rng, text, None, "", "? ! a", f"only{rng.random()}")


def _random_id_list(rng: random.Random) -> str | None:
    ids = rng.choices([1, 2, 9, 12, 15, *range(70)], [9] * 5 + [1] * 70, k=4)
    delimited_ids = rng.choice([" ", "\t", "\u00a0", "\u2003 "]).join(map(str, ids))
    return _maybe_edge_case(
        rng,
        _maybe_edge_case(rng, delimited_ids, f"n/a -1 12.0 ٣ 007 7 999 {10**18}"),
        None,
        " ",
    )


def _make_vector_rows(
    rng: np.random.Generator, centroids: np.ndarray, n_rows: int
) -> list[tuple]:
    matrix = (
        centroids[rng.integers(len(centroids), size=n_rows)]
        + rng.normal(size=(n_rows, 384)) / 2
    )
    matrix[2::3] = centroids[0]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix[[0, 1, 3]] *= [[1.8], [1e-20], [0]]
    rows = matrix.tolist()
    rows[4], rows[6], rows[7] = None, [], rows[7][:258]
    rows[9][5], rows[10][0], rows[12][383] = nan, -inf, None
    return [(int(i) + 1, rows[i]) for i in rng.permutation(n_rows)]


def _make_file_rows(rng: random.Random, np_rng: np.random.Generator) -> list[tuple]:
    valid_fields = "50,27.5,120,80,6.1,1,0,1,0.4,900,0"
    patient_lines = [
        f"1,{valid_fields}",
        f"1,{valid_fields.replace('50', '51')}",
        ' +2 ,"50", 2e1 ,-120,080,NA,1,+1,01," ",900,1',
        "",
        "3,50,.5,120,80,NaN,1,0,1,,900,0",
        " ",
        f"4,{valid_fields},extra",
        "5,50",
        f'6,"{valid_fields}',
        *(
            f"7,{valid_fields.replace('27.5', x)}"
            for x in ("NA", "inf", "1e999", '"27,5"', "1d", "\t2")
        ),
        *(
            f"8,{valid_fields.replace('50', invalid_age)}"
            for invalid_age in ("50.0", "2147483648", "٥", "")
        ),
        f"9,{valid_fields[:-1]}2",
        f"{2**63},{valid_fields}",
    ]
    question_lines = [
        "q_id,question,answer,gt_doc_ids",
        '1, Why  É?,"Say ""no"", twice\\",7 3\u00a07 n/a 003',
        '"2",,"",',
        '2,a 5" cut,b\u2028c,-1',
        " 3,a,b,1",
        "4,a,b",
        "5,a,b,1,2",
        '6,"a,b,1',
        f"{10**18},a,b,1",
    ]
    reversed_header = ",".join(reversed(PATIENT_SCHEMA))
    matrix = np_rng.normal(size=(3, 384))
    origin = {
        "a/patients.csv": "\n".join([PATIENT_HEADER, *patient_lines]).encode(),
        "b/patients.csv": "\r\n".join(
            ["\ufeff", PATIENT_HEADER, *patient_lines[2:], ""]
        ).encode(),
        "c/patients.csv": f'"ward",{reversed_header}\n"x, y",1,9,,0,0,2,5.5,70,110,22,40,1\n'.encode(),
        "d/patients.csv": f"{PATIENT_HEADER.replace('age', 'Age')}\n1,{valid_fields}\n".encode(),
        "e/patients.csv": PATIENT_HEADER.encode(),
        "f/patients.csv": b"",
        "g/patients.csv": f"{PATIENT_HEADER}\n10,{valid_fields}\n".encode()
        + b"\xff\xfe,1\n",
        "a/qa.csv": "\n".join(question_lines).encode(),
        "b/qa.csv": ("\ufeff" + "\r\n\r\n".join(question_lines[:3])).encode(),
        "a/v.npy": to_npy_bytes(matrix.astype("<f4")),
        "B/v.npy": to_npy_bytes(np.asfortranarray(matrix)),
        "é/v.npy": to_npy_bytes(matrix[:2].astype(">f4"), (2, 0)),
        "a/v10.npy": to_npy_bytes(matrix[:1], (3, 0)),
        "a/none.npy": to_npy_bytes(matrix[:0]),
        "a/narrow.npy": to_npy_bytes(matrix[:, :258]),
        "a/flat.npy": to_npy_bytes(matrix[0]),
        "a/half.npy": to_npy_bytes(matrix.astype("f2")),
        "a/objects.npy": to_npy_bytes(matrix.astype(object)),
        "a/short.npy": to_npy_bytes(matrix)[:-1],
        "a/garbled.npy": to_npy_bytes(matrix).replace(b"}", b"["),
        "a/empty.npy": b"",
        "a/upper.NPY": to_npy_bytes(matrix),
    }
    mirror = {
        path: payload for path, payload in origin.items() if not path.startswith("b/")
    }
    mirror |= {
        "a/qa.csv": b"",
        "a/v.npy": origin["a/v.npy"][::-1],
        "A/qa.csv ": b"stray",
    }
    stores = {
        "origin": origin,
        "mirror": mirror,
        "Origin": {"a/patients.csv": b"other"},
    }
    files = [
        (store, *file)
        for store, store_files in stores.items()
        for file in store_files.items()
    ]
    return [
        (i, *file, _random_timestamp(rng))
        for i, file in enumerate(rng.sample(files, len(files)))
    ]
