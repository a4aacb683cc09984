"""Helpers for reading job output without Spark."""

import csv
import json
from pathlib import Path


def list_part_files(folder: Path) -> list[Path]:
    return sorted(folder.glob("part-*"))


def read_json_records(folder: Path) -> list[dict]:
    lines_per_file = (
        part.read_bytes().splitlines() for part in list_part_files(folder)
    )
    return [json.loads(line) for lines in lines_per_file for line in lines]


def read_csv_records(folder: Path) -> list[dict]:
    lines_per_file = (part.read_text().splitlines() for part in list_part_files(folder))
    return [row for lines in lines_per_file for row in csv.DictReader(lines)]
