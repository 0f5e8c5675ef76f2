"""Corrupted copies of the sample feeds, with JSON fields and CSV cells dropped, retyped, reordered or added."""

from __future__ import annotations

import csv
import io
import json
import random
import shutil
from collections.abc import Callable
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    "",
    " ",
    "x",
    "NaN",
    "-inf",
    "1e999",
    "-7",
    "0",
    "2024",
    'a, "b"',
    "é😀",
]
EDGE_CASE_VALUES = [
    None,
    -7,
    0,
    2024,
    10**30,
    [],
    {},
    [None],
    {"x": 1},
    *EDGE_CASE_TEXTS,
]


def _corrupt_value(value: Any, dice: random.Random) -> Any:
    if dice.random() < 0.02:
        return dice.choice(EDGE_CASE_VALUES)
    if isinstance(value, list):
        return [_corrupt_value(element, dice) for element in value]
    if isinstance(value, dict):
        shuffled_keys = dice.sample(list(value), len(value))
        return {
            key: _corrupt_value(value[key], dice)
            for key in shuffled_keys
            if dice.random() > 0.01
        }
    return value


def _corrupt_page(page: dict, dice: random.Random) -> dict:
    try:
        body = json.loads(page["body"] or "")
    except ValueError:
        return page
    return page | {
        "body": json.dumps(_corrupt_value(body, dice), separators=(",", ":"))
    }


def _corrupt_line(line: dict, dice: random.Random) -> dict:
    if line["line_no"] == 1 or "\t" in line["line"]:
        return line
    cells = [
        dice.choice(EDGE_CASE_TEXTS) if dice.random() < 0.04 else cell
        for cell in next(csv.reader([line["line"]]), [])
    ]
    cells = dice.choice([cells] * 8 + [cells[:-2], [*cells, "3"]])
    buffer = io.StringIO()
    csv.writer(
        buffer,
        quoting=dice.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        lineterminator="",
    ).writerow(cells)
    return line | {"line": buffer.getvalue()}


def write_corrupted_tables(
    source_dir: str, output_dir: Path, num_copies: int = 3, seed: int = 9
) -> str:
    """Write a data directory with several independently corrupted copies of every landed page and file."""
    dice = random.Random(seed)

    def write_corrupted_table(
        name: str, id_column: str, corrupt_row: Callable[[dict, random.Random], dict]
    ) -> None:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = [
            corrupt_row(row, dice)
            | {id_column: row[id_column] * num_copies + copy_index}
            for copy_index in range(num_copies)
            for row in table.to_pylist()
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )

    write_corrupted_table("api_pages", "page_id", _corrupt_page)
    write_corrupted_table("csv_lines", "file_id", _corrupt_line)
    for name in ("series_catalog", "grocery_pages", "crowd_prices", "drug_spending"):
        shutil.copyfile(f"{source_dir}/{name}.parquet", output_dir / f"{name}.parquet")
    return str(output_dir)
