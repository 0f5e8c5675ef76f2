"""Test the landing stage against a plain Python reference. The small files, including malformed ones, are synthetic."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pricestrata.plans.end_to_end import refresh_from_fetched_files
from tests.support import (
    FETCHED_AT,
    make_dataframe,
    utc_timestamp,
    collect_sorted_rows,
    run_sql,
)

STORE = {"store_id": "s1", "store_name": None, "zip_code": "00001"}
EARLIER = utc_timestamp("2026-01-01")


def make_fetched_files(
    spark, feed: str, files: dict[str, bytes | None], first_id: int = 1, **columns
):
    run_metadata = {
        "feed": feed,
        "mode": "backfill",
        "fetched_at": FETCHED_AT,
        "request": "all",
        **columns,
    }
    numbered_files = enumerate(files.items(), first_id)
    rows = [
        run_metadata | {"file_id": file_id, "file_name": name, "content": content}
        for file_id, (name, content) in numbered_files
    ]
    return make_dataframe(spark, "fetched_files", rows)


def parquet_bytes(**columns) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue()


def decode_content(feed: str, content: bytes | None) -> str | None:
    if content is None:
        return None
    return (
        content.decode("latin-1")
        if feed.startswith("agri_")
        else content.decode("utf-8-sig", "replace")
    )


def split_numbered_lines(text: str | None) -> list[tuple[int, str]]:
    *terminated_lines, remainder = re.split("\r\n|\n|\r", text or "")
    return list(
        enumerate([*terminated_lines, remainder] if remainder else terminated_lines, 1)
    )


def read_sample_files(folder: str, condition: str) -> list[dict]:
    return run_sql(
        folder, f"FROM fetched_files WHERE {condition} ORDER BY fetched_at, file_id"
    ).to_pylist()


def test_refresh_builds_snapshot_for_every_sample_feed(spark, small_dir):
    report = refresh_from_fetched_files(spark, small_dir).collect()
    file_counts = dict(
        collect_sorted_rows(
            run_sql(small_dir, "SELECT feed, count(*) FROM fetched_files GROUP BY ALL")
        )
    )
    assert len(report) == 34
    for row in report:
        assert (row.status, row.files) == (
            "PASS",
            file_counts[row.dataset],
        ) and 0 < row.curated_rows <= row.raw_rows
