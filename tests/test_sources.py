"""Tests for the source readers. The malformed JSON and edge-case file contents are synthetic."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id
from pricestrata.operators.skew import FILE_COUNT_THRESHOLD
from pricestrata.sources.csv_lines import read_columns, split_cells
from pricestrata.sources.drift import read_drifted_folder
from pricestrata.sources.files import read_csv_folder, read_json_folder
from pricestrata.sources.json_pages import read_records
from pricestrata.sources.landing import Run, land_lines
from tests.support import (
    FETCHED_AT,
    counted_jobs,
    day,
    make_dataframe,
    make_line_rows,
    utc_timestamp,
    make_page_rows,
    collect_sorted_rows,
)


def parse_record_codes(spark, *bodies) -> list[tuple]:
    records_df = read_records(
        make_dataframe(spark, "api_pages", make_page_rows("any", *bodies)),
        ["data"],
        ["code"],
    )
    return collect_sorted_rows(
        records_df.filter("code IS NOT NULL"), "arrival.record", "code"
    )


def test_malformed_json_body_yields_no_records(spark):
    valid = '{"data":[{"code":"a"}]}'
    malformed = [
        valid[:-1],
        valid + "}",
        valid + " trailer",
        valid + valid,
        f"{valid},{valid}",
        valid.replace('"', "'"),
    ]
    assert (
        parse_record_codes(
            spark, *malformed, '{"data":[{"code":"a"}],"rate":NaN}', "<html>", "", None
        )
        == []
    )


def test_json_envelope_injection_yields_no_records(spark):
    valid = '{"data":[{"code":"a"}]}'
    bodies = [
        valid + '],"x":[1',
        valid + "]}}",
        valid + '],"x":[]}}',
        '1]},"envelope":{"x":[' + valid,
    ]
    assert parse_record_codes(spark, *bodies) == []


def test_large_csv_file_is_split_across_partitions(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": 2000})
    (tmp_path / "ids.csv").write_text("\n".join(["id", *map(str, range(2000))]))
    df = read_csv_folder(spark, str(tmp_path), "id int")
    assert df.count() == 2000 and df.select(spark_partition_id()).distinct().count() > 1


def test_unexpected_json_structure_yields_no_records(spark):
    assert (
        parse_record_codes(
            spark,
            {"data": {"code": "a"}},
            [{"data": [{"code": "a"}]}],
            {"data": '[{"code":"a"}]'},
            7,
        )
        == []
    )


def test_invalid_array_elements_do_not_drop_valid_records(spark):
    body = {
        "before": [[]],
        "data": [
            {"code": "a"},
            3,
            None,
            "text",
            [{"code": "x"}],
            {"code": 2.5, "CODE": "y"},
        ],
    }
    assert parse_record_codes(spark, body) == [(0, "a"), (5, "2.5")]


def test_split_cells_round_trips_csv_writer_output(spark):
    rng = random.Random(6)
    records = [
        ["".join(rng.choices('ab ,"é\\', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(300)
    ]
    records.append(['very "long", ' * 20_000, "x"])
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(
            buffer,
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
            lineterminator="",
        ).writerow(record)
        lines.append((buffer.getvalue(),))
    assert [
        row[0]
        for row in make_dataframe(spark, "line string", lines)
        .select(split_cells("line"))
        .collect()
    ] == records


def test_columns_are_resolved_from_each_file_header(spark):
    lines = [
        *make_line_rows(
            "any", '\N{BYTE ORDER MARK}"a",b', "1,2,surplus", "3", '"",4', file_id=1
        ),
        *make_line_rows("any", "other,b", "x,5", file_id=2),
    ]
    expected = [(None, "4"), (None, "5"), ("1", "2"), ("3", None)]
    assert (
        collect_sorted_rows(
            read_columns(make_dataframe(spark, "csv_lines", lines), ["a", "b"]),
            "a",
            "b",
        )
        == expected
    )


def test_csv_reader_preserves_text_in_latin1_and_utf8(spark, tmp_path):
    schema = "name string, price double, date date"
    content = 'name,price,date\n"Café, ""Sud""\n2","12,345.67",2024-02-29\n  padded ,n/a,2024-02-30\n"",1,\n'
    expected = [
        (None, 1.0, None),
        ("  padded ", None, None),
        ('Café, "Sud"\n2', 12345.67, day("2024-02-29")),
    ]
    for encoding, codec in {"ISO-8859-1": "latin-1", "UTF-8": "utf-8-sig"}.items():
        (tmp_path / encoding).mkdir()
        (tmp_path / encoding / "prices.csv").write_text(content, encoding=codec)
        options = {"encoding": encoding, "multiline": True}
        assert (
            collect_sorted_rows(
                read_csv_folder(spark, str(tmp_path / encoding), schema, **options)
            )
            == expected
        )


def test_malformed_json_documents_are_quarantined(spark, tmp_path):
    (tmp_path / "pages.json").write_text(
        '{"id":1,"tags":["é"]}\n\n{"id":2,"tags":["cut"]\n{"id":3}\n', "utf-8"
    )
    result = read_json_folder(spark, str(tmp_path), "id int, tags array<string>")
    assert collect_sorted_rows(result.documents) == [(1, ["é"]), (3, None)]
    assert collect_sorted_rows(result.unreadable, "body") == [
        ('{"id":2,"tags":["cut"]',)
    ]


def test_job_count_is_bounded_for_many_files_with_schema_drift(spark, tmp_path):
    for i in range(300):
        (tmp_path / str(i % 3)).mkdir(exist_ok=True)
        value = str(i) if i % 6 == 0 else i
        pq.write_table(
            pa.table({"id": [value]}), tmp_path / str(i % 3) / f"{i}.parquet"
        )
    with counted_jobs(spark) as jobs:
        df = read_drifted_folder(spark, str(tmp_path), "id bigint")
    assert len(jobs) < 25 and collect_sorted_rows(df) == [(i,) for i in range(300)]


@pytest.mark.parametrize("few_files", [64, 0])
def test_drifted_files_are_read_with_merged_schema(
    spark, tmp_path, configure, few_files
):
    configure({FILE_COUNT_THRESHOLD.setting: few_files})
    columns_by_file = {
        "old one [1].parquet": {
            "id": pa.array([1], pa.int32()),
            "date": ["2024-01-15"],
            "price": [3],
            "note": [7],
        },
        "year=2025/month=01/utc.parquet": {
            "price": [1.5],
            "date": [utc_timestamp("2024-02-15")],
            "id": [2**40],
        },
        "naive.parquet": {
            "id": [3],
            "date": [dt.datetime(2024, 3, 15)],
            "note": ["text"],
        },
    }
    for name, columns in columns_by_file.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(columns), tmp_path / name)
    df = read_drifted_folder(spark, str(tmp_path), "date date, never_stored int")
    assert dict(df.dtypes) == {
        "id": "bigint",
        "date": "date",
        "price": "double",
        "note": "string",
    }
    assert collect_sorted_rows(df, "id", "date", "price", "note") == [
        (1, day("2024-01-15"), 3.0, "7"),
        (3, day("2024-03-15"), None, "text"),
        (2**40, day("2024-02-15"), 1.5, None),
    ]


def test_line_numbers_are_consecutive_across_input_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 2000,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    files = {
        "a b+c.csv": [f"línea {number}" for number in range(700)],
        "b.csv": ["head", "", "tail"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode("latin-1"))
    landed_df = land_lines(
        spark, str(tmp_path), Run("any", FETCHED_AT, first_id=10), "ISO-8859-1"
    )
    assert landed_df.dtypes == make_dataframe(spark, "csv_lines", []).dtypes
    assert collect_sorted_rows(
        landed_df, "file_id", "line_no", "file_name", "line"
    ) == [
        (file_id, line_no, name, line)
        for file_id, (name, lines) in enumerate(files.items(), 10)
        for line_no, line in enumerate(lines, 1)
    ]
