"""Check that unreadable datasets are reported by name and do not block other datasets. The corruption is simulated."""

from __future__ import annotations

from pathlib import Path

import pytest

from pricestrata import DATASETS, DatasetsFailed, Lake, Registry
from pricestrata.cli import main
from pricestrata.plans.compaction import compact, compact_store_report, duplication_gate
from pricestrata.plans.key_audit import natural_key_conflicts
from pricestrata.plans.recovery import recover
from pricestrata.plans.refresh import refresh_all_sources, refresh_selected_datasets
from tests.support import (
    day,
    make_dataframe,
    utc_timestamp,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def damaged_dir(spark, tmp_path_factory) -> str:
    rules = {
        "stage": 1,
        "natural_key": ["date"],
        "required": ["date"],
        "critical": [],
        "range_is_error": False,
    }
    registry = [
        rules
        | {
            "dataset": "labor_cpi",
            "source": "labor_index",
            "raw_table": "series_history",
        },
        rules
        | {"dataset": "market_food", "source": "market", "raw_table": "market_prices"},
    ]
    history = [{"row_id": 1, "dataset": "labor_cpi", "batch_no": 1}]
    data_dir = write_tables(
        tmp_path_factory.mktemp("damaged"),
        dataset_registry=registry,
        series_history=history,
    )
    for table in ("market_prices", "csv_lines"):
        Path(data_dir, f"{table}.parquet").write_text("not a Parquet file")
    return data_dir


@pytest.mark.parametrize(
    "job",
    [
        compact_store_report,
        duplication_gate,
        natural_key_conflicts,
        refresh_all_sources,
        refresh_selected_datasets,
    ],
)
def test_report_processes_remaining_datasets_before_raising(spark, damaged_dir, job):
    with pytest.raises(DatasetsFailed, match="market_food failed") as exc_info:
        job(spark, damaged_dir)
    assert list(exc_info.value.failures) == ["market_food"] and (
        "labor_cpi",
    ) in collect_sorted_rows(exc_info.value.report, "dataset")


def test_cli_exits_with_code_1_on_dataset_failure(spark, damaged_dir, tmp_path, capsys):
    lake_args = [
        "--lake",
        str(tmp_path),
        "--data",
        damaged_dir,
        "--raw-tables",
        damaged_dir,
    ]
    assert main(["report", "natural_key_conflicts", *lake_args], spark) == 1
    captured = capsys.readouterr()
    assert "labor_cpi" in captured.out and "market_food" in captured.err
    assert main(["recover", *lake_args], spark) == 1


def test_recovery_rebuilds_only_from_readable_raw_files(spark, tmp_path):
    names = ["labor_cpi", "labor_ppi", "macro_cpi"]
    lake = Lake.at(
        spark, str(tmp_path), Registry(DATASETS.pick([*names, "union_hicp"]))
    )
    rows = [
        (name, utc_timestamp(f"2026-0{i}-01"), "A", day(f"202{i}-01-01"))
        for name in names
        for i in (1, 2)
    ]
    lake.raw.write_runs(
        make_dataframe(
            spark,
            "dataset string, fetched_at timestamp, series_id string, date date",
            rows,
        ),
        "feed",
    )
    compact(lake)
    for layer, name in [
        ("curated", "labor_cpi"),
        ("curated", "labor_ppi"),
        ("raw", "labor_ppi"),
        ("raw", "macro_cpi"),
    ]:
        file = min(tmp_path.glob(f"{layer}/**/dataset={name}/**/*.parquet"))
        file.write_bytes(file.read_bytes()[: file.stat().st_size // 2])
    raw_files = {file: file.read_bytes() for file in tmp_path.glob("raw/**/*.parquet")}

    result = recover(lake)
    assert collect_sorted_rows(result.report.drop("min_date", "max_date")) == [
        ("labor_cpi", "unreadable", "rebuilt", "ok", 2),
        ("labor_ppi", "unreadable", "failed", "unreadable", None),
        ("macro_cpi", "ok", "failed", "ok", 2),
        ("union_hicp", "no data", "skipped", "no data", None),
    ]
    assert sorted(result.failures) == ["labor_ppi", "macro_cpi"]
    assert {
        file: file.read_bytes() for file in tmp_path.glob("raw/**/*.parquet")
    } == raw_files
