from __future__ import annotations

import json
import shutil

import pytest

from pricestrata.cli import main


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> tuple[int, str]:
        exit_code = main([str(arg) for arg in args], spark)
        captured = capsys.readouterr()
        return exit_code, captured.out + captured.err

    return run_cli


def test_end_to_end_from_landing_to_publishing(spark, run, tmp_path):
    data_args = ["--data", tmp_path / "data"]
    lake_args = ["--lake", tmp_path / "lake", *data_args]
    for fetched_at, value in {"2026-07-01": "100.5", "2026-08-01": "101.5"}.items():
        pages_dir = tmp_path / fetched_at / "pages"
        files_dir = tmp_path / fetched_at / "files"
        pages_dir.mkdir(parents=True)
        files_dir.mkdir()
        (pages_dir / "ALL.json").write_text(
            json.dumps({"observations": [{"date": "2026-01-01", "value": value}]})
        )
        (files_dir / "indexes.csv").write_text(
            f"REF_AREA,TIME_PERIOD,OBS_VALUE\nPER,2026-01,{value}\n"
        )
        assert (
            run("land", "macro_cpi", pages_dir, "--fetched-at", fetched_at, *data_args)[
                0
            ]
            == 0
        )
        assert (
            run(
                "land", "country_cpi", files_dir, "--fetched-at", fetched_at, *data_args
            )[0]
            == 0
        )

    assert run("publish", tmp_path / "published", *lake_args)[0] == 1
    assert (
        run(
            "refresh",
            "--only",
            "macro_headline,country_index",
            "--since",
            "2026-08-01",
            *lake_args,
        )[0]
        == 0
    )
    assert run("duplication", *lake_args)[0] == 0
    assert (
        run("refresh", "--only", "macro_headline,country_index,drugs", *lake_args)[0]
        == 1
    )
    assert run("duplication", *lake_args)[0] == 1

    _, output = run(
        "sql",
        "SELECT a.value + b.value FROM macro_cpi a JOIN country_cpi b USING (date)",
        *lake_args,
    )
    assert "203.0" in output and "202.0" not in output
    run(
        "load",
        "macro_cpi",
        "--series-id",
        "ALL",
        "--layer",
        "raw",
        "--output",
        tmp_path / "loaded",
        *lake_args,
    )
    assert spark.read.parquet(str(tmp_path / "loaded")).count() == 2
    assert "|macro_cpi|curated|1 " in run("inventory", "macro_cpi", *lake_args)[1]
    assert "obs_status" in run("describe", "country_cpi", *lake_args)[1]
    assert run("publish", tmp_path / "published", *lake_args)[0] == 0
    assert len(run("superseded", tmp_path / "lake")[1].splitlines()) == 2


def test_append_requires_batch_to_pass_validation(spark, run, tmp_path):
    df = spark.range(4).selectExpr(
        "string(id) AS series_id", "date '2024-01-01' AS date", "1.5D AS value"
    )
    for name, batch_df in {
        "whole": df,
        "broken": df.drop("value"),
        "short": df.limit(1),
    }.items():
        batch_df.write.parquet(str(tmp_path / name))
    lake_args = ["--lake", tmp_path / "lake"]
    assert run("append", "macro_cpi", tmp_path / "whole", *lake_args)[0] == 0
    assert run("append", "macro_cpi", tmp_path / "broken", *lake_args)[0] == 1
    exit_code, output = run("append", "macro_cpi", tmp_path / "short", *lake_args)
    assert exit_code == 0 and "WARN  row_count: 1 rows after 4" in output


def test_validation_lists_failed_checks_and_hides_empty_datasets(
    run, odd_dir, tmp_path
):
    lake_args = [
        "--lake",
        tmp_path,
        "--data",
        odd_dir,
        "--raw-tables",
        odd_dir,
        "--today",
        "2026-09-01",
    ]
    exit_code, output = run("validate", *lake_args)
    assert (
        exit_code == 1
        and "ERROR required_cols: lacks city" in output
        and "hospital_prices" not in output
    )
    assert "hospital_prices" in run("validate", "--all", *lake_args)[1]
    assert run("validate", "labor_cpi", *lake_args)[0] == 0


def test_usage_errors_exit_with_code_2(run, tmp_path):
    exit_code, output = run("compact", "nosuch", "--lake", tmp_path)
    assert exit_code == 2 and "labor_cpi" in output
    assert run("refresh", "--stage", 3, "--lake", tmp_path)[0] == 2
    assert run("sql", "SELECT nope FROM labor_cpi", "--lake", tmp_path)[0] == 2
    assert (
        run("load", "grocery_products", "--start", "2026-01-01", "--lake", tmp_path)[0]
        == 2
    )
    assert run("report", "audit_landed_pages", "--lake", tmp_path)[0] == 2


def test_reports_and_streams_run_by_name(run, small_dir, tmp_path):
    assert (
        "possible_loss"
        in run(
            "report",
            "batch_profile_history",
            "--lake",
            tmp_path,
            "--raw-tables",
            small_dir,
        )[1]
    )
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{small_dir}/series_history.parquet", tmp_path / "inbox")
    assert (
        "labor_cpi"
        in run(
            "stream",
            "batch-quality",
            "--inbox",
            tmp_path / "inbox",
            "--home",
            tmp_path / "home",
        )[1]
    )
