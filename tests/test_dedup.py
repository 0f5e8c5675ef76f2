from __future__ import annotations

from pricestrata.operators.dedup import curate, keep_latest
from tests.support import (
    NAN,
    assert_same_rows,
    make_dataframe,
    utc_timestamp,
    get_physical_plan,
    collect_sorted_rows,
)

RAW_SCHEMA = (
    "series_id string, value double, fetched_at timestamp, batch_no int, row_id bigint"
)
EARLY = utc_timestamp("2026-01-02")
LATE = utc_timestamp("2026-01-03")


def test_keeps_latest_record_by_fetch_time_then_storage_order(spark):
    raw_rows = [
        ("stored late", 1, LATE, 1, 1),
        ("stored late", 2, EARLY, 2, 2),
        ("unknown time", 3, None, 1, 3),
        ("unknown time", 4, LATE, 2, 4),
        (None, 5, LATE, 1, 5),
        (None, None, LATE, 1, 6),
    ]
    curated_df = curate(make_dataframe(spark, RAW_SCHEMA, raw_rows), ["series_id"])
    assert collect_sorted_rows(curated_df, "series_id", "value") == [
        (None, None),
        ("stored late", 1),
        ("unknown time", 3),
    ]
    assert collect_sorted_rows(
        curate(curated_df, ["series_id"])
    ) == collect_sorted_rows(curated_df)


def test_does_not_deduplicate_on_partial_key(spark):
    raw_rows = [
        ("a", 1, EARLY, 1, 1),
        ("a", 1, LATE, 2, 2),
        ("a", NAN, EARLY, 1, 3),
        ("a", NAN, None, 2, 4),
    ]
    curated_df = curate(
        make_dataframe(spark, RAW_SCHEMA, raw_rows), ["series_id", "date"]
    )
    assert_same_rows(
        collect_sorted_rows(curated_df), [("a", 1.0, LATE), ("a", NAN, None)]
    )


def test_deduplicates_within_each_dataset(spark):
    raw_df = make_dataframe(
        spark, "dataset string, id int", [("a", 1), ("b", 1), ("b", 1)]
    )
    assert (
        collect_sorted_rows(curate(raw_df, ["id"]))
        == collect_sorted_rows(curate(raw_df, []))
        == [("a", 1), ("b", 1)]
    )


def test_other_recency_columns_break_ties(spark):
    raw_rows = [
        (1, 9, LATE, "2025-01-01"),
        (1, 5, LATE, "2025-06-01"),
        (1, 7, EARLY, "2025-09-01"),
    ]
    filings_df = make_dataframe(
        spark, "id int, value int, fetched_at timestamp, filed string", raw_rows
    )
    assert collect_sorted_rows(keep_latest(filings_df, ["id"]), "value") == [(5,)]


def test_tie_break_is_deterministic_without_storage_order(spark):
    raw_rows = [(1, value, LATE) for value in range(40)]
    for rows in (raw_rows, raw_rows[::-1]):
        repartitioned_df = make_dataframe(
            spark, "id int, `odd.name` int, fetched_at timestamp", rows
        ).repartition(5)
        assert collect_sorted_rows(keep_latest(repartitioned_df, ["id"])) == [
            (1, 39, LATE)
        ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            curate(make_dataframe(spark, RAW_SCHEMA, []), ["series_id"])
        )
        == []
    )


def test_partially_deduplicates_before_single_shuffle(spark):
    plan = get_physical_plan(
        keep_latest(
            spark.range(100).selectExpr("id % 2 AS key", "id AS row_id"), ["key"]
        )
    )
    assert plan.count("Exchange") == 1
    assert "Partial" in plan.partition("Exchange")[2]
