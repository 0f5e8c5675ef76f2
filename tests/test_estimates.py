"""Test results with no SQL definition: compare sketches with exact values and evaluate models on held-out data."""

from __future__ import annotations

import bisect
import datetime as dt
import logging
import math
import statistics

import pytest
from pyspark.sql.functions import col, lit, when

from pricestrata import DATASETS
from pricestrata.analytics import crowd, current, forecasting, markets
from pricestrata.definitions import read_definition
from tests.support import (
    assert_same_rows,
    day,
    make_dataframe,
    collect_sorted_rows,
    run_sql,
)

ORIGIN = day("2025-12-01")
TRAIN_BEFORE = day("2026-05-01")


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_coverage_of_small_groups_is_exact(spark, request, folder):
    folder = request.getfixturevalue(folder)
    exact_counts = run_sql(
        folder,
        """SELECT location_osm_address_country_code, year(date), count(*), count(DISTINCT id),
                count(DISTINCT product_code), count(DISTINCT owner)
            FROM crowd_prices WHERE date IS NOT NULL GROUP BY ALL""",
    )
    assert collect_sorted_rows(
        crowd.approx_crowd_coverage(spark, folder)
    ) == collect_sorted_rows(exact_counts)


def test_coverage_of_large_group_is_within_tolerance_and_ignores_duplicates(spark):
    reports_df = spark.range(200_000).selectExpr(
        "id",
        "string(id % 50000) AS product_code",
        "'' AS owner",
        "'XA' AS location_osm_address_country_code",
    )
    reports_df = reports_df.withColumn("date", lit(ORIGIN))
    (counts,), (counts_with_duplicates,) = (
        collect_sorted_rows(
            crowd.compute_coverage(df), "reports", "products", "contributors"
        )
        for df in (reports_df.coalesce(1), reports_df.union(reports_df).repartition(7))
    )
    assert (
        counts
        == counts_with_duplicates
        == pytest.approx((200_000, 50_000, 1), rel=0.03)
    )


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_quantiles_are_observed_prices_within_rank_tolerance(spark, request, folder):
    folder = request.getfixturevalue(folder)
    groups = run_sql(
        folder,
        f"""SELECT commodity_id, unit, pricetype, list(usdprice ORDER BY usdprice) AS prices
            FROM ({read_definition("pricestrata.analytics", "current_market_prices")})
            WHERE market_id IS NOT NULL AND commodity_id IS NOT NULL AND date IS NOT NULL AND pricetype IS NOT NULL
                AND isfinite(usdprice)
            GROUP BY ALL""",
    )
    prices_by_key = {
        (row["commodity_id"], row["unit"], row["pricetype"]): row["prices"]
        for row in groups.to_pylist()
    }
    estimates = markets.approx_price_quantiles(spark, folder).collect()
    assert {row[:3]: row.observations for row in estimates} == {
        key: len(prices) for key, prices in prices_by_key.items()
    }
    for row in estimates:
        prices, tolerance = prices_by_key[row[:3]], 0.002 * row.observations + 1
        for name, quantile in markets.QUANTILES.items():
            min_rank = bisect.bisect_left(prices, row[name]) + 1
            max_rank = bisect.bisect_right(prices, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(prices)
                <= max_rank + tolerance
            )


def test_forecasts_beat_naive_baseline_on_held_out_months(spark, data_dir, caplog):
    with caplog.at_level(logging.INFO, "pricestrata"):
        forecasts_df = forecasting.forecast_index_series(spark, data_dir)
    expected = run_sql(
        data_dir,
        f"""WITH months AS ({read_definition("pricestrata.analytics", "monthly_values")}),
            qualified AS (
                SELECT dataset, series_id, max(value) FILTER (date = DATE '2025-12-01') AS last_value
                FROM months WHERE date < DATE '2026-01-01' GROUP BY dataset, series_id HAVING count(*) >= 36
            ),
            wanted AS (SELECT *, make_date(2026, unnest(range(1, 7)), 1) AS date FROM qualified)
            SELECT dataset, series_id, date, value, last_value
            FROM wanted LEFT JOIN months USING (dataset, series_id, date) WHERE last_value IS NOT NULL""",
    )
    assert collect_sorted_rows(forecasts_df.drop("forecast")) == collect_sorted_rows(
        expected
    )

    eval_rows = forecasts_df.filter("actual IS NOT NULL").collect()
    model_error = statistics.median(
        abs(row.forecast / row.actual - 1) for row in eval_rows
    )
    naive_error = statistics.median(
        abs(row.last_value / row.actual - 1) for row in eval_rows
    )
    assert len(eval_rows) >= 100 and model_error < 0.5 * naive_error
    assert f"{len(eval_rows)} held-out months" in caplog.text


def test_forecasts_capture_trend_and_seasonality_without_leakage(spark):
    def seasonal_value(month: int) -> float:
        return 100 * math.exp(0.01 * month + 0.05 * math.sin(month * math.pi / 6))

    def month_start(month: int) -> dt.date:
        return dt.date(2026 + month // 12, month % 12 + 1, 1)

    rows = [
        (
            "d",
            "seasonal",
            month_start(month),
            1e9 if month in (-23, 0, 1) else seasonal_value(month),
        )
        for month in range(-61, 2)
    ]
    rows += [
        ("d", "quarterly", month_start(month), math.exp(0.01 * month))
        for month in range(-121, 0, 3)
    ]
    rows += [("d", "short", month_start(month), 1.0) for month in range(-35, 5)]
    rows += [("d", "ended", month_start(month), 1.0) for month in range(-60, -1)]
    series_df = make_dataframe(
        spark, "dataset string, series_id string, date date, value double", rows
    )
    expected = [
        ("seasonal", month_start(month), seasonal_value(month)) for month in range(6)
    ]
    expected += [
        ("quarterly", month_start(month), math.exp(0.01 * month)) for month in range(6)
    ]
    assert_same_rows(
        collect_sorted_rows(
            forecasting.forecast(series_df, ORIGIN), "series_id", "date", "forecast"
        ),
        expected,
    )


def test_discounts_outscore_regular_prices_on_held_out_reports(spark, data_dir):
    scored_df = crowd.predict_crowd_discounts(spark, data_dir)
    held_out = run_sql(
        data_dir,
        """SELECT id, price_is_discounted
            FROM (FROM crowd_prices QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)
            WHERE currency IS NOT NULL AND date IS NOT NULL AND isfinite(price) AND price > 0
                AND (date >= DATE '2026-05-01' OR price_is_discounted IS NULL)""",
    )
    rows = collect_sorted_rows(scored_df)
    assert [row[:2] for row in rows] == collect_sorted_rows(held_out)
    assert all(0 < score < 1 for _, _, score in rows)

    pos_scores, neg_scores = (
        [score for _, label, score in rows if label is target]
        for target in (True, False)
    )
    expected_auc = statistics.fmean(
        (pos > neg) + (pos == neg) / 2 for pos in pos_scores for neg in neg_scores
    )
    assert expected_auc > 0.9
    assert crowd.area_under_roc(scored_df) == pytest.approx(expected_auc)


def test_held_out_labels_do_not_affect_scores(spark, small_dir):
    reports_df = current.crowd_reports(spark, small_dir)
    label = col("price_is_discounted")
    flipped_df = reports_df.withColumn(
        "price_is_discounted",
        when(col("date") >= TRAIN_BEFORE, ~label).otherwise(label),
    )
    scores = [
        collect_sorted_rows(crowd.score_discounts(df, TRAIN_BEFORE), "id", "score")
        for df in (reports_df, flipped_df)
    ]
    assert scores[0] == scores[1]


def test_reports_are_scored_without_any_training_rows(spark):
    report = {"id": 1, "currency": "USD", "date": TRAIN_BEFORE, "price": 1.0}
    reports_df = make_dataframe(spark, DATASETS["crowd_reports"].schema, [report])
    assert collect_sorted_rows(crowd.score_discounts(reports_df, TRAIN_BEFORE)) == [
        (1, None, 0.5)
    ]
