from __future__ import annotations

import pytest
from pricestrata.analytics.produce import weekly_basket_vs_index
from pricestrata.plans.compaction import compact
from tests.support import collect_sorted_rows, write_tables

PRICES_DATASET = "labor_avg_prices"


def test_weekly_basket_is_empty_when_input_is_empty(spark, tmp_path):
    assert (
        collect_sorted_rows(
            weekly_basket_vs_index(spark, write_tables(tmp_path)), "week_start"
        )
        == []
    )
