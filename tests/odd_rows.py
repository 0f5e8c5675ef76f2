"""Synthetic tables of edge cases: nulls, NaN, infinities, leap days, duplicate keys and hot keys."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path
from typing import Any

from pricestrata import DATASETS
from tests.support import INF, NAN, day, utc_timestamp, write_tables

FETCH_TIMES = [
    utc_timestamp("2025-12-31 23:59:59.999999"),
    utc_timestamp("2026-02-01 00:00"),
    utc_timestamp("2026-08-01 03:00"),
]
MONTHS = [
    dt.date(year, month, 1) for year in range(2023, 2027) for month in range(1, 13)
]
# Markets on both sides of the antimeridian (two co-located), at or near the pole, and with invalid coordinates.
PLACES = [
    (10, 179.95),
    (10.01, -179.97),
    (10.01, -179.97),
    (10.1, 180),
    (90, 0),
    (89.9, 77),
    (91, 0),
    (NAN, 0),
]
PACK_SIZES = [
    "12 PK / 12 fl oz",
    "1/2 gal",
    "1/0 gal",
    " 2 LB ",
    "0 oz",
    "2.5oz",
    ".5 oz",
    "each",
    "6 ct\n",
    "1 qt",
]


class _RandomDataGenerator(random.Random):
    def mostly(self, typical_value: Any, *edge_cases: Any) -> Any:
        return (
            self.choice([None, *edge_cases]) if self.random() < 0.06 else typical_value
        )

    def price(self, base_price: float) -> float | None:
        return self.mostly(
            base_price, NAN, INF, -INF, 0.0, -1.0, base_price * 100, base_price * 1e30
        )

    def stored(self, row_id: int, dataset: str) -> dict:
        fetched_at = self.mostly(self.choice(FETCH_TIMES))
        return {
            "row_id": row_id,
            "dataset": dataset,
            "batch_no": self.choice([1, 2, 4, 7]),
            "fetched_at": fetched_at,
        }


def _make_market_price(rng: _RandomDataGenerator, row_id: int) -> dict:
    dates = [
        "2023-02-28",
        "2024-01-29",
        "2024-01-31",
        "2024-02-28",
        "2024-02-29",
        "2024-03-29",
        "2024-03-31",
    ]
    dates += ["2024-04-29", "2024-05-29", "2024-06-29", "2025-02-28", "2027-01-15"]
    market_id = rng.randrange(len(PLACES))
    commodity_id = rng.randrange(2)
    key = {
        "market_id": rng.mostly(market_id),
        "commodity_id": rng.mostly(commodity_id),
        "date": rng.mostly(day(rng.choice(dates))),
        "pricetype": rng.mostly(rng.choice(["Retail", "Wholesale"]), "retail"),
    }
    return {
        **rng.stored(row_id, "market_food"),
        **(
            key
            if row_id % 3
            else {
                "market_id": 0,
                "commodity_id": 0,
                "date": day(dates[0]),
                "pricetype": "Retail",
            }
        ),
        "countryiso3": rng.mostly("AAA" if market_id < 6 else "BBB", ""),
        "latitude": rng.mostly(PLACES[market_id][0]),
        "longitude": PLACES[market_id][1],
        "category": rng.mostly("cereals"),
        "commodity": rng.mostly(["Maize", "Rice"][commodity_id], " Rice"),
        "unit": rng.mostly("KG", "100 KG"),
        "currency": rng.mostly("XTS", "USD"),
        "price": rng.price(rng.randint(8, 14) / 2),
        "usdprice": rng.price(rng.randint(10, 24) / 8),
    }


def _make_series_value(rng: _RandomDataGenerator, row_id: int) -> dict:
    row = {
        **rng.stored(
            row_id,
            rng.choice(["labor_cpi", "labor_cpi", "macro_cpi", "not/registered"]),
        ),
        "series_id": rng.mostly(rng.choice(["CX0000000", "CX'404", "B"]), "", "b"),
        "date": rng.mostly(rng.choice(MONTHS), day("2024-02-29")),
        "value": rng.price(rng.choice([100.0, 101.5, 103.25])),
    }
    if row_id % 3 == 0:
        polled_at = FETCH_TIMES[0] + dt.timedelta(minutes=rng.randrange(300))
        row |= {
            "dataset": "labor_cpi",
            "series_id": "B",
            "date": MONTHS[0],
            "fetched_at": polled_at,
        }
    return row


def _make_quote(rng: _RandomDataGenerator, row_id: int) -> dict:
    return {
        **rng.stored(
            row_id,
            rng.mostly(rng.choice(["produce_retail", "produce_wholesale"]))
            or "a=b/c 1%",
        ),
        "commodity": rng.mostly(rng.choice(["Avocados", "Leeks", "Figs"]), ""),
        "variety": rng.mostly("", " "),
        "unit": rng.mostly("per lb", "each"),
        "location": rng.mostly("North"),
        "date": rng.mostly(
            day(
                rng.choice(
                    [
                        "2022-12-31",
                        "2024-02-29",
                        "2024-03-03",
                        "2024-03-04",
                        "2025-01-01",
                    ]
                )
            )
        ),
        "price": rng.price(rng.randint(4, 7) / 4),
    }


def _make_shelf_price(rng: _RandomDataGenerator, row_id: int) -> dict:
    product_index = rng.randrange(14)
    is_hot_key = row_id % 3 == 0
    regular_price = rng.choice([2.0, 2.5])
    return {
        **rng.stored(row_id, "grocery_products"),
        "fetched_at": rng.mostly(
            FETCH_TIMES[1] + dt.timedelta(weeks=rng.randrange(150 if is_hot_key else 9))
        ),
        "store_id": "s0" if is_hot_key else rng.mostly(f"s{rng.randrange(3)}", ""),
        "upc": "007" if is_hot_key else rng.mostly(f"00{product_index}", "", "7", "é"),
        "product_id": None if is_hot_key else rng.mostly(f"p{product_index // 3}", ""),
        "size": rng.mostly(rng.choice(PACK_SIZES)),
        "price": rng.price(regular_price),
        "regular_price": rng.price(regular_price),
        "promo_price": rng.price(rng.choice([0.0, 1.5, 1.75, 2.5])),
    }


def _make_crowd_reports(rng: _RandomDataGenerator) -> list[dict]:
    reports = [
        {
            "id": report_id,
            "fetched_at": fetched_at,
            "product_code": rng.mostly(f"0{report_id % 9}", "", "000"),
            "price": rng.price(1 + report_id % 5 / 4),
            "currency": rng.mostly("USD", "EUR"),
            "date": rng.mostly(day("2026-02-10")),
        }
        for fetched_at in FETCH_TIMES
        for report_id in range(120)
        if rng.random() < 0.8
    ]
    return reports + reports[::7]


def _make_grocery_page(rng: _RandomDataGenerator, page_id: int) -> dict:
    def make_product() -> dict | None:
        price = rng.mostly(
            {
                "regular": rng.price(page_id / 4),
                "promo": rng.price(rng.choice([0.0, 1.0])),
            }
        )
        item = rng.mostly(
            {
                "price": price,
                "fulfillment": rng.mostly({"inStore": rng.mostly(True, False)}),
            }
        )
        listing = {
            "upc": rng.mostly(f"0{rng.randrange(12)}", ""),
            "description": rng.mostly("Milk", ""),
            "categories": rng.mostly(["Dairy", "Fresh"], [], [None, "Dairy"]),
            "items": rng.mostly([item, {"price": {"regular": 99.0}}], []),
        }
        return rng.mostly(listing)

    return {
        "page_id": page_id,
        "feed": rng.choice(["grocery_products", "grocery_catalog"]),
        "fetched_at": rng.choice(FETCH_TIMES),
        "store_id": f"s{rng.randrange(5)}",
        "store_name": rng.mostly("High Street", "Hub and SPOKE"),
        "term": rng.choice(["milk", "dairy"]),
        "products": rng.mostly([make_product() for _ in range(rng.randrange(8))]),
    }


def _registry_rows() -> list[dict]:
    rows = []
    for spec in DATASETS:
        bounds = spec.ranges[0] if spec.ranges else None
        row = {
            name: getattr(spec, name)
            for name in ("source", "stage", "raw_table", "date_col")
        }
        row |= {
            name: list(getattr(spec, name))
            for name in ("natural_key", "required", "critical")
        }
        row |= (
            {
                "range_col": bounds.column,
                "range_min": bounds.low,
                "range_max": bounds.high,
            }
            if bounds
            else {}
        )
        row |= {"dataset": spec.name, "range_is_error": spec.name == "grocery_products"}
        if spec.name == "macro_cpi":
            row |= {
                "natural_key": ["series_id", "city"],
                "required": ["city"],
                "critical": ["city", "value"],
            }
            row |= {"date_col": "period", "range_col": "value", "range_max": 102.0}
        rows.append(row)
    return rows


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    rng = _RandomDataGenerator(seed)
    catalog = [
        ("CX0000000", "labor_cpi", "Avocados, small", None, "Avocados"),
        ("CX'404", "labor_cpi", "Avocados, large", None, "Avocados"),
        ("B", "labor_cpi", "Leeks", None, "Leeks"),
        ("unfetched", "labor_cpi", "Figs", None, "Figs"),
        ("B", "macro_cpi", "Not a produce index", None, "Figs"),
        ("B", "labor_ppi", "Dataset without rows", None, None),
    ]
    return write_tables(
        output_dir,
        market_prices=[_make_market_price(rng, row_id) for row_id in range(1800)],
        series_history=[_make_series_value(rng, row_id) for row_id in range(900)],
        produce_quotes=[_make_quote(rng, row_id) for row_id in range(500)],
        shelf_prices=[_make_shelf_price(rng, row_id) for row_id in range(750)],
        crowd_prices=_make_crowd_reports(rng),
        grocery_pages=[_make_grocery_page(rng, page_id) for page_id in range(200)],
        series_catalog=catalog,
        dataset_registry=_registry_rows(),
    )
