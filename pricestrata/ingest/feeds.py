"""Registry of the feeds that run during a refresh."""

from __future__ import annotations

from pricestrata.ingest import (
    crops,
    crowd,
    cubes,
    energy,
    farms,
    food_markets,
    labor,
    macro,
    produce,
    shops,
    wide_tables,
)

FEEDS = (
    labor.PRICE_INDEXES,
    labor.AVERAGE_PRICES,
    food_markets.MARKET_FOOD_PRICES,
    food_markets.STAPLE_PRICES,
    food_markets.REGIONAL_PRICES,
    produce.PRODUCE_REPORTS,
    crops.CROP_PRICE_INDEXES,
    crops.CROP_TRADE,
    farms.FARM_PRICES,
    farms.SEAFOOD_LANDINGS,
    energy.FUEL_RETAIL,
    energy.FUEL_SPOT,
    energy.ELECTRICITY,
    energy.NATURAL_GAS,
    macro.CONSUMER_SERIES,
    macro.HEADLINE_INDEX,
    macro.COUNTRY_INDEXES,
    macro.INFLATION_RATES,
    cubes.HARMONISED_INDEXES,
    cubes.BENCHMARKS,
    wide_tables.FOOD_INDEXES,
    wide_tables.MEAT_PRICES,
    wide_tables.COMMODITY_SHEETS,
    wide_tables.DRUG_SPENDING,
    shops.GROCERY_PRICES,
    shops.GROCERY_CATALOG,
    shops.ELECTRONICS,
    crowd.CROWD_DUMPS,
)

# Superseded by the database dumps and run only on request.
LEGACY_FEEDS = (crowd.PRODUCT_SEARCH,)
