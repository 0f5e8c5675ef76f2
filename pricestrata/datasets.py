"""Built-in dataset specs: schemas, natural keys, required columns and valid value ranges."""

from __future__ import annotations

from dataclasses import replace

from pricestrata.registry import DatasetSpec, Registry, ValueRange

SERIES_KEY = ("series_id", "date")
VALID_PRICE_RANGE = ValueRange("price", 0, 100_000)


def _build_index_spec(name: str, source: str, columns: str) -> DatasetSpec:
    """Build a spec with the natural key and validation rules shared by index and benchmark datasets."""
    required = (*SERIES_KEY, "value")
    return DatasetSpec(
        name,
        source,
        1,
        columns,
        SERIES_KEY,
        required,
        required,
        raw_table="series_history",
    )


def _build_energy_spec(
    name: str, columns: str, key: tuple[str, ...], price_range: ValueRange
) -> DatasetSpec:
    required = (*key, price_range.column)
    return DatasetSpec(
        name, "energy", 1, columns, key, required, required, ranges=(price_range,)
    )


LABOR_CPI = _build_index_spec(
    "labor_cpi",
    "labor_index",
    "series_id string, date date, name string, unit string, period string, value double",
)
MACRO_CONSUMER = _build_index_spec(
    "macro_consumer",
    "macro_consumer",
    "series_id string, date date, name string, value double",
)

INDEXES = (
    LABOR_CPI,
    replace(LABOR_CPI, name="labor_ppi"),
    MACRO_CONSUMER,
    replace(MACRO_CONSUMER, name="macro_used_cars"),
    _build_index_spec(
        "macro_cpi", "macro_headline", "series_id string, date date, value double"
    ),
    _build_index_spec(
        "union_hicp",
        "union_index",
        "series_id string, geo string, coicop string, unit string, date date, value double",
    ),
    _build_index_spec(
        "country_cpi",
        "country_index",
        "series_id string, geo string, expenditure string, date date, value double, obs_status string",
    ),
    _build_index_spec(
        "commodity_sheet",
        "sheet",
        "series_id string, commodity string, unit string, date date, value double",
    ),
    _build_index_spec(
        "commodity_benchmarks",
        "benchmarks",
        """series_id string, country string, indicator string, data_transformation string, frequency string,
            date date, value double""",
    ),
    DatasetSpec(
        name="inflation_rates",
        source="inflation",
        stage=1,
        columns="country string, inflation_year int, inflation double",
        natural_key=("country", "inflation_year"),
        required=("country", "inflation_year", "inflation"),
        critical=("country", "inflation_year", "inflation"),
        date_col="inflation_year",
    ),
    DatasetSpec(
        name="agri_food_index",
        source="agri",
        stage=1,
        columns="area string, item string, element string, unit string, date date, value double",
        natural_key=("area", "item", "date"),
        required=("area", "item", "date", "value"),
        critical=("area", "item", "date", "value"),
    ),
)

ENERGY = (
    _build_energy_spec(
        "energy_fuel_retail",
        """date date, duoarea string, product string, product_name string, price_usd_gallon double,
            price_type string, frequency string, units string""",
        ("duoarea", "product", "date"),
        ValueRange("price_usd_gallon", 0, 20),
    ),
    _build_energy_spec(
        "energy_fuel_spot",
        """date date, series string, series_name string, price_usd_gallon double, price_type string,
            frequency string, units string""",
        ("series", "date"),
        ValueRange("price_usd_gallon", 0, 20),
    ),
    _build_energy_spec(
        "energy_electricity",
        "date date, stateid string, sectorid string, series_id string, cents_per_kwh double, units string",
        SERIES_KEY,
        ValueRange("cents_per_kwh", 0, 200),
    ),
    _build_energy_spec(
        "energy_natgas",
        """date date, duoarea string, process string, series_id string, series_description string, price double,
            units string""",
        SERIES_KEY,
        ValueRange("price", 0, 1000),
    ),
)

# Quotes have no natural key: quotes from different sellers can differ only in price.
PRODUCE_RETAIL = DatasetSpec(
    name="produce_retail",
    source="produce",
    stage=1,
    columns="""report string, commodity string, variety string, grade string, size string, unit string,
        organic string, origin string, location string, date date, price double""",
    required=("commodity", "unit", "date", "price"),
    critical=("commodity", "date", "price"),
    ranges=(VALID_PRICE_RANGE,),
    raw_table="produce_quotes",
)
# The description distinguishes a commodity's series within a month, such as dollars per bushel and share of parity.
FARM_RECEIVED = DatasetSpec(
    name="farm_received",
    source="farm",
    stage=1,
    columns="""commodity string, stat_category string, description string, unit string, agg_level string,
        date date, value double, price_type string""",
    natural_key=("commodity", "description", "date"),
    required=("commodity", "date", "value"),
    critical=("commodity", "date", "value"),
)
CROP_FRUIT_PRICES = DatasetSpec(
    name="crop_fruit_prices",
    source="crops",
    stage=1,
    columns="series_id string, date date, commodity string, series_type string, series_name string, value double",
    natural_key=SERIES_KEY,
    required=("commodity", "series_id", "series_type", "date", "value"),
    critical=("commodity", "series_id", "date", "value"),
    ranges=(ValueRange("value", 0, 100_000),),
)
CROP_FRUIT_TRADE = DatasetSpec(
    name="crop_fruit_trade",
    source="crops",
    stage=1,
    columns="""trade_flow string, partner_country string, commodity string, commodity_detail string,
        unit_type string, date date, amount double, value_per_unit double""",
    natural_key=(
        "trade_flow",
        "partner_country",
        "commodity",
        "commodity_detail",
        "unit_type",
        "date",
    ),
    required=("trade_flow", "partner_country", "commodity", "date", "amount"),
    critical=("trade_flow", "commodity", "date", "amount"),
    ranges=(ValueRange("amount", 0, 10_000_000),),
)

FARMS_AND_FISHERIES = (
    PRODUCE_RETAIL,
    replace(
        PRODUCE_RETAIL,
        name="produce_wholesale",
        required=("commodity", "location", "date", "price"),
    ),
    FARM_RECEIVED,
    replace(FARM_RECEIVED, name="farm_paid"),
    CROP_FRUIT_PRICES,
    replace(CROP_FRUIT_PRICES, name="crop_veg_prices"),
    CROP_FRUIT_TRADE,
    replace(CROP_FRUIT_TRADE, name="crop_veg_trade"),
    DatasetSpec(
        name="agri_meat_prices",
        source="agri",
        stage=1,
        columns="area string, item string, unit string, date date, value double",
        natural_key=("area", "item", "date"),
        required=("area", "item", "date", "value"),
        critical=("area", "item", "date", "value"),
        ranges=(ValueRange("value", 0, 100_000),),
    ),
    # Seafood landings have no natural key: all undisclosed species share one placeholder name.
    DatasetSpec(
        name="seafood_landings",
        source="seafood",
        stage=1,
        columns="""species_tsn bigint, species string, scientific_name string, region string, state string,
            landing_year int, date date, pounds double, dollars double, price_per_lb double, tot_count bigint,
            source string, collection string""",
        required=("species", "state", "landing_year", "date", "pounds", "dollars"),
        critical=("species", "date"),
        ranges=(ValueRange("price_per_lb", 0, 5000),),
    ),
)

MARKET_FOOD = DatasetSpec(
    name="market_food",
    source="market",
    stage=1,
    columns="""countryiso3 string, admin1 string, admin2 string, market string, market_id bigint, latitude double,
        longitude double, category string, commodity string, commodity_id bigint, unit string, priceflag string,
        pricetype string, currency string, date date, price double, usdprice double""",
    natural_key=("market_id", "commodity_id", "date", "pricetype"),
    required=("countryiso3", "commodity", "date", "price", "usdprice"),
    critical=("countryiso3", "commodity", "date", "price"),
    ranges=(ValueRange("usdprice", 0, 100_000),),
    raw_table="market_prices",
)

OFFICIAL_PRICES = (
    MARKET_FOOD,
    # Values are in local currencies, hence the wide range; an out-of-range value indicates a corrupt file.
    DatasetSpec(
        name="staple_food",
        source="staples",
        stage=1,
        columns="""country string, market string, cpcv2 string, price_type string, period_date date,
            country_code string, product string, value double, unit string, currency string, note string,
            source string""",
        natural_key=("country", "market", "cpcv2", "price_type", "period_date"),
        required=("period_date", "country", "market", "product", "price_type", "value"),
        critical=("period_date", "market", "product", "value"),
        date_col="period_date",
        ranges=(ValueRange("value", 0, 500_000_000, is_error=True),),
    ),
    DatasetSpec(
        name="labor_avg_prices",
        source="labor_average",
        stage=1,
        columns="series_id string, date date, item string, unit string, price double",
        natural_key=SERIES_KEY,
        required=("series_id", "item", "date", "price"),
        critical=("series_id", "item", "date", "price"),
        ranges=(VALID_PRICE_RANGE,),
    ),
    DatasetSpec(
        name="regional_retail",
        source="regional",
        stage=1,
        columns="""geo string, item string, uom string, date date, price double, vector string, coordinate string,
            status string, symbol string, decimals int""",
        natural_key=("item", "geo", "date"),
        required=("item", "date", "price"),
        critical=("item", "date", "price"),
        ranges=(VALID_PRICE_RANGE,),
    ),
    DatasetSpec(
        name="drug_pricing",
        source="drugs",
        stage=1,
        columns="""brand_name string, generic_name string, manufacturer string, drug_name string,
            spending_year int, total_spending double, avg_spend_per_dosage_unit double, avg_spend_per_claim double,
            total_claims double, total_beneficiaries double""",
        natural_key=("brand_name", "generic_name", "manufacturer", "spending_year"),
        required=(
            "drug_name",
            "brand_name",
            "spending_year",
            "avg_spend_per_dosage_unit",
        ),
        critical=("drug_name", "spending_year"),
        date_col=None,
        ranges=(ValueRange("avg_spend_per_dosage_unit", 0, 100_000),),
    ),
)

SHOP_PRICES = (
    DatasetSpec(
        name="crowd_reports",
        source="crowd",
        stage=2,
        columns="""id bigint, type string, product_code string, product_name string, category string, price double,
            price_is_discounted boolean, currency string, price_per string, date date, proof_type string,
            location_country string, location_country_code string, location_city string, location_shop_type string,
            location_lat double, location_lon double, owner string, source string""",
        natural_key=("id",),
        required=("id", "price", "currency", "date", "fetched_at"),
        critical=("id", "price", "currency", "date"),
        ranges=(VALID_PRICE_RANGE,),
    ),
    # Retailers publish no price history, so every fetch is an observation and its timestamp is part of the natural key.
    DatasetSpec(
        name="grocery_products",
        source="grocery",
        stage=2,
        columns="""store_id string, upc string, product_id string, product_name string, brand string,
            category string, size string, price double, regular_price double, promo_price double, zip_code string""",
        natural_key=("upc", "store_id", "fetched_at"),
        required=("upc", "product_name", "price", "fetched_at"),
        critical=("upc", "product_name", "price"),
        date_col=None,
        ranges=(VALID_PRICE_RANGE,),
        raw_table="shelf_prices",
    ),
    DatasetSpec(
        name="grocery_catalog",
        source="grocery_sweep",
        stage=2,
        columns="""store_id string, upc string, product_id string, product_name string, brand string,
            category string, size string, price double, regular_price double, promo_price double, in_store boolean,
            curbside boolean, delivery boolean, ship_to_home boolean, store_name string, zip_code string,
            match_term string""",
        natural_key=("upc", "store_id"),
        required=("upc", "product_name", "store_id", "price", "fetched_at"),
        critical=("upc", "product_name", "store_id", "price"),
        date_col=None,
        ranges=(VALID_PRICE_RANGE,),
    ),
    DatasetSpec(
        name="electronics_products",
        source="electronics",
        stage=2,
        columns="""sku bigint, product_name string, manufacturer string, category string, department string,
            regular_price double, price double, on_sale boolean, currency string""",
        natural_key=("sku", "fetched_at"),
        required=("sku", "product_name", "price", "fetched_at"),
        critical=("sku", "product_name", "price"),
        date_col=None,
        ranges=(VALID_PRICE_RANGE,),
    ),
)

RESERVED = (
    DatasetSpec(
        name="superstore_products",
        columns="product_id string, product_name string, price double",
        natural_key=("product_id", "fetched_at"),
        required=("product_id", "product_name", "price", "fetched_at"),
        critical=("product_id", "price"),
        date_col=None,
        ranges=(VALID_PRICE_RANGE,),
    ),
    DatasetSpec(
        name="auction_listings",
        columns="item_id string, title string, price double",
        natural_key=("item_id", "fetched_at"),
        required=("item_id", "title", "price", "fetched_at"),
        critical=("item_id", "price"),
        date_col=None,
        ranges=(ValueRange("price", 0, 10_000_000),),
    ),
    DatasetSpec(
        name="hospital_prices",
        columns="hospital_name string, certification_number string, item_name string, payer string, price double",
        natural_key=("hospital_name", "certification_number", "item_name", "payer"),
        required=("hospital_name", "item_name", "price"),
        critical=("hospital_name", "item_name"),
        date_col=None,
        ranges=(ValueRange("price", 0, 100_000_000),),
    ),
)

DATASETS = Registry(
    [*INDEXES, *ENERGY, *FARMS_AND_FISHERIES, *OFFICIAL_PRICES, *SHOP_PRICES, *RESERVED]
)
