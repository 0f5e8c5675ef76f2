SELECT market_id, commodity_id, date, pricetype, countryiso3, admin1, admin2, market, latitude, longitude, category,
    commodity, unit, priceflag, currency, price, usdprice, fetched_at, row_id
FROM ({{analytics.current_market_prices}})
