SELECT * FROM market_prices
QUALIFY row_number() OVER (
    PARTITION BY market_id, commodity_id, date, pricetype ORDER BY fetched_at DESC NULLS FIRST, row_id DESC
) = 1
