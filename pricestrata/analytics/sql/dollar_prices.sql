-- Current market prices with a complete key and a usable dollar amount.
SELECT * FROM ({{analytics.current_market_prices}})
WHERE market_id IS NOT NULL AND commodity_id IS NOT NULL AND date IS NOT NULL AND pricetype IS NOT NULL
    AND isfinite(usdprice) AND usdprice > 0
