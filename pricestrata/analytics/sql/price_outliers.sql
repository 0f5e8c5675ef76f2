SELECT market_id, commodity_id, pricetype, date, row_id, unit, usdprice, count(*) OVER alike AS peers,
    median(usdprice) OVER alike AS median_usd, usdprice / median_usd AS ratio
FROM ({{analytics.dollar_prices}})
WINDOW alike AS (PARTITION BY commodity_id, unit, pricetype, year(date))
QUALIFY peers >= 5 AND (ratio > 10 OR ratio < 0.1)
