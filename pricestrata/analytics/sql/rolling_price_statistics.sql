SELECT market_id, commodity_id, pricetype, date, usdprice, count(*) OVER past_year AS observations,
    avg(usdprice) OVER past_year AS mean_usd, min(usdprice) OVER past_year AS min_usd,
    max(usdprice) OVER past_year AS max_usd, stddev_samp(usdprice) OVER past_year AS stddev_usd
FROM ({{analytics.dollar_prices}})
WINDOW past_year AS (
    PARTITION BY market_id, commodity_id, pricetype ORDER BY date
    RANGE BETWEEN INTERVAL 364 DAY PRECEDING AND CURRENT ROW
)
