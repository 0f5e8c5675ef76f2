SELECT (3 - bit_count(grouping(countryiso3, category, commodity)))::INT AS level, countryiso3, category, commodity,
    count(*) AS observations, count(DISTINCT market_id) AS markets, avg(usdprice) AS mean_usd,
    min(usdprice) AS min_usd, max(usdprice) AS max_usd
FROM ({{analytics.current_market_prices}})
WHERE pricetype = 'Retail' AND unit = 'KG' AND isfinite(usdprice) AND usdprice > 0
GROUP BY ROLLUP (countryiso3, category, commodity)
HAVING observations > 0
