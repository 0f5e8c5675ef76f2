WITH priced AS (SELECT * FROM ({{analytics.current_market_prices}}) WHERE isfinite(price) AND price > 0)
SELECT retail.countryiso3, commodity_id, year(date)::INT AS price_year, count(*) AS pairs,
    count(DISTINCT market_id) AS markets, avg(retail.price / wholesale.price) AS mean_ratio,
    median(retail.price / wholesale.price) AS median_ratio
FROM priced AS retail JOIN priced AS wholesale USING (market_id, commodity_id, date, unit, currency)
WHERE retail.pricetype = 'Retail' AND wholesale.pricetype = 'Wholesale'
GROUP BY ALL
