WITH retail AS (SELECT * FROM ({{analytics.dollar_prices}}) WHERE pricetype = 'Retail')
SELECT own.market_id, commodity_id, date, countryiso3, unit, own.usdprice, count(*) AS other_markets,
    avg(other.usdprice) AS others_mean, own.usdprice / others_mean AS ratio
FROM retail AS own JOIN retail AS other USING (countryiso3, commodity_id, unit, date)
WHERE other.market_id <> own.market_id
GROUP BY own.market_id, commodity_id, date, countryiso3, unit, own.usdprice
HAVING other_markets >= 2 AND ratio > 1.25
