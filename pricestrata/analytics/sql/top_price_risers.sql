WITH retail AS (
    SELECT * FROM ({{analytics.current_market_prices}}) WHERE pricetype = 'Retail' AND isfinite(price) AND price > 0
),
rises AS (
    SELECT now.countryiso3, now.date, market_id, commodity_id, now.price, earlier.price AS price_year_ago,
        now.price / earlier.price AS ratio
    FROM retail AS now JOIN retail AS earlier USING (market_id, commodity_id, unit, currency)
    WHERE year(earlier.date) = year(now.date) - 1 AND strftime(earlier.date, '%m%d') = strftime(now.date, '%m%d')
        AND now.countryiso3 IS NOT NULL AND ratio > 1
)
SELECT countryiso3, date,
    (row_number() OVER (PARTITION BY countryiso3, date ORDER BY ratio DESC, market_id, commodity_id))::INT AS place,
    market_id, commodity_id, price, price_year_ago, ratio
FROM rises
QUALIFY place <= 5
