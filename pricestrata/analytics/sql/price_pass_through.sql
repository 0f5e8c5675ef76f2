WITH prices AS ({{analytics.dollar_prices}}),
changes AS (
    SELECT market_id, commodity_id, pricetype, now.date, ln(now.usdprice / earlier.usdprice) AS change
    FROM prices AS now JOIN prices AS earlier USING (market_id, commodity_id, pricetype)
    WHERE earlier.date = now.date - INTERVAL 1 MONTH AND day(earlier.date) = day(now.date) AND change BETWEEN -1 AND 1
),
points AS (
    SELECT commodity_id, wholesale.change AS x, retail.change AS y
    FROM changes AS wholesale JOIN changes AS retail USING (market_id, commodity_id, date)
    WHERE wholesale.pricetype = 'Wholesale' AND retail.pricetype = 'Retail'
)
SELECT commodity_id, count(*) AS points, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
    if(min(y) < max(y), pow(corr(y, x), 2), NULL) AS r_squared
FROM points
GROUP BY commodity_id
HAVING count(*) >= 12 AND min(x) < max(x)
