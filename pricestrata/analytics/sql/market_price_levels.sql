WITH RECURSIVE prices AS (
    SELECT market_id, commodity_id, unit, date, ln(usdprice) AS y FROM ({{analytics.dollar_prices}})
    WHERE pricetype = 'Retail' AND unit IS NOT NULL
),
effects AS (
    SELECT 0 AS sweep, market_id, count(*) AS observations, 0::DOUBLE AS effect FROM prices GROUP BY market_id
    UNION ALL
    SELECT sweep + 1, market_id, count(*), avg(y - item_effect)
    FROM (
        SELECT sweep, market_id, y, avg(y - effect) OVER (PARTITION BY commodity_id, unit, date) AS item_effect
        FROM prices JOIN effects USING (market_id)
        WHERE sweep < 10
    )
    GROUP BY sweep, market_id
)
SELECT market_id, observations, 100 * exp(effect) AS price_level FROM effects WHERE sweep = 10
