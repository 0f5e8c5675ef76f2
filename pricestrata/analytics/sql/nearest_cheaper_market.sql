WITH offers AS (
    SELECT * FROM ({{analytics.dollar_prices}})
    WHERE pricetype = 'Retail' AND unit IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
latest AS (
    SELECT * FROM offers QUALIFY row_number() OVER (PARTITION BY market_id, commodity_id ORDER BY date DESC) = 1
),
candidates AS (
    SELECT latest.row_id, other.market_id AS nearest_market_id, other.usdprice AS nearest_usdprice,
        2 * 6371 * asin(sqrt(least(1,
            pow(sin(radians(other.latitude - latest.latitude) / 2), 2)
            + cos(radians(latest.latitude)) * cos(radians(other.latitude))
                * pow(sin(radians(other.longitude - latest.longitude) / 2), 2)
        ))) AS distance_km
    FROM latest JOIN offers AS other USING (commodity_id, unit, date)
    WHERE other.usdprice < latest.usdprice AND distance_km <= 25
),
nearest AS (
    SELECT *, count(*) OVER (PARTITION BY row_id) AS cheaper FROM candidates
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY round(distance_km, 9), nearest_market_id) = 1
)
SELECT market_id, commodity_id, date, usdprice, coalesce(cheaper, 0) AS cheaper_markets, nearest_market_id,
    nearest_usdprice, distance_km
FROM latest LEFT JOIN nearest USING (row_id)
