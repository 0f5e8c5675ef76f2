WITH daily AS (
    SELECT dataset, location, commodity, unit, date, avg(price) AS mean_price
    FROM ({{analytics.usable_quotes}})
    GROUP BY ALL
)
SELECT daily.*, index_date, index_value, 100 * mean_price / index_value AS real_price
FROM daily ASOF LEFT JOIN ({{analytics.commodity_indexes}}) AS indexes
    ON daily.commodity = indexes.commodity AND daily.date >= index_date
