WITH weekly AS (
    SELECT commodity, week_start, avg(price) AS price FROM ({{analytics.usable_quotes}})
    WHERE dataset = 'produce_retail' AND unit = 'per lb'
    GROUP BY ALL
)
SELECT week_start, count(*) AS commodities, sum(price) AS basket_cost, avg(index_value) AS basket_index,
    sum(100 * price / index_value) AS real_cost
FROM weekly JOIN ({{analytics.commodity_indexes}}) USING (commodity)
WHERE index_date = date_trunc('month', week_start)
GROUP BY ALL
