WITH reports AS (SELECT * FROM crowd_prices QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
prices AS (
    SELECT true AS shelf, upc AS code, (fetched_at AT TIME ZONE 'UTC')::DATE AS date, price
    FROM ({{analytics.shelf_sightings}})
    UNION ALL
    SELECT false, product_code, date, price FROM reports WHERE currency = 'USD' AND date IS NOT NULL
),
medians AS (
    SELECT ltrim(code, '0') AS barcode, date_trunc('month', date)::DATE AS month_start,
        count(*) FILTER (shelf) AS shelf_count, count(*) FILTER (NOT shelf) AS crowd_count,
        median(price) FILTER (shelf) AS shelf_median, median(price) FILTER (NOT shelf) AS crowd_median
    FROM prices
    WHERE barcode <> '' AND isfinite(price) AND price > 0
    GROUP BY ALL
)
SELECT *, list_avg([shelf_median, crowd_median]) AS blended_price FROM medians
