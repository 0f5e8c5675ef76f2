SELECT * FROM shelf_prices
WHERE store_id IS NOT NULL AND upc IS NOT NULL AND fetched_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store_id, upc, fetched_at ORDER BY row_id DESC) = 1
