SELECT fetched_at, store_id, upc, product_id, product_name, brand, category, size, price, regular_price, promo_price,
    zip_code
FROM ({{ingest.grocery_listings}})
WHERE feed = 'grocery_products' AND upc IS NOT NULL AND product_name IS NOT NULL AND price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fetched_at, store_id, upc ORDER BY page_id, product_no) = 1
