WITH first_per_search AS (
    SELECT * FROM ({{ingest.grocery_listings}})
    WHERE feed = 'grocery_catalog' AND upc <> ''
        AND NOT regexp_matches(lower(coalesce(store_name, '')), 'test|forecast|spoke')
    QUALIFY row_number() OVER (PARTITION BY fetched_at, store_id, term, upc ORDER BY page_id, product_no) = 1
)
SELECT fetched_at, store_id, upc, product_id, product_name, brand, category, size, price, regular_price, promo_price,
    channels.inStore IS TRUE AS in_store, channels.curbside IS TRUE AS curbside, channels.delivery IS TRUE AS delivery,
    channels.shipToHome IS TRUE AS ship_to_home, store_name, zip_code, term AS match_term
FROM first_per_search
WHERE product_name IS NOT NULL AND price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fetched_at, store_id, upc ORDER BY page_id, product_no) = 1
