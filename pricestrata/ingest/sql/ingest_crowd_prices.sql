SELECT fetched_at, id, type, product_code, product_name, category_tag AS category, price, price_is_discounted, currency,
    price_per, date, proof_type, location_osm_address_country AS location_country,
    location_osm_address_country_code AS location_country_code, location_osm_address_city AS location_city,
    location_osm_tag_value AS location_shop_type, nullif(location_osm_lat, 'NaN') AS location_lat,
    nullif(location_osm_lon, 'NaN') AS location_lon, owner, source
FROM crowd_prices
WHERE currency IS NOT NULL AND date IS NOT NULL AND NOT isnan(price)
