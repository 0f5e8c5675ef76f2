SELECT fetched_at, period_day AS date, record ->> 'duoarea' AS duoarea, record ->> 'product' AS product,
    name AS product_name, TRY_CAST(record ->> 'value' AS DOUBLE) AS price_usd_gallon, 'retail' AS price_type,
    'weekly' AS frequency, record ->> 'units' AS units
FROM ({{ingest.energy_records}}) LEFT JOIN series_catalog ON dataset = feed AND series_id = (record ->> 'product')
WHERE feed = 'energy_fuel_retail' AND isfinite(price_usd_gallon)
