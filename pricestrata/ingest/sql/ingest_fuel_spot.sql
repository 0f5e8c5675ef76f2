SELECT fetched_at, period_day AS date, record ->> 'series' AS series, name AS series_name,
    TRY_CAST(record ->> 'value' AS DOUBLE) AS price_usd_gallon, 'spot' AS price_type, 'daily' AS frequency,
    record ->> 'units' AS units
FROM ({{ingest.energy_records}}) LEFT JOIN series_catalog ON dataset = feed AND series_id = (record ->> 'series')
WHERE feed = 'energy_fuel_spot' AND isfinite(price_usd_gallon)
