SELECT fetched_at, period_month AS date, record ->> 'duoarea' AS duoarea, record ->> 'process' AS process,
    record ->> 'series' AS series_id, record ->> 'series-description' AS series_description,
    TRY_CAST(record ->> 'value' AS DOUBLE) AS price, record ->> 'units' AS units
FROM ({{ingest.energy_records}})
WHERE feed = 'energy_natgas' AND isfinite(price)
