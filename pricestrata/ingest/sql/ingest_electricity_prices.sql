SELECT fetched_at, period_month AS date, record ->> 'stateid' AS stateid, record ->> 'sectorid' AS sectorid,
    stateid || '-' || sectorid AS series_id, TRY_CAST(record ->> 'price' AS DOUBLE) AS cents_per_kwh,
    record ->> 'price-units' AS units
FROM ({{ingest.energy_records}})
WHERE feed = 'energy_electricity' AND isfinite(cents_per_kwh)
