SELECT dataset, fetched_at, series_id, date, name, value
FROM ({{ingest.macro_observations}}) JOIN series_catalog USING (dataset, series_id)
WHERE dataset IN ('macro_consumer', 'macro_used_cars')
