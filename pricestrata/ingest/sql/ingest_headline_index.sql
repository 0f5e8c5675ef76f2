SELECT fetched_at, series_id, date, value FROM ({{ingest.macro_observations}}) WHERE dataset = 'macro_cpi'
