SELECT dataset, series_id, date, value FROM ({{analytics.current_series_values}})
WHERE series_id IS NOT NULL AND day(date) = 1 AND isfinite(value) AND value > 0
