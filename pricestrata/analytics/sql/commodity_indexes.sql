SELECT commodity, date AS index_date, avg(value) AS index_value
FROM ({{analytics.current_series_values}}) JOIN series_catalog USING (dataset, series_id)
WHERE dataset = 'labor_cpi' AND commodity IS NOT NULL AND date IS NOT NULL AND isfinite(value) AND value > 0
GROUP BY ALL
