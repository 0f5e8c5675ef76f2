WITH months AS ({{analytics.monthly_values}}),
calendar AS (
    SELECT dataset, series_id, unnest(generate_series(min(date), max(date), INTERVAL 1 MONTH))::DATE AS date
    FROM months
    GROUP BY dataset, series_id
)
SELECT calendar.*, value, date_diff('month', months.date, calendar.date)::INT AS months_stale
FROM calendar ASOF JOIN months
    ON calendar.dataset = months.dataset AND calendar.series_id = months.series_id AND calendar.date >= months.date
