WITH months AS (
    SELECT *, date_diff('month', lag(date) OVER (PARTITION BY dataset, series_id ORDER BY date), date) AS gap
    FROM ({{analytics.monthly_values}})
    WHERE date <= DATE '2026-09-01'
),
series AS (
    SELECT dataset, series_id, count(*) AS months, max(date) AS last_date, coalesce(max(gap), 1)::INT AS longest_gap
    FROM months
    GROUP BY ALL
)
SELECT *, max(last_date) OVER (PARTITION BY dataset) AS dataset_last_date,
    date_diff('month', last_date, dataset_last_date)::INT AS months_behind
FROM series
QUALIFY months_behind > longest_gap + 2
