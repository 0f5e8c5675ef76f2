WITH fetches AS (
    SELECT * FROM series_history
    WHERE series_id IS NOT NULL AND date IS NOT NULL AND fetched_at IS NOT NULL AND isfinite(value)
    QUALIFY row_number() OVER (PARTITION BY dataset, series_id, date, fetched_at ORDER BY row_id DESC) = 1
),
starts AS (
    SELECT *, lag(value) OVER in_time AS previous_value, row_number() OVER in_time AS fetch_no,
        count(*) OVER (PARTITION BY dataset, series_id, date) AS all_fetches
    FROM fetches
    WINDOW in_time AS (PARTITION BY dataset, series_id, date ORDER BY fetched_at)
    QUALIFY value IS DISTINCT FROM previous_value
)
SELECT dataset, series_id, date, (row_number() OVER versions)::INT AS version, value, previous_value,
    fetched_at AS valid_from, lead(fetched_at) OVER versions AS valid_to,
    lead(fetch_no, 1, all_fetches + 1) OVER versions - fetch_no AS fetches
FROM starts
WINDOW versions AS (PARTITION BY dataset, series_id, date ORDER BY fetched_at)
