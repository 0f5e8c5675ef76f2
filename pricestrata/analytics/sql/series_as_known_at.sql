SELECT dataset, series_id, date, value, fetched_at
FROM series_history
WHERE fetched_at <= TIMESTAMPTZ '2026-02-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY dataset, series_id, date ORDER BY fetched_at DESC, row_id DESC) = 1
