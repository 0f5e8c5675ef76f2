SELECT * FROM series_history
QUALIFY row_number() OVER (PARTITION BY dataset, series_id, date ORDER BY fetched_at DESC NULLS FIRST, row_id DESC) = 1
