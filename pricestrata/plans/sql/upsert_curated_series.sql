SELECT dataset, series_id, date, value, fetched_at, row_id,
    CASE WHEN batch_no <= 3 THEN 'kept'
        WHEN min(batch_no) OVER (PARTITION BY dataset, series_id, date) <= 3 THEN 'updated'
        ELSE 'inserted' END AS action
FROM series_history
QUALIFY row_number() OVER (PARTITION BY dataset, series_id, date ORDER BY fetched_at DESC NULLS FIRST, row_id DESC) = 1
