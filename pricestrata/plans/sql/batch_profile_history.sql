WITH batches AS (
    SELECT dataset, batch_no, count(*) AS row_count, count(DISTINCT series_id) AS series_count, min(date) AS min_date,
        max(date) AS max_date, max(fetched_at) AS last_fetched_at
    FROM series_history
    GROUP BY ALL
)
SELECT *, lag(row_count) OVER (PARTITION BY dataset ORDER BY batch_no) AS previous_rows,
    row_count / previous_rows AS size_ratio, (size_ratio < 0.5) IS TRUE AS possible_loss
FROM batches
