SELECT dataset, coalesce((max(fetched_at) AT TIME ZONE 'UTC')::DATE, DATE '2026-09-01') AS run_day, batch_no,
    strftime(run_day, 'year=%Y/month=%m') AS folder, count(*) AS row_count, min(date) AS min_date, max(date) AS max_date
FROM series_history
GROUP BY dataset, batch_no
QUALIFY batch_no = max(batch_no) OVER (PARTITION BY dataset, run_day)
