SELECT DISTINCT * EXCLUDE (batch_no, fetched_at), date_trunc('week', date)::DATE AS week_start
FROM produce_quotes
WHERE commodity IS NOT NULL AND date IS NOT NULL AND isfinite(price) AND price > 0
