WITH stored AS (
    SELECT dataset, series_id, count(*) AS stored_rows, max(date) AS last_date
    FROM series_history
    WHERE series_id IS NOT NULL
    GROUP BY ALL
)
SELECT dataset, series_id,
    CASE WHEN name IS NULL THEN 'uncatalogued' WHEN stored_rows IS NULL THEN 'no_data' ELSE 'covered' END AS status,
    name, coalesce(stored_rows, 0) AS raw_rows, last_date
FROM stored FULL JOIN series_catalog USING (dataset, series_id)
WHERE dataset IN (SELECT dataset FROM series_history INTERSECT SELECT dataset FROM series_catalog)
