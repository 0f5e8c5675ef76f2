WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY store_id ORDER BY fetched_at) AS visit
    FROM ({{analytics.shelf_sightings}})
),
visits AS (SELECT DISTINCT store_id, visit, fetched_at FROM numbered),
compared AS (
    SELECT store_id, visit, count(*) FILTER (earlier.row_id IS NULL) AS added,
        count(*) FILTER (now.row_id IS NULL) AS dropped, count(*) - added - dropped AS kept,
        count(*) FILTER (isfinite(now.price) AND isfinite(earlier.price) AND now.price <> earlier.price) AS repriced
    FROM numbered AS now
        FULL JOIN (SELECT * REPLACE (visit + 1 AS visit) FROM numbered) AS earlier USING (store_id, upc, visit)
    GROUP BY store_id, visit
)
SELECT store_id, fetched_at, previous_fetched_at, added, dropped, kept, repriced
FROM compared
    JOIN visits USING (store_id, visit)
    JOIN (SELECT store_id, visit + 1 AS visit, fetched_at AS previous_fetched_at FROM visits) USING (store_id, visit)
