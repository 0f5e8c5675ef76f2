WITH priced AS (SELECT * FROM ({{analytics.shelf_sightings}}) WHERE isfinite(price) AND price > 0),
numbered AS (SELECT *, dense_rank() OVER (PARTITION BY store_id ORDER BY fetched_at) AS visit FROM priced),
links AS (
    SELECT now.store_id, now.fetched_at, count(earlier.upc) AS matched,
        coalesce(geomean(now.price / earlier.price), 1) AS link
    FROM numbered AS now LEFT JOIN numbered AS earlier
        ON earlier.store_id = now.store_id AND earlier.upc = now.upc AND earlier.visit = now.visit - 1
    GROUP BY ALL
)
SELECT *, 100 * product(link) OVER (PARTITION BY store_id ORDER BY fetched_at) AS price_index FROM links
