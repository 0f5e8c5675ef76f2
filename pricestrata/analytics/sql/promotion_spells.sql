WITH marked AS (
    SELECT *, (promo_price > 0 AND promo_price < regular_price AND isfinite(regular_price)) IS TRUE AS on_offer,
        count(*) FILTER (NOT on_offer) OVER (PARTITION BY store_id, upc ORDER BY fetched_at) AS breaks,
        max(fetched_at) OVER (PARTITION BY store_id, upc) AS last_sighting
    FROM ({{analytics.shelf_sightings}})
)
SELECT store_id, upc, min(fetched_at) AS started_at, max(fetched_at) AS last_seen_at, count(*) AS snapshots,
    min(promo_price) AS lowest_price, avg(100 * (1 - promo_price / regular_price)) AS mean_discount_pct,
    max(fetched_at) = max(last_sighting) AS still_running
FROM marked
WHERE on_offer
GROUP BY store_id, upc, breaks
