WITH RECURSIVE uses AS (SELECT DISTINCT upc, nullif(product_id, '') AS product_id FROM shelf_prices WHERE upc <> ''),
reachable AS (
    SELECT upc, upc AS other FROM uses
    UNION
    SELECT reachable.upc, sibling.upc
    FROM reachable JOIN uses ON uses.upc = other JOIN uses AS sibling ON sibling.product_id = uses.product_id
)
SELECT upc, min(other) AS group_upc, count(*) AS group_size FROM reachable GROUP BY upc
