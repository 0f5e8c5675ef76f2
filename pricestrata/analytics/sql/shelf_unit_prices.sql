WITH latest AS (
    SELECT store_id, upc, size, price, regexp_extract(
        replace(lower(size), ' ', ''), '^(?:(\d+)pk/)?(?:(\d+(?:\.\d+)?)|(\d+)/(\d+))(oz|lb|floz|qt|gal|ct)$',
        ['packs', 'amount', 'above', 'below', 'unit']
    ) AS part
    FROM ({{analytics.shelf_sightings}})
    QUALIFY row_number() OVER (PARTITION BY store_id, upc ORDER BY fetched_at DESC) = 1
),
measured AS (
    SELECT *,
        coalesce(TRY_CAST(part.packs AS DOUBLE), 1)
            * coalesce(TRY_CAST(part.amount AS DOUBLE), TRY_CAST(part.above AS DOUBLE) / TRY_CAST(part.below AS DOUBLE))
            * CASE part.unit WHEN 'lb' THEN 16 WHEN 'qt' THEN 32 WHEN 'gal' THEN 128 ELSE 1 END AS content,
        if(isfinite(content) AND content > 0, content, NULL) AS quantity
    FROM latest
)
SELECT store_id, upc, size, price,
    CASE WHEN quantity IS NULL THEN NULL WHEN part.unit IN ('oz', 'lb') THEN 'oz' WHEN part.unit = 'ct' THEN 'ct'
        ELSE 'fl oz' END AS base_unit,
    quantity, price / quantity AS unit_price
FROM measured
