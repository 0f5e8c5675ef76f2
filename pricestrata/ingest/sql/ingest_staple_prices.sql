WITH records AS (
    SELECT *,
        map(
            list_transform(header, lambda name: trim(regexp_replace(lower(name), '[^a-z0-9]+', '_', 'g'), '_')),
            list_resize(cells, len(header))
        ) AS cell,
        TRY_CAST(replace(cell['value'], ',', '') AS DOUBLE) AS number
    FROM ({{ingest.lines_with_headers}})
    WHERE feed = 'staple_food'
)
SELECT fetched_at, cell['country'] AS country, cell['market'] AS market, cell['cpcv2'] AS cpcv2,
    cell['price_type'] AS price_type, TRY_CAST(cell['period_date'] AS DATE) AS period_date,
    cell['country_code'] AS country_code, cell['product'] AS product, if(isfinite(number), number, NULL) AS value,
    cell['unit'] AS unit, cell['currency'] AS currency, cell['note'] AS note, feed AS source
FROM records
WHERE country IS NOT NULL AND market IS NOT NULL AND cpcv2 IS NOT NULL AND price_type IS NOT NULL
    AND regexp_full_match(cell['period_date'], '\d{4}-\d\d-\d\d') AND period_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY fetched_at, country, market, cpcv2, price_type, period_date ORDER BY file_id, line_no
) = 1
