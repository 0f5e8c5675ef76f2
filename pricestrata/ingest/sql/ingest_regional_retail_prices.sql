WITH records AS (
    SELECT *, map(header, list_resize(cells, len(header))) AS cell
    FROM ({{ingest.lines_with_headers}})
    WHERE feed = 'regional_retail'
)
SELECT fetched_at, cell['GEO'] AS geo, cell['Products'] AS item, cell['UOM'] AS uom,
    TRY_CAST(cell['REF_DATE'] || '-01' AS DATE) AS date, TRY_CAST(cell['VALUE'] AS DOUBLE) AS price,
    cell['VECTOR'] AS vector, cell['COORDINATE'] AS coordinate, cell['STATUS'] AS status, cell['SYMBOL'] AS symbol,
    if(TRY_CAST(cell['DECIMALS'] AS DOUBLE) % 1 = 0, TRY_CAST(cell['DECIMALS'] AS INT), NULL) AS decimals
FROM records
WHERE geo IS NOT NULL AND item IS NOT NULL AND regexp_full_match(cell['REF_DATE'], '\d{4}-\d\d') AND date IS NOT NULL
    AND isfinite(price) AND (mode <> 'incremental' OR date >= fetch_day - 390)
