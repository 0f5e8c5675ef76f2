WITH records AS (
    SELECT *, map(header, list_resize(cells, len(header))) AS cell,
        map(header, list_transform(
            map_values(cell), lambda text: if(isfinite(TRY_CAST(text AS DOUBLE)), TRY_CAST(text AS DOUBLE), NULL)
        )) AS number
    FROM ({{ingest.lines_with_headers}})
    WHERE feed = 'market_food' AND TRY_CAST(regexp_extract(file_name, '^prices_(\d{4})\.csv$', 1) AS INT)
        BETWEEN if(mode = 'incremental', year(fetch_day) - 1, 1990) AND year(fetch_day)
)
SELECT fetched_at, cell['countryiso3'] AS countryiso3, cell['admin1'] AS admin1, cell['admin2'] AS admin2,
    cell['market'] AS market, if(number['market_id'] % 1 = 0, TRY_CAST(cell['market_id'] AS BIGINT), NULL) AS market_id,
    number['latitude'] AS latitude, number['longitude'] AS longitude, cell['category'] AS category,
    cell['commodity'] AS commodity,
    if(number['commodity_id'] % 1 = 0, TRY_CAST(cell['commodity_id'] AS BIGINT), NULL) AS commodity_id,
    cell['unit'] AS unit, cell['priceflag'] AS priceflag, cell['pricetype'] AS pricetype, cell['currency'] AS currency,
    TRY_CAST(cell['date'] AS DATE) AS date, number['price'] AS price, number['usdprice'] AS usdprice
FROM records
WHERE countryiso3 IS NOT NULL AND commodity IS NOT NULL AND price IS NOT NULL
    AND regexp_full_match(cell['date'], '\d{4}-\d\d-\d\d') AND date IS NOT NULL
