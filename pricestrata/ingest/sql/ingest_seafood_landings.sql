WITH records AS (
    SELECT *, TRY_CAST(record ->> 'pounds' AS DOUBLE) AS weight, TRY_CAST(record ->> 'dollars' AS DOUBLE) AS worth
    FROM ({{ingest.valid_pages}}), unnest(doc -> '$.items[*]') AS listed(record)
    WHERE feed = 'seafood_landings' AND regexp_full_match(trim(record ->> 'year'), '\d{4}')
)
SELECT fetched_at, TRY_CAST(record ->> 'tsn' AS BIGINT) AS species_tsn, record ->> 'ts_afs_name' AS species,
    record ->> 'ts_scientific_name' AS scientific_name, record ->> 'region_name' AS region,
    record ->> 'state_name' AS state, TRY_CAST(record ->> 'year' AS INT) AS landing_year,
    make_date(landing_year, 1, 1) AS date,
    if(isfinite(weight), weight, NULL) AS pounds, if(isfinite(worth), worth, NULL) AS dollars,
    if(pounds > 0, dollars / pounds, NULL) AS price_per_lb, TRY_CAST(record ->> 'tot_count' AS BIGINT) AS tot_count,
    record ->> 'source' AS source, record ->> 'collection' AS collection
FROM records
WHERE species IS NOT NULL AND (mode <> 'incremental' OR landing_year >= year(fetch_day) - 5)
