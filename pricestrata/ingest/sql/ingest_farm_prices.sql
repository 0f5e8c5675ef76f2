SELECT feed AS dataset, fetched_at, record ->> 'commodity_desc' AS commodity,
    record ->> 'statisticcat_desc' AS stat_category, record ->> 'short_desc' AS description,
    record ->> 'unit_desc' AS unit, record ->> 'agg_level_desc' AS agg_level,
    CASE WHEN regexp_full_match(record ->> 'year', '\d{4}') THEN make_date(
        (record ->> 'year')::INT,
        least(12, greatest(1, coalesce(TRY_CAST(record ->> 'begin_code' AS HUGEINT), 1)))::INT, 1
    ) END AS date,
    TRY_CAST(trim(replace(record ->> 'Value', ',', '')) AS DOUBLE) AS value,
    replace(feed, 'farm', 'prices') AS price_type
FROM ({{ingest.valid_pages}}), unnest(doc -> '$.data[*]') AS listed(record)
WHERE feed IN ('farm_received', 'farm_paid') AND NOT json_exists(doc, '$.error') AND isfinite(value)
