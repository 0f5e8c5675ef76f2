WITH records AS (
    SELECT feed, fetched_at, record, feed = 'produce_retail' AS retail,
        list_filter(
            CASE WHEN retail THEN [TRY_CAST(record ->> 'wtd_avg_price' AS DOUBLE)]
                ELSE [TRY_CAST(record ->> 'low_price' AS DOUBLE), TRY_CAST(record ->> 'high_price' AS DOUBLE)] END,
            lambda price: isfinite(price)
        ) AS prices,
        coalesce(nullif(record ->> 'report_begin_date', ''), record ->> 'report_date') AS day_text
    FROM ({{ingest.valid_pages}}),
        unnest(CASE WHEN json_exists(doc, '$.results') THEN doc -> '$.results[*]' ELSE doc -> '$.data[*]' END)
            AS listed(record)
    WHERE feed IN ('produce_retail', 'produce_wholesale')
)
SELECT DISTINCT feed AS dataset, fetched_at, record ->> 'slug_name' AS report, record ->> 'commodity' AS commodity,
    record ->> 'variety' AS variety, record ->> 'grade' AS grade,
    record ->> if(retail, 'size', 'item_size') AS size, record ->> 'package' AS unit,
    record ->> 'organic' AS organic, record ->> 'origin' AS origin,
    record ->> if(retail, 'region', 'market_location_name') AS location,
    try_strptime(day_text, '%m/%d/%Y')::DATE AS date, list_avg(prices) AS price
FROM records
WHERE commodity IS NOT NULL AND price IS NOT NULL AND date IS NOT NULL AND length(day_text) = 10
