-- The first usable observation per feed, run, series and date.
SELECT feed AS dataset, fetched_at, request AS series_id, TRY_CAST(record ->> 'date' AS DATE) AS date,
    TRY_CAST(record ->> 'value' AS DOUBLE) AS value
FROM ({{ingest.valid_pages}}), unnest(doc -> '$.observations[*]') WITH ORDINALITY AS listed(record, record_no)
WHERE regexp_full_match(record ->> 'date', '\d{4}-\d\d-\d\d') AND date IS NOT NULL AND isfinite(value)
QUALIFY row_number() OVER (PARTITION BY feed, fetched_at, request, date ORDER BY page_id, record_no) = 1
