-- The observations in the labour statistics responses that report success.
SELECT feed, fetched_at, page_id, series_no, entry_no, series ->> 'seriesID' AS series_id,
    entry ->> 'year' AS year_text, entry ->> 'period' AS period, TRY_CAST(entry ->> 'value' AS DOUBLE) AS value
FROM ({{ingest.valid_pages}}),
    unnest(doc -> '$.Results.series[*]') WITH ORDINALITY AS listed(series, series_no),
    unnest(series -> '$.data[*]') WITH ORDINALITY AS entries(entry, entry_no)
WHERE (doc ->> 'status') = 'REQUEST_SUCCEEDED'
