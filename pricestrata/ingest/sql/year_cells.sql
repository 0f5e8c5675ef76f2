-- A row per line and wanted year column that holds a finite number.
SELECT feed, fetched_at, map(header, list_resize(cells, len(header))) AS cell,
    TRY_CAST(regexp_extract(name, '^Y(\d{4})$', 1) AS INT) AS year_no, TRY_CAST(cells[column_no] AS DOUBLE) AS value
FROM ({{ingest.lines_with_headers}}), unnest(header) WITH ORDINALITY AS named(name, column_no)
WHERE feed IN ('agri_food_index', 'agri_meat_prices') AND isfinite(value)
    AND year_no >= if(mode = 'incremental', year(fetch_day) - 3, 1900)
