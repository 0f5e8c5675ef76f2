SELECT page_id, feed, fetched_at, request AS report,
    TRY_CAST(doc ->> '$.stats.returnedRows' AS BIGINT) AS returned_rows,
    TRY_CAST(doc ->> '$.stats.totalRows' AS BIGINT) AS total_rows,
    total_rows - returned_rows AS missing_rows, 'WARN' AS severity
FROM ({{ingest.valid_pages}})
WHERE feed IN ('produce_retail', 'produce_wholesale') AND total_rows > returned_rows
    AND returned_rows = TRY_CAST(doc ->> '$.stats.userAllowedRows' AS BIGINT)
