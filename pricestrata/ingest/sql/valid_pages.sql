-- The landed responses whose body is valid JSON.
SELECT page_id, feed, mode, fetched_at, request, CASE WHEN json_valid(body) THEN body::JSON END AS doc,
    (fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_day
FROM api_pages
WHERE json_valid(body)
