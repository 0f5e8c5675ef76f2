WITH pages AS (
    SELECT feed, fetched_at, page_id,
        coalesce(json_valid(body) AND regexp_matches(body, '^\s*[\[{]'), false) AS readable,
        row_number() OVER (PARTITION BY feed, fetched_at, request, body ORDER BY page_id) AS copy_no
    FROM api_pages
)
SELECT feed, fetched_at, count(*) AS pages, count(*) FILTER (NOT readable) AS unreadable_pages,
    min(page_id) FILTER (NOT readable) AS first_unreadable_page,
    count(*) FILTER (readable AND copy_no > 1) AS repeated_pages
FROM pages
GROUP BY ALL
