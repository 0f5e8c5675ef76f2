-- The priced products of the older search responses, with their page and place on it.
SELECT fetched_at, record ->> 'code' AS barcode, record ->> 'product_name' AS product_name,
    record ->> 'stores' AS retailer, TRY_CAST(record ->> 'price' AS DOUBLE) AS price,
    coalesce(record ->> 'currency', 'USD') AS currency, fetch_day AS date, page_id, record_no
FROM ({{ingest.valid_pages}}), unnest(doc -> '$.products[*]') WITH ORDINALITY AS listed(record, record_no)
WHERE feed = 'product_search' AND isfinite(price)
