WITH records AS (
    SELECT *, CASE record ->> 'onSale' WHEN 'true' THEN true WHEN 'false' THEN false END AS on_sale,
        TRY_CAST(record ->> 'regularPrice' AS DOUBLE) AS regular, TRY_CAST(record ->> 'salePrice' AS DOUBLE) AS sale
    FROM ({{ingest.valid_pages}}), unnest(doc -> '$.products[*]') WITH ORDINALITY AS listed(record, record_no)
    WHERE feed = 'electronics_products'
)
SELECT fetched_at, TRY_CAST(record ->> 'sku' AS BIGINT) AS sku, record ->> 'name' AS product_name,
    record ->> 'manufacturer' AS manufacturer, record ->> 'class' AS category, record ->> 'department' AS department,
    if(isfinite(regular), regular, NULL) AS regular_price,
    if(on_sale, sale, regular) AS price, on_sale,
    coalesce(nullif(record ->> 'currency', ''), 'USD') AS currency
FROM records
WHERE sku IS NOT NULL AND product_name IS NOT NULL AND isfinite(price)
QUALIFY row_number() OVER (PARTITION BY fetched_at, sku ORDER BY page_id, record_no) = 1
