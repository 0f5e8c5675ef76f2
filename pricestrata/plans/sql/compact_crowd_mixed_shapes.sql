SELECT id, product_code, barcode, product_name, retailer, price, currency, date, location_country_code, fetched_at,
    count(*) OVER (PARTITION BY id) AS raw_rows
FROM (
    SELECT * FROM ({{ingest.ingest_crowd_prices}})
    UNION ALL BY NAME
    SELECT * FROM ({{ingest.product_search_results}})
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_id DESC, record_no DESC) = 1
