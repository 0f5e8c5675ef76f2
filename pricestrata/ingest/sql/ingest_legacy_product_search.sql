SELECT * EXCLUDE (page_id, record_no) FROM ({{ingest.product_search_results}})
