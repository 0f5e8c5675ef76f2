-- The raw rows of all registered datasets with their rules. ``cells`` holds each row's own columns as JSON.
WITH stored AS (
    SELECT 'market_prices' AS raw_table, dataset, batch_no, fetched_at, to_json(entry) AS cells
    FROM market_prices AS entry
    UNION ALL SELECT 'series_history', dataset, batch_no, fetched_at, to_json(entry) FROM series_history AS entry
    UNION ALL SELECT 'produce_quotes', dataset, batch_no, fetched_at, to_json(entry) FROM produce_quotes AS entry
    UNION ALL SELECT 'shelf_prices', dataset, batch_no, fetched_at, to_json(entry) FROM shelf_prices AS entry
)
SELECT *, json_keys(cells) AS names,
    list_transform(
        if(len(natural_key) > 0 AND list_has_all(names, natural_key), natural_key,
            list_filter(names, lambda name: name NOT IN ('row_id', 'batch_no', 'fetched_at'))),
        lambda name: json_extract(cells, name)::VARCHAR
    ) AS row_key
FROM stored JOIN dataset_registry USING (raw_table, dataset)
