SELECT dataset, source, coalesce(raw_rows, 0) AS raw_rows, coalesce(curated_rows, 0) AS curated_rows, errors, warnings
FROM dataset_registry
    JOIN ({{plans.validate_store_summary}}) USING (dataset)
    LEFT JOIN ({{plans.reductions}}) USING (dataset)
WHERE stage = 1 AND source IN ('labor_index', 'macro_consumer', 'market', 'produce', 'farm', 'grocery', 'nosuch')
    AND source <> 'produce'
