SELECT reductions.*, len(natural_key) > 0 AS keyed, pct_removed > 5 AS over_limit
FROM ({{plans.reductions}}) AS reductions JOIN dataset_registry USING (dataset)
ORDER BY pct_removed DESC
