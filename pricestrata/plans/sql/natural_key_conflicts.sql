WITH fetched AS (
    SELECT dataset, count(DISTINCT json_merge_patch(cells, '{"row_id": null, "batch_no": null}')::VARCHAR) AS variants,
        if(list_contains(row_key, 'null'), count(*), 0) AS null_key_rows
    FROM ({{plans.raw_rows}})
    WHERE len(natural_key) > 0 AND list_has_all(names, natural_key)
    GROUP BY dataset, row_key, fetched_at
)
SELECT dataset, count(*) AS fetched_keys, count(*) FILTER (variants > 1) AS conflicting_keys,
    sum(variants - 1)::BIGINT AS hidden_rows, max(variants) AS most_variants,
    sum(null_key_rows)::BIGINT AS null_key_rows
FROM fetched
GROUP BY dataset
