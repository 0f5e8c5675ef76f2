WITH visible AS (
    SELECT dataset, if(dataset IN ('market_food', 'labor_cpi'), 'curated', 'raw') AS layer,
        TRY_CAST(cells ->> date_col AS DATE) AS date
    FROM ({{plans.raw_rows}})
    QUALIFY layer = 'raw' OR row_number() OVER (
        PARTITION BY dataset, row_key ORDER BY fetched_at DESC NULLS FIRST, (cells ->> 'row_id')::BIGINT DESC
    ) = 1
)
SELECT dataset, coalesce(layer, 'no data') AS layer, nullif(count(layer), 0) AS row_count, min(date) AS min_date,
    max(date) AS max_date
FROM dataset_registry LEFT JOIN visible USING (dataset)
GROUP BY ALL
