WITH stored AS (
    SELECT * EXCLUDE (row_key), dense_rank() OVER (PARTITION BY dataset ORDER BY batch_no DESC) AS age
    FROM ({{plans.raw_rows}})
),
newest AS (SELECT *, nullif(TRY_CAST(cells ->> range_col AS DOUBLE), 'NaN') AS ranged FROM stored WHERE age = 1),
checks AS (
    SELECT dataset, 'files' AS check_name, 0::DOUBLE AS observed, 'WARN' AS severity
    FROM dataset_registry ANTI JOIN newest USING (dataset)
    UNION ALL
    SELECT dataset, 'not_empty', count(*), 'OK' FROM newest GROUP BY dataset
    UNION ALL
    SELECT DISTINCT dataset, 'required_cols',
        len(list_filter(required, lambda name: NOT list_contains(names, name))) AS absent, if(absent > 0, 'ERROR', 'OK')
    FROM newest
    UNION ALL
    SELECT dataset, 'nulls:' || name, avg(((cells -> name)::VARCHAR IN ('null', 'NaN'))::INT) AS null_share,
        CASE WHEN null_share > 0.5 THEN 'ERROR' WHEN null_share > 0.05 THEN 'WARN' ELSE 'OK' END
    FROM newest, unnest(list_intersect(critical, names)) AS listed(name)
    GROUP BY dataset, name
    UNION ALL
    SELECT dataset, 'future_dates',
        count(*) FILTER (TRY_CAST(cells ->> date_col AS DATE) > DATE '2026-09-01') AS future,
        if(future > 0, 'WARN', 'OK')
    FROM newest
    GROUP BY dataset
    UNION ALL
    SELECT dataset, 'range:' || range_col, count(*) FILTER (ranged < range_min OR ranged > range_max) AS outside,
        CASE WHEN outside = 0 THEN 'OK' WHEN range_is_error THEN 'ERROR' ELSE 'WARN' END
    FROM newest
    WHERE list_contains(names, range_col)
    GROUP BY dataset, range_col, range_is_error
    UNION ALL
    SELECT dataset, 'row_count', count(*) FILTER (age = 1) / nullif(count(*) FILTER (age = 2), 0) AS ratio,
        if(ratio < 0.5, 'WARN', 'OK')
    FROM stored
    GROUP BY dataset
)
SELECT dataset, check_name, severity, observed FROM checks
