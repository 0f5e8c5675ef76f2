WITH aged AS (SELECT *, dense_rank() OVER (ORDER BY batch_no DESC) AS age FROM market_prices),
batch AS (SELECT * FROM aged WHERE age = 1),
gaps AS (
    SELECT unnest(['countryiso3', 'commodity', 'date', 'price']) AS name,
        unnest([countryiso3 IS NULL, commodity IS NULL, date IS NULL, price IS NULL OR isnan(price)]) AS missing
    FROM batch
),
checks AS (
    SELECT 'not_empty' AS check_name, count(*)::DOUBLE AS observed, if(observed = 0, 'ERROR', 'OK') AS severity
    FROM batch
    UNION ALL
    SELECT 'required_cols', 0, 'OK'
    UNION ALL
    SELECT 'nulls:' || name, avg(missing::INT) AS null_share,
        CASE WHEN null_share > 0.5 THEN 'ERROR' WHEN null_share > 0.05 THEN 'WARN' ELSE 'OK' END
    FROM gaps
    GROUP BY name
    UNION ALL
    SELECT 'future_dates', count(*) FILTER (date > DATE '2026-09-01') AS future, if(future > 0, 'WARN', 'OK') FROM batch
    UNION ALL
    SELECT 'range:usdprice', count(*) FILTER (NOT isnan(usdprice) AND usdprice NOT BETWEEN 0 AND 100000) AS outside,
        if(outside > 0, 'WARN', 'OK')
    FROM batch
    UNION ALL
    SELECT 'row_count', count(*) FILTER (age = 1) / nullif(count(*) FILTER (age = 2), 0) AS ratio,
        if(ratio < 0.5, 'WARN', 'OK')
    FROM aged
    UNION ALL
    SELECT 'fetched_at', (epoch(TIMESTAMPTZ '2026-09-01 00:00:00+00') - epoch(max(fetched_at))) / 3600 AS age_hours,
        if(age_hours <= 2, 'OK', 'WARN')
    FROM batch
)
SELECT check_name, severity, observed FROM checks
