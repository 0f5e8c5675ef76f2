WITH months AS ({{analytics.monthly_values}})
SELECT now.*,
    100 * now.value / first_value(now.value) OVER (PARTITION BY now.dataset, now.series_id ORDER BY now.date)
        AS rebased,
    100 * (now.value / month_ago.value - 1) AS mom_pct, 100 * (now.value / year_ago.value - 1) AS yoy_pct
FROM months AS now
    LEFT JOIN months AS month_ago ON month_ago.dataset = now.dataset AND month_ago.series_id = now.series_id
        AND month_ago.date = now.date - INTERVAL 1 MONTH
    LEFT JOIN months AS year_ago ON year_ago.dataset = now.dataset AND year_ago.series_id = now.series_id
        AND year_ago.date = now.date - INTERVAL 12 MONTH
