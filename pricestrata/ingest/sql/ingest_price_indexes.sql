WITH dated AS (
    SELECT *, CASE
        WHEN regexp_full_match(period, 'M(0[1-9]|1[0-2])') THEN period[2:]::INT
        WHEN regexp_full_match(period, 'Q0[1-4]') THEN (period[2:]::INT - 1) * 3 + 1
        WHEN period = 'A01' THEN 1
    END AS month_no
    FROM ({{ingest.labor_observations}})
    WHERE feed IN ('labor_cpi', 'labor_ppi') AND regexp_full_match(year_text, '\d{4}') AND isfinite(value)
)
SELECT dataset, fetched_at, dated.series_id, make_date(year_text::INT, month_no, 1) AS date, name, unit, period, value
FROM dated JOIN series_catalog ON dataset = feed AND series_catalog.series_id = dated.series_id
WHERE month_no IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY dataset, fetched_at, dated.series_id, year_text, month_no ORDER BY page_id, series_no, entry_no
) = 1
