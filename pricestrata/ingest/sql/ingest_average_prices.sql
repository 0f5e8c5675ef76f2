WITH offered AS (
    SELECT 'file' AS origin, fetched_at, [file_id, line_no] AS arrival, trim(cells[1]) AS series_id,
        trim(cells[2]) AS year_text, trim(cells[3]) AS period, TRY_CAST(trim(cells[4]) AS DOUBLE) AS price
    FROM (SELECT *, string_split(line, chr(9)) AS cells FROM csv_lines)
    WHERE feed = 'labor_avg_prices' AND line_no > 1 AND len(cells) >= 4
    UNION ALL
    SELECT 'page', fetched_at, [page_id, series_no, entry_no], series_id, year_text, period, value
    FROM ({{ingest.labor_observations}})
    WHERE feed = 'labor_avg_prices'
),
usable AS (
    SELECT * FROM offered JOIN series_catalog USING (series_id)
    WHERE dataset = 'labor_avg_prices' AND isfinite(price)
        AND regexp_full_match(period, 'M(0[1-9]|1[0-2])') AND regexp_full_match(year_text, '\d{4}')
    QUALIFY origin = min(origin) OVER (PARTITION BY fetched_at)
)
SELECT fetched_at, series_id, make_date(year_text::INT, period[2:]::INT, 1) AS date, name AS item, unit, price
FROM usable
QUALIFY row_number() OVER (PARTITION BY fetched_at, series_id, year_text, period ORDER BY arrival) = 1
