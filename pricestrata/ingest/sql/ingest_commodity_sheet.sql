WITH cells AS (
    SELECT file_id, line_no, fetched_at, fetch_day, mode, cells[1] AS period, column_no, cell
    FROM ({{ingest.split_lines}}), unnest(cells) WITH ORDINALITY AS listed(cell, column_no)
    WHERE feed = 'commodity_sheet' AND column_no > 1 AND cell IS NOT NULL
)
SELECT fetched_at, commodity || '.' || coalesce(unit, 'None') AS series_id, commodity, unit,
    TRY_CAST(replace(period, 'M', '-') || '-01' AS DATE) AS date, TRY_CAST(cell AS DOUBLE) AS value
FROM cells
    JOIN (SELECT file_id, column_no, cell AS commodity FROM cells WHERE line_no = 5) USING (file_id, column_no)
    LEFT JOIN (SELECT file_id, column_no, cell AS unit FROM cells WHERE line_no = 6) USING (file_id, column_no)
WHERE line_no > 6 AND regexp_full_match(period, '\d{4}M\d\d') AND date IS NOT NULL AND isfinite(value)
    AND (mode <> 'incremental' OR date >= fetch_day - 720)
