WITH records AS (
    SELECT *, map(header, list_resize(cells, len(header))) AS cell
    FROM ({{ingest.lines_with_headers}})
    WHERE feed = 'country_cpi'
)
SELECT fetched_at, cell['REF_AREA'] || '.CPI.IX.' || coalesce(cell['EXPENDITURE'], 'None') AS series_id,
    cell['REF_AREA'] AS geo, cell['EXPENDITURE'] AS expenditure, TRY_CAST(cell['TIME_PERIOD'] || '-01' AS DATE) AS date,
    TRY_CAST(cell['OBS_VALUE'] AS DOUBLE) AS value, cell['OBS_STATUS'] AS obs_status
FROM records
WHERE geo IS NOT NULL AND regexp_full_match(cell['TIME_PERIOD'], '\d{4}-\d\d') AND date IS NOT NULL AND isfinite(value)
