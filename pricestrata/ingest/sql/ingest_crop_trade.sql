WITH records AS (
    SELECT *,
        list_transform(header, lambda name: replace(replace(lower(trim(name)), ' ', '_'), '/', '_per_')) AS names,
        map(names, list_resize(cells, len(names))) AS cell,
        flatten(list_transform(
            ['date', 'month', 'period', 'time'], lambda word: list_filter(names, lambda name: contains(name, word))
        ))[1] AS month_column,
        TRY_CAST(cell['amount'] AS DOUBLE) AS sent_amount, TRY_CAST(cell['value_per_unit'] AS DOUBLE) AS sent_value
    FROM ({{ingest.lines_with_headers}})
    WHERE feed IN ('crop_fruit_trade', 'crop_veg_trade')
)
SELECT DISTINCT feed AS dataset, fetched_at, cell['trade_flow'] AS trade_flow,
    cell['partner_country'] AS partner_country, cell['commodity'] AS commodity,
    cell['commodity_detail'] AS commodity_detail, cell['unit_type'] AS unit_type,
    try_strptime(cell[month_column], '%b %Y')::DATE AS date, if(isfinite(sent_amount), sent_amount, NULL) AS amount,
    if(isfinite(sent_value), sent_value, NULL) AS value_per_unit
FROM records
WHERE date IS NOT NULL
