WITH records AS (
    SELECT *, list_transform(header, lambda name: lower(trim(name))) AS names,
        list_has_all(names, ['seriesid', 'seriesname', 'year', 'monthnumber', 'value']) AS tidy
    FROM ({{ingest.lines_with_headers}})
    WHERE feed IN ('crop_fruit_prices', 'crop_veg_prices')
),
observations AS (
    SELECT feed, fetched_at, [file_id, 0, line_no] AS arrival, cell['seriesid'] AS series_id,
        TRY(make_date(cell['year']::INT, cell['monthnumber']::INT, 1)) AS date, cell['seriesname'] AS commodity,
        cell['seriestype'] AS series_type, NULL::VARCHAR AS series_name, TRY_CAST(cell['value'] AS DOUBLE) AS value
    FROM (SELECT *, map(names, list_resize(cells, len(names))) AS cell FROM records WHERE tidy)
    UNION ALL
    SELECT feed, fetched_at, [file_id, column_no, line_no],
        trim(regexp_replace(lower(cells[1]), '[^a-z0-9]+', '_', 'g'), '_'), try_strptime(name, '%b %Y')::DATE,
        NULL, NULL, cells[1], TRY_CAST(cells[column_no] AS DOUBLE)
    FROM records, unnest(names) WITH ORDINALITY AS named(name, column_no)
    WHERE NOT tidy AND contains(names[1], 'category')
)
SELECT feed AS dataset, fetched_at, series_id, date, commodity, series_type, series_name, value
FROM observations
WHERE year(date) BETWEEN 1 AND 9999 AND isfinite(value)
QUALIFY row_number() OVER (PARTITION BY feed, fetched_at, series_id, date ORDER BY arrival) = 1
