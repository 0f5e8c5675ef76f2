WITH cubes AS (
    SELECT *, doc ->> '$.id[*]' AS ids, TRY_CAST(doc ->> '$.size[*]' AS BIGINT[]) AS sizes
    FROM ({{ingest.valid_pages}})
    WHERE feed = 'union_hicp' AND json_type(doc, '$.value') IN ('ARRAY', 'OBJECT')
),
codes AS (
    SELECT page_id, dimension, entry.key AS code, TRY_CAST(entry.value ->> '$' AS BIGINT) AS step, sizes[axis] AS steps,
        coalesce(list_product(sizes[axis + 1:]), 1)::BIGINT AS stride
    FROM cubes, unnest(ids) WITH ORDINALITY AS axes(dimension, axis),
        json_each(doc -> 'dimension' -> dimension -> 'category' -> 'index') AS entry
),
cells AS (
    SELECT page_id, fetched_at, fetch_day, mode, TRY_CAST(entry.key AS BIGINT) AS cell,
        TRY_CAST(entry.value ->> '$' AS DOUBLE) AS figure
    FROM cubes, json_each(doc -> 'value') AS entry
    WHERE list_count(sizes) = len(sizes) AND cell >= 0 AND cell < list_product(sizes) AND isfinite(figure)
),
labelled AS (
    SELECT cells.*, min(code) FILTER (dimension = 'geo') AS geo, min(code) FILTER (dimension = 'coicop') AS coicop,
        min(code) FILTER (dimension = 'unit') AS unit, min(code) FILTER (dimension = 'time') AS period
    FROM cells JOIN codes ON codes.page_id = cells.page_id AND (cell // stride) % steps = step
    GROUP BY ALL
)
SELECT fetched_at, geo || '.' || coicop || '.' || unit AS series_id, geo, coicop, unit,
    TRY_CAST(period[:4] || '-' || period[-2:] || '-01' AS DATE) AS date, figure AS value
FROM labelled
WHERE geo IS NOT NULL AND coicop IS NOT NULL AND regexp_full_match(period, '\d{4}(-|M|-M)\d\d') AND date IS NOT NULL
    AND (mode <> 'incremental' OR date >= fetch_day - 720)
