WITH series AS (
    SELECT page_id, fetched_at, fetch_day, mode, entry.key AS series_key, entry.value -> 'observations' AS observations,
        doc -> '$.data.structures[0].dimensions' AS dimensions
    FROM ({{ingest.valid_pages}}), json_each(doc -> '$.data.dataSets[0].series') AS entry
    WHERE feed = 'commodity_benchmarks'
),
codes AS (
    SELECT page_id, series_key, dimension ->> 'id' AS name,
        (dimension -> '$.values[*]')[TRY_CAST(string_split(series_key, ':')[axis] AS UINTEGER) + 1] AS chosen,
        coalesce(chosen ->> 'id', chosen ->> 'value') AS code
    FROM series, unnest(dimensions -> '$.series[*]') WITH ORDINALITY AS axes(dimension, axis)
),
labels AS (
    SELECT page_id, series_key, max(code) FILTER (name = 'COUNTRY') AS country,
        max(code) FILTER (name = 'INDICATOR') AS indicator,
        max(code) FILTER (name = 'DATA_TRANSFORMATION') AS data_transformation,
        max(code) FILTER (name = 'FREQUENCY') AS frequency
    FROM codes
    GROUP BY ALL
),
observed AS (
    SELECT page_id, series_key, fetched_at, fetch_day, mode,
        (dimensions -> '$.observation[0].values[*]')[TRY_CAST(entry.key AS UINTEGER) + 1] ->> 'value' AS period,
        TRY_CAST(entry.value ->> if(entry.type = 'ARRAY', '$[0]', '$') AS DOUBLE) AS figure
    FROM series, json_each(observations) AS entry
)
SELECT fetched_at, indicator || '.' || coalesce(data_transformation, 'None') AS series_id, country, indicator,
    data_transformation, frequency, TRY_CAST(replace(period, 'M', '') || '-01' AS DATE) AS date, figure AS value
FROM observed JOIN labels USING (page_id, series_key)
WHERE indicator IS NOT NULL AND regexp_full_match(period, '\d{4}-M?\d\d') AND date IS NOT NULL AND isfinite(figure)
    AND (mode <> 'incremental' OR date >= fetch_day - 720)
