SELECT fetched_at, coalesce(record ->> 'country', '') AS country, TRY_CAST(record ->> 'year' AS INT) AS inflation_year,
    TRY_CAST(record ->> 'inflation' AS DOUBLE) AS inflation
FROM ({{ingest.valid_pages}}), unnest(doc -> '$[*]') AS listed(record)
WHERE feed = 'inflation_rates' AND inflation_year = TRY_CAST(record ->> 'year' AS DOUBLE) AND isfinite(inflation)
