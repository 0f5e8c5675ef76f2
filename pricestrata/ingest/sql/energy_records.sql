-- The records of the energy feeds, with their period read as a day and as a month.
SELECT feed, fetched_at, record, record ->> 'period' AS period,
    if(regexp_full_match(period, '\d{4}-\d\d-\d\d'), TRY_CAST(period AS DATE), NULL) AS period_day,
    if(regexp_full_match(period, '\d{4}-\d\d'), TRY_CAST(period || '-01' AS DATE), NULL) AS period_month
FROM ({{ingest.valid_pages}}), unnest(doc -> '$.response.data[*]') AS listed(record)
