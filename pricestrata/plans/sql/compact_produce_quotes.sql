SELECT dataset, report, commodity, variety, grade, size, unit, organic, origin, location, date, price,
    if(count(fetched_at) = count(*), max(fetched_at), NULL) AS fetched_at
FROM produce_quotes
GROUP BY ALL
