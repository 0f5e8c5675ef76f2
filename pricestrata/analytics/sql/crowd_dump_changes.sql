WITH reports AS (SELECT DISTINCT dense_rank() OVER (ORDER BY fetched_at) AS dump_no, * FROM crowd_prices),
this_dump AS (SELECT * EXCLUDE (fetched_at) FROM reports),
last_dump AS (SELECT * REPLACE (dump_no + 1 AS dump_no) FROM this_dump),
fates AS (
    SELECT dump_no, 'added' AS fate FROM (SELECT dump_no, id FROM this_dump EXCEPT SELECT dump_no, id FROM last_dump)
    UNION ALL
    SELECT dump_no, 'deleted' FROM (SELECT dump_no, id FROM last_dump EXCEPT SELECT dump_no, id FROM this_dump)
    UNION ALL
    SELECT dump_no, 'kept' FROM (SELECT dump_no, id FROM last_dump INTERSECT SELECT dump_no, id FROM this_dump)
    UNION ALL
    SELECT dump_no, 'unchanged' FROM (SELECT * FROM last_dump INTERSECT SELECT * FROM this_dump)
)
SELECT fetched_at, lag(fetched_at) OVER (ORDER BY fetched_at) AS previous_fetched_at,
    count(*) FILTER (fate = 'added') AS added, count(*) FILTER (fate = 'deleted') AS deleted,
    count(*) FILTER (fate = 'kept') AS kept, kept - count(*) FILTER (fate = 'unchanged') AS corrected
FROM fates JOIN (SELECT DISTINCT dump_no, fetched_at FROM reports) USING (dump_no)
GROUP BY fetched_at
