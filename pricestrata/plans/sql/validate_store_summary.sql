SELECT dataset, if(bool_or(severity = 'ERROR'), 'FAIL', 'PASS') AS status,
    count(*) FILTER (severity = 'ERROR') AS errors, count(*) FILTER (severity = 'WARN') AS warnings,
    bool_or(check_name <> 'files') AS has_data
FROM ({{plans.store_check_figures}})
GROUP BY dataset
