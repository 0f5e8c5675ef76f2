SELECT *, pct_removed >= 5 AS flagged FROM ({{plans.reductions}})
