SELECT dataset,
    CASE WHEN regexp_matches(dataset, '^(grocery_|crowd_|produce_|regional_|drug_)') THEN 'retail'
        WHEN regexp_matches(dataset, '^(labor_|macro_cpi|macro_consumer|union_|country_|inflation_)') THEN 'index'
        WHEN starts_with(dataset, 'energy_') THEN 'energy'
        ELSE 'commodity' END AS category,
    curated_rows AS row_count, count(*) OVER (PARTITION BY category) AS category_datasets,
    (sum(curated_rows) OVER ())::BIGINT AS total_rows
FROM ({{plans.reductions}})
