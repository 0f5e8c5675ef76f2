-- How many rows compaction takes from each registered dataset that has any.
SELECT dataset, count(*) AS raw_rows, count(DISTINCT row_key) AS curated_rows, raw_rows - curated_rows AS removed,
    round_even(1000 * removed / raw_rows, 0) / 10 AS pct_removed
FROM ({{plans.raw_rows}})
GROUP BY dataset
