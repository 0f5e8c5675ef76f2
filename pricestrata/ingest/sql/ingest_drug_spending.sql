WITH cells AS (
    SELECT row_id, fetched_at, brnd_name, gnrc_name, mftr_name, name[:-6] AS measure, name[-4:]::INT AS spending_year,
        TRY_CAST(cell AS DOUBLE) AS number
    FROM drug_spending UNPIVOT (cell FOR name IN (COLUMNS('_\d{4}$')))
    WHERE isfinite(number)
)
SELECT fetched_at, brnd_name AS brand_name, gnrc_name AS generic_name, mftr_name AS manufacturer,
    coalesce(nullif(brnd_name, ''), gnrc_name) AS drug_name, spending_year,
    max(number) FILTER (measure = 'tot_spndng') AS total_spending,
    max(number) FILTER (measure = 'avg_spnd_per_dsg_unt_wghtd') AS avg_spend_per_dosage_unit,
    max(number) FILTER (measure = 'avg_spnd_per_clm') AS avg_spend_per_claim,
    max(number) FILTER (measure = 'tot_clms') AS total_claims,
    max(number) FILTER (measure = 'tot_benes') AS total_beneficiaries
FROM cells
GROUP BY row_id, fetched_at, brnd_name, gnrc_name, mftr_name, spending_year
HAVING drug_name IS NOT NULL AND coalesce(total_spending, avg_spend_per_dosage_unit) IS NOT NULL
