SELECT series_id, date, value FROM ({{analytics.current_series_values}})
WHERE dataset = 'labor_cpi' AND series_id IN ('CX0000000', 'CX0000002', 'CX0000003', 'CX''404')
    AND date BETWEEN DATE '2024-01-01' AND DATE '2026-06-01'
