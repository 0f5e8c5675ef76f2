SELECT fetched_at, cell['Area'] AS area, cell['Item'] AS item, cell['Unit'] AS unit, make_date(year_no, 1, 1) AS date,
    value
FROM ({{ingest.year_cells}})
WHERE feed = 'agri_meat_prices' AND area IS NOT NULL AND contains(item, 'Meat')
    AND cell['Element'] = 'Producer Price (USD/tonne)'
