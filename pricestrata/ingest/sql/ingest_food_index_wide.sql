SELECT fetched_at, cell['Area'] AS area, cell['Item'] AS item, cell['Element'] AS element, cell['Unit'] AS unit,
    make_date(year_no, month_no, 1) AS date, value
FROM ({{ingest.year_cells}})
    JOIN range(1, 13) AS months(month_no) ON cell['Months'] = monthname(make_date(2000, month_no, 1))
WHERE feed = 'agri_food_index' AND area IS NOT NULL AND item IS NOT NULL
