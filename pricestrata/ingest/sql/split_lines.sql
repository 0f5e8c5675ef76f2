-- The cells of every landed line; empty cells are null.
SELECT file_id, line_no, feed, mode, fetched_at, file_name, (fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_day,
    list_transform(
        regexp_extract_all(ltrim(line, CASE WHEN line_no = 1 THEN chr(65279) ELSE '' END) || ',',
            '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda cell: nullif(CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
    ) AS cells
FROM csv_lines
