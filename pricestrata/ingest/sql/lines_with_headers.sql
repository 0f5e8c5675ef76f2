-- The cells of every line below a header, with that header.
WITH lines AS ({{ingest.split_lines}})
SELECT body.*, head.cells AS header
FROM lines AS body JOIN lines AS head ON head.file_id = body.file_id AND head.line_no = 1
WHERE body.line_no > 1
