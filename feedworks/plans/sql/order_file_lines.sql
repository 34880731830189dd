-- Every line of every order file with its cells, which are null if a quote is stray or unclosed.
SELECT *,
    CASE WHEN regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))*') THEN [
        nullif(CASE WHEN cell ^@ ',"' THEN replace(cell[3:-2], '""', '"') ELSE cell[2:] END, '')
        FOR cell IN regexp_extract_all(',' || line, ',("([^"]|"")*"|[^",]*)')
    ] END AS cells
FROM (
    SELECT file_id, lines[1] AS first_line, generate_subscripts(lines, 1) AS line_no,
        unnest(lines) AS line
    FROM (SELECT file_id, regexp_split_to_array(body, '\r?\n') AS lines FROM order_files)
)
