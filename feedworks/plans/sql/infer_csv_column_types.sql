WITH lines AS (
    SELECT *, string_split(first_line, ',') AS headings
    FROM ${order_file_lines}
    WHERE first_line <> ''
),
headings AS (
    SELECT file_id, generate_subscripts(headings, 1)::INTEGER AS position,
        unnest(headings) AS column_name
    FROM lines
    WHERE line_no = 1
),
cells AS (
    SELECT file_id, generate_subscripts(cells, 1)::INTEGER AS position, unnest(cells) AS cell
    FROM lines
    WHERE line_no > 1 AND len(cells) = len(headings)
)
SELECT file_id, position, column_name, count(cell) AS filled_cells,
    CASE WHEN count(cell) = 0 THEN 'string'
        WHEN bool_and(regexp_full_match(cell, '[+-]?\d+') AND try_cast(cell AS BIGINT) IS NOT NULL)
            THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, '[+-]?\d+(\.\d+)?')) THEN 'double'
        WHEN bool_or(cell ^@ '0000') THEN 'string'
        WHEN bool_and(cell IS NOT DISTINCT FROM strftime(try_cast(cell AS DATE), '%Y-%m-%d'))
            THEN 'date'
        WHEN bool_and(
            cell IS NOT DISTINCT FROM strftime(try_cast(cell AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
        ) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type
FROM headings LEFT JOIN (FROM cells WHERE cell IS NOT NULL) USING (file_id, position)
GROUP BY file_id, position, column_name
