-- The objects of each customer file; null if the file is not wholly an array of objects.
SELECT file_id,
    CASE WHEN len([item FOR item IN items IF json_type(item) IS DISTINCT FROM 'OBJECT']) = 0
        THEN items END AS objects
FROM (
    SELECT file_id,
        CASE WHEN NOT json_valid(body) THEN NULL
            -- DuckDB also takes trailing commas and non-finite numbers, which JSON does not.
            WHEN regexp_matches(
                regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
            ) THEN NULL
            WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END AS items
    FROM customer_files
)
