-- DuckDB's edit distance counts bytes, so the single edit is looked for place by place.
WITH people AS (SELECT * FROM ${comparable_customers} WHERE name IS NOT NULL)
SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b, a.zip,
    (a.name <> b.name)::INTEGER AS edits
FROM people AS a JOIN people AS b ON a.zip = b.zip AND a.customer_id < b.customer_id
WHERE list_bool_or([
    left(a.name, n) = left(b.name, n) AND (
        substr(a.name, n + 2) IN (substr(b.name, n + 1), substr(b.name, n + 2))
        OR substr(a.name, n + 1) = substr(b.name, n + 2)
    )
    FOR n IN range(least(length(a.name), length(b.name)) + 1)
])
