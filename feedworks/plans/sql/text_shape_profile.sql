WITH copies AS ${parsed_copies},
texts AS (
    SELECT 'price' AS column_name, price AS text, unit_price IS NOT NULL AS is_read, updated_at
    FROM copies
    UNION ALL
    SELECT 'order_date', order_date, order_day IS NOT NULL, updated_at FROM copies
)
SELECT column_name,
    regexp_replace(regexp_replace(text, '[0-9]', '9', 'g'), '[A-Za-z]', 'A', 'g') AS shape,
    count(*) AS row_count, count(*) FILTER (is_read) AS parsed_rows, min(text) AS example,
    min(updated_at) AS first_seen, max(updated_at) AS last_seen
FROM texts
WHERE text IS NOT NULL
GROUP BY column_name, shape
