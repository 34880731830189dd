WITH checked AS (
    SELECT * FROM ${parsed_copies} WHERE place = 1 AND quantity IS NOT NULL AND price IS NOT NULL
),
cells AS (
    SELECT 'quantity' AS column_name, order_id, quantity::VARCHAR AS text, units IS NULL AS bad
    FROM checked
    UNION ALL
    SELECT 'price', order_id, price, unit_price IS NULL FROM checked
)
SELECT column_name, count(bad) AS checked_rows, count(*) FILTER (bad) AS bad_rows,
    min(order_id) FILTER (bad) AS first_bad_order_id,
    arg_min(text, order_id) FILTER (bad) AS first_bad_value, bad_rows = 0 AS passed
FROM (VALUES ('quantity'), ('price')) AS wanted(column_name) LEFT JOIN cells USING (column_name)
GROUP BY column_name
