WITH tied AS (
    SELECT 'raw_orders' AS table_name, order_id AS key_id, to_json(o) AS whole
    FROM raw_orders AS o
    QUALIFY rank() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST) = 1
    UNION ALL
    SELECT 'raw_customers', customer_id, to_json(c)
    FROM raw_customers AS c
    QUALIFY rank() OVER (PARTITION BY customer_id ORDER BY record_version DESC NULLS LAST) = 1
)
SELECT table_name, key_id, count(*) AS tied_rows, count(DISTINCT whole) AS variants
FROM tied
WHERE key_id IS NOT NULL
GROUP BY table_name, key_id
HAVING variants > 1
