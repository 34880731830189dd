WITH feeds(table_name) AS (
    VALUES ('raw_orders'), ('order_batches'), ('raw_customers'), ('customer_batches')
),
copies AS (
    SELECT table_name, id, count(*) AS n
    FROM (
        SELECT 'raw_orders' AS table_name, order_id AS id FROM raw_orders
        UNION ALL SELECT 'order_batches', order_id FROM order_batches
        UNION ALL SELECT 'raw_customers', customer_id FROM raw_customers
        UNION ALL SELECT 'customer_batches', customer_id FROM customer_batches
    )
    GROUP BY table_name, id
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (id IS NULL), 0)::BIGINT AS null_key_rows, count(id) AS distinct_keys,
    count(id) FILTER (n > 1) AS repeated_keys,
    coalesce(max(n) FILTER (id IS NOT NULL), 0) AS max_copies
FROM feeds LEFT JOIN copies USING (table_name)
GROUP BY table_name
