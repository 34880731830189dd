SELECT *
FROM (
    SELECT 'raw_orders' AS table_name, order_id AS key_id, count(*) AS row_count,
        count(DISTINCT updated_at) AS version_count
    FROM raw_orders
    GROUP BY order_id
    UNION ALL
    SELECT 'raw_customers', customer_id, count(*), count(DISTINCT record_version)
    FROM raw_customers
    GROUP BY customer_id
)
WHERE row_count > 1
