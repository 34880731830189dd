SELECT 'raw_orders' AS table_name, (SELECT count(*) FROM order_files) AS file_count,
    count(*) AS row_count, count(DISTINCT order_id) AS distinct_keys
FROM ${load_orders_csv}
UNION ALL
SELECT 'raw_customers', (SELECT count(*) FROM customer_files), count(*), count(DISTINCT customer_id)
FROM ${landed_customers}
