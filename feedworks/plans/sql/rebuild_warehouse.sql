WITH raw_orders AS ${load_orders_csv}, raw_customers AS ${landed_customers}
SELECT 'raw_orders' AS table_name, count(*) AS row_count FROM raw_orders
UNION ALL
SELECT 'raw_customers', count(*) FROM raw_customers
UNION ALL
SELECT * FROM ${run_transforms}
