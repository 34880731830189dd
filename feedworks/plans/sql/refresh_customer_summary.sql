WITH raw_orders AS ${all_order_copies}, raw_customers AS ${all_customer_records}
SELECT * FROM ${customer_order_summary}
