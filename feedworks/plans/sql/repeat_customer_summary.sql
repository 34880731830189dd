SELECT * FROM ${customer_order_summary} WHERE order_count >= 2
