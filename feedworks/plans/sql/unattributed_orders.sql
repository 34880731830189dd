SELECT order_id, customer_id, order_date, line_total,
    CASE WHEN customer_id IS NULL THEN 'no_customer' ELSE 'unknown_customer' END AS reason
FROM ${clean_orders} ANTI JOIN raw_customers USING (customer_id)
