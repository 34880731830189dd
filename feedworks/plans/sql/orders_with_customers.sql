SELECT order_id, coalesce(o.customer_id, 0) AS customer_id, status, order_date, line_total,
    c.customer_id IS NOT NULL AS matched, name, email, record_version, city, state
FROM ${clean_orders} AS o
LEFT JOIN ${current_customers} AS c ON c.customer_id = coalesce(o.customer_id, 0)
