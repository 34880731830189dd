SELECT customer_id, name, count(order_id) AS order_count, sum(line_total) AS total_revenue
FROM ${clean_orders} LEFT JOIN ${current_records} USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id, name
HAVING order_count >= 1
