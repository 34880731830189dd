WITH totals AS (
    SELECT coalesce(customer_id, 0) AS customer_id, count(order_id) AS order_count,
        sum(line_total) AS total_revenue
    FROM ${clean_orders}
    GROUP BY 1
)
SELECT customer_id, name, order_count, total_revenue
FROM totals LEFT JOIN ${current_records} USING (customer_id)
WHERE order_count >= 1
