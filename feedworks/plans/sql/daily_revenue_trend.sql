SELECT order_date, count(order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
    sum(line_total) AS revenue,
    sum(sum(line_total)) OVER (ORDER BY order_date RANGE INTERVAL 6 DAYS PRECEDING) AS revenue_7d,
    sum(sum(line_total)) OVER (ORDER BY order_date) AS revenue_to_date
FROM ${clean_orders}
WHERE order_date IS NOT NULL
GROUP BY order_date
