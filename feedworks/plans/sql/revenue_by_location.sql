SELECT state, city, count(*) AS customer_count, sum(order_count)::BIGINT AS order_count,
    sum(total_revenue) AS revenue,
    sum(sum(total_revenue)) OVER (PARTITION BY state) AS state_revenue
FROM ${customer_order_summary} LEFT JOIN ${current_customers} USING (customer_id)
GROUP BY state, city
