WITH members AS (
    SELECT customer_id, signup_date, strftime(signup_date, '%Y-%m') AS cohort,
        count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM ${current_customers}
    WHERE signup_date IS NOT NULL
)
SELECT cohort, date_diff('month', signup_date, order_date)::INTEGER AS month_offset, cohort_size,
    count(DISTINCT customer_id) AS active_customers, count(order_id) AS order_count,
    sum(line_total) AS revenue
FROM members JOIN ${clean_orders} USING (customer_id)
WHERE order_date IS NOT NULL
GROUP BY cohort, month_offset, cohort_size
