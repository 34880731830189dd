WITH lines AS (
    SELECT order_id, coalesce(customer_id, 0) AS customer_id,
        units * try_cast(price_text AS DECIMAL(18, 2))::DECIMAL(28, 2) AS amount
    FROM ${parsed_copies}
    WHERE place = 1 AND line_total IS NOT NULL
)
SELECT customer_id, name, count(order_id) AS order_count, sum(amount) AS total_revenue
FROM lines LEFT JOIN ${current_records} USING (customer_id)
WHERE amount IS NOT NULL
GROUP BY customer_id, name
HAVING order_count >= 1
