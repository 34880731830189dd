SELECT clean.*, copies
FROM ${clean_orders} AS clean
JOIN (SELECT order_id, count(*) AS copies FROM raw_orders GROUP BY order_id) AS counted
    ON clean.order_id IS NOT DISTINCT FROM counted.order_id
WHERE customer_id = (
    SELECT customer_id
    FROM raw_orders
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
    ORDER BY count(*) DESC, customer_id
    LIMIT 1
)
