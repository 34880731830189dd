SELECT column_name, key_id, count(*) AS estimated_rows,
    (SELECT count(*) FROM raw_orders) AS total_rows
FROM raw_orders UNPIVOT INCLUDE NULLS (key_id FOR column_name IN (order_id, customer_id))
GROUP BY column_name, key_id
HAVING 1000 * count(*) >= (SELECT count(*) FROM raw_orders)
