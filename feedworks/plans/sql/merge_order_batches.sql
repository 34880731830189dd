WITH raw_orders AS ${all_order_copies}
SELECT order_id, customer_id, sku, quantity, price, status, order_date, updated_at,
    CASE WHEN count(batch_no) = count(*) THEN min(batch_no) END AS from_batch
FROM ${parsed_copies}
GROUP BY ALL
HAVING min(place) = 1
