SELECT order_id, min(order_id) OVER alike AS first_order_id, customer_id, line_total,
    count(*) OVER alike AS group_size
FROM ${clean_orders}
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
    AND sku IS NOT NULL AND order_date IS NOT NULL
WINDOW alike AS (PARTITION BY customer_id, sku, quantity, price, order_date)
QUALIFY order_id <> first_order_id
