SELECT order_id, customer_id, sku, quantity, price, status, order_date, updated_at,
    count(*) OVER (PARTITION BY order_id) AS copies
FROM ${parsed_copies}
QUALIFY place = 1
