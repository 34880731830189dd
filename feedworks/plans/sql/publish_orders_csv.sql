SELECT order_id, customer_id, nullif(sku, '') AS sku, quantity, nullif(price, '') AS price,
    nullif(status, '') AS status, nullif(order_date, '') AS order_date,
    date_trunc('second', updated_at) AS updated_at
FROM raw_orders
