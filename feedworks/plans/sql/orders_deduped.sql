SELECT order_id, customer_id, sku, quantity, price, status, order_date
FROM ${parsed_copies}
WHERE place = 1
