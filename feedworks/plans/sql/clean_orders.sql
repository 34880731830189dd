SELECT order_id, customer_id, sku, units AS quantity, unit_price AS price, label AS status,
    order_day AS order_date, line_total
FROM ${parsed_copies}
WHERE place = 1 AND line_total IS NOT NULL
