SELECT order_id, customer_id, quantity, price,
    CASE WHEN quantity IS NULL THEN 'missing_quantity' WHEN price IS NULL THEN 'missing_price'
        WHEN units IS NULL THEN 'bad_quantity' ELSE 'bad_price' END AS reason,
    count(line_total) OVER (PARTITION BY order_id) > 0 AS had_usable_copy
FROM ${parsed_copies}
QUALIFY place = 1 AND line_total IS NULL
