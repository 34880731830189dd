SELECT order_id, first_customer_id, customer_id,
    CASE WHEN first_customer_id IS NULL THEN 'claimed' WHEN customer_id IS NULL THEN 'orphaned'
        ELSE 'moved' END AS change,
    line_total
FROM (
    SELECT *,
        first_value(customer_id) OVER (PARTITION BY order_id ORDER BY place DESC)
            AS first_customer_id
    FROM ${parsed_copies}
)
WHERE order_id IS NOT NULL AND place = 1 AND first_customer_id IS DISTINCT FROM customer_id
