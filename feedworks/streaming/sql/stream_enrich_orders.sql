WITH raw_orders AS (SELECT * FROM order_batches), raw_customers AS ${all_customer_records}
SELECT o.order_id, o.customer_id, o.received_at, o.label AS status, o.line_total,
    c.customer_id IS NOT NULL AS matched, c.record_version, c.name
FROM ${parsed_copies} AS o
LEFT JOIN ${ranked_customers} AS c
    ON c.customer_id = o.customer_id AND coalesce(c.received_at, '-infinity') <= o.received_at
WHERE o.line_total IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY o.order_id, o.place ORDER BY c.place) = 1
