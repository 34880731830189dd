WITH copies AS ${parsed_copies}
SELECT usable.order_id, usable.customer_id, usable.label AS status, usable.line_total,
    usable.updated_at AS usable_at, rejected.reason
FROM copies AS usable
JOIN ${rejected_orders} AS rejected ON usable.order_id IS NOT DISTINCT FROM rejected.order_id
WHERE usable.line_total IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY usable.order_id ORDER BY usable.place) = 1
