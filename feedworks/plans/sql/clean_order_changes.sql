SELECT coalesce(o.order_id, n.order_id) AS order_id,
    CASE WHEN o.line_total IS NULL THEN 'insert' WHEN n.line_total IS NULL THEN 'delete'
        ELSE 'update' END AS change,
    o.customer_id AS old_customer_id, n.customer_id AS new_customer_id,
    o.status AS old_status, n.status AS new_status,
    o.line_total AS old_line_total, n.line_total AS new_line_total
FROM ${clean_orders} AS o
FULL JOIN ${final_clean_orders} AS n ON o.order_id IS NOT DISTINCT FROM n.order_id
WHERE o IS DISTINCT FROM n
