SELECT lag(order_id) OVER (ORDER BY order_id) + 1 AS gap_start, order_id - 1 AS gap_end,
    order_id - gap_start AS missing_ids
FROM (SELECT DISTINCT order_id FROM ${all_order_copies} WHERE order_id IS NOT NULL)
QUALIFY missing_ids > 0
