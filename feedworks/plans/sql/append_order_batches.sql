WITH copies AS ${all_order_copies},
firsts AS (
    SELECT DISTINCT ON (order_id) order_id, batch_no
    FROM copies
    ORDER BY order_id, batch_no NULLS FIRST
)
SELECT batch_no, count(*) AS appended_rows,
    (SELECT count(order_id) FROM firsts WHERE firsts.batch_no = b.batch_no) AS new_orders,
    (SELECT count(*) FROM copies WHERE coalesce(copies.batch_no <= b.batch_no, true)) AS total_rows
FROM order_batches AS b
GROUP BY batch_no
