WITH shares AS (
    SELECT coalesce(strftime(order_date, '%Y-%m'), 'none') AS order_month,
        unnest(CASE WHEN len(tag_set) > 0 THEN tag_set ELSE [NULL] END) AS tag,
        line_total / greatest(len(tag_set), 1) AS amount
    FROM ${clean_orders} AS o
    LEFT JOIN ${current_records} AS c ON c.customer_id = coalesce(o.customer_id, 0)
)
SELECT order_month, tag, count(*) AS row_count, sum(amount) AS revenue
FROM shares
GROUP BY order_month, tag
