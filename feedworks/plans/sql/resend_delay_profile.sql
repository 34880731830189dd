WITH delays AS (
    SELECT epoch_us(max(updated_at)) - epoch_us(min(updated_at)) AS microseconds
    FROM raw_orders
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
SELECT ((microseconds - 1) // 86400000000 + 1)::INTEGER AS within_days, count(*) AS order_count,
    sum(count(*)) OVER (ORDER BY within_days) / sum(count(*)) OVER () AS settled_share
FROM delays
WHERE microseconds > 0
GROUP BY within_days
