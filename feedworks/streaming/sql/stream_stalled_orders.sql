WITH raw_orders AS (
    SELECT * FROM order_batches WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
)
SELECT order_id, customer_id, updated_at,
    (epoch_us(max(updated_at) OVER ()) - epoch_us(updated_at)) // 3600000000 AS idle_hours
FROM ${parsed_copies}
QUALIFY place = 1 AND label = 'pending' AND updated_at < max(updated_at) OVER () - INTERVAL 72 HOURS
