WITH raw_orders AS (
    SELECT DISTINCT * FROM raw_orders WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
),
steps AS (
    SELECT order_id, lag(label) OVER oldest_first AS from_status, label AS to_status,
        (epoch_us(updated_at) - epoch_us(lag(updated_at) OVER oldest_first)) / 3.6e9 AS hours
    FROM ${parsed_copies}
    WINDOW oldest_first AS (PARTITION BY order_id ORDER BY place DESC)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS order_count,
    avg(hours) AS mean_hours
FROM steps
WHERE from_status IS NOT NULL
GROUP BY from_status, to_status
