WITH raw_orders AS (SELECT * FROM order_batches)
SELECT date_trunc('hour', coalesce(updated_at, received_at)) AS hour_start, count(*) AS row_count,
    count(*) FILTER (line_total IS NULL) AS unusable_rows,
    count(*) FILTER (customer_id IS NULL) AS no_customer_rows,
    floor(max(epoch_us(received_at) - epoch_us(updated_at)) / 1e6)::BIGINT AS max_delay_seconds
FROM ${parsed_copies}
GROUP BY hour_start
