SELECT batch_no, horizon,
    count(updated_at) FILTER (coalesce(updated_at >= horizon, true)) AS on_time_rows,
    count(*) FILTER (updated_at < horizon) AS late_rows,
    count(*) FILTER (updated_at IS NULL) AS untimed_rows
FROM (
    SELECT *,
        (SELECT max(updated_at) FROM order_batches WHERE batch_no < b.batch_no)
            - INTERVAL 72 HOURS AS horizon
    FROM order_batches AS b
)
GROUP BY batch_no, horizon
