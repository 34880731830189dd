WITH months AS (SELECT DISTINCT strftime(updated_at, '%Y-%m') AS as_of_month FROM raw_orders),
known AS (
    SELECT *
    FROM months JOIN ${parsed_copies} ON strftime(updated_at, '%Y-%m') <= as_of_month
    QUALIFY place = min(place) OVER (PARTITION BY as_of_month, order_id)
)
SELECT as_of_month, coalesce(strftime(order_day, '%Y-%m'), 'none') AS order_month,
    count(*) AS row_count, sum(line_total) AS revenue
FROM known
WHERE line_total IS NOT NULL
GROUP BY as_of_month, order_month
