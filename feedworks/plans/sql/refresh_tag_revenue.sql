WITH raw_orders AS ${all_order_copies},
raw_customers AS ${all_customer_records},
editions AS (
    SELECT batch_no AS edition FROM order_batches UNION SELECT batch_no FROM customer_batches
),
copies AS (
    SELECT *
    FROM editions JOIN ${parsed_copies} ON coalesce(batch_no <= edition, true)
    QUALIFY place = min(place) OVER (PARTITION BY edition, order_id)
),
totals AS (
    SELECT edition, coalesce(customer_id, 0) AS customer_id, sum(line_total) AS amount
    FROM copies
    WHERE line_total IS NOT NULL
    GROUP BY 1, 2
    HAVING count(order_id) >= 1
),
records AS (
    SELECT edition, customer_id, tags
    FROM editions JOIN ${ranked_customers} ON coalesce(batch_no <= edition, true)
    QUALIFY place = min(place) OVER (PARTITION BY edition, customer_id)
)
SELECT edition AS batch_no, tag, sum(amount) AS revenue
FROM (SELECT *, unnest(tags) AS tag FROM totals JOIN records USING (edition, customer_id))
WHERE tag <> ''
GROUP BY edition, tag
