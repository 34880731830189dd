SELECT *
FROM (
    SELECT customer_id, generate_subscripts(tags, 1)::INTEGER AS position, unnest(tags) AS tag,
        order_count, total_revenue
    FROM ${customer_order_summary} JOIN ${current_records} USING (customer_id)
)
WHERE tag <> ''
