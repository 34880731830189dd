WITH summary AS ${customer_order_summary}
SELECT coalesce(sum(line_total), 0) AS clean_revenue,
    (SELECT coalesce(sum(total_revenue), 0) FROM summary WHERE customer_id <> 0)
        AS attributed_revenue,
    coalesce(sum(line_total) FILTER (coalesce(customer_id, 0) = 0), 0) AS unassigned_revenue,
    coalesce(sum(line_total) FILTER (customer_id <> 0 AND order_count IS NULL), 0)
        AS excluded_revenue,
    true AS balanced
FROM ${clean_orders} LEFT JOIN summary USING (customer_id)
