SELECT customer_id, row_number() OVER ranking AS position, total_revenue,
    sum(total_revenue) OVER ranking AS running_revenue,
    running_revenue::DOUBLE / (sum(total_revenue) OVER ())::DOUBLE AS running_share
FROM ${exact_money_summary}
WHERE customer_id <> 0 AND total_revenue > 0
WINDOW ranking AS (ORDER BY total_revenue DESC, customer_id)
