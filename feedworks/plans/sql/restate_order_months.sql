WITH sides AS (
    SELECT *, 1 AS was, 0 AS stays FROM ${clean_orders}
    UNION ALL
    SELECT *, 0, 1 FROM ${final_clean_orders}
),
compared AS (
    SELECT * EXCLUDE (was, stays), max(was) AS was, max(stays) AS stays FROM sides GROUP BY ALL
)
SELECT coalesce(strftime(order_date, '%Y-%m'), 'none') AS order_month,
    sum(was)::BIGINT AS rows_before, sum(stays)::BIGINT AS rows_after,
    sum(line_total * stays) AS revenue_after, bool_or(was <> stays) AS rewritten
FROM compared
GROUP BY order_month
