WITH clean AS ${clean_orders},
wanted AS (
    SELECT unnest([
        'order_id_unique', 'customer_id_unique', 'order_id_present', 'customer_id_present',
        'customer_known', 'order_date_parsed', 'status_allowed'
    ]) AS check_name
),
outcomes AS (
    SELECT 'order_id_unique' AS check_name, count(*) OVER (PARTITION BY order_id) > 1 AS fails
    FROM ${orders_deduped}
    UNION ALL
    SELECT 'customer_id_unique', count(*) OVER (PARTITION BY customer_id) > 1
    FROM ${customer_order_summary}
    UNION ALL SELECT 'order_id_present', order_id IS NULL FROM clean
    UNION ALL SELECT 'customer_id_present', customer_id IS NULL FROM clean
    UNION ALL SELECT 'order_date_parsed', order_date IS NULL FROM clean
    UNION ALL
    SELECT 'customer_known', customer_id IS NOT NULL AND place IS NULL
    FROM clean LEFT JOIN ${current_records} USING (customer_id)
    UNION ALL
    SELECT 'status_allowed',
        status NOT IN ('pending', 'shipped', 'completed', 'cancelled', 'unknown')
    FROM clean
)
SELECT check_name, count(fails) AS checked_rows, count(*) FILTER (fails) AS failed_rows,
    failed_rows = 0 AS passed
FROM wanted LEFT JOIN outcomes USING (check_name)
GROUP BY check_name
