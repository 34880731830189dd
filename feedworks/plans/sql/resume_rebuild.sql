SELECT 'orders_deduped' AS table_name, count(*) AS row_count, NULL::DOUBLE AS revenue,
    true AS reused
FROM ${orders_deduped}
UNION ALL
SELECT 'clean_orders', count(*), coalesce(sum(line_total), 0), true FROM ${clean_orders}
UNION ALL
SELECT 'customer_order_summary', count(*), coalesce(sum(total_revenue), 0), false
FROM ${customer_order_summary}
UNION ALL
SELECT 'tag_revenue', count(*), coalesce(sum(revenue), 0), false FROM ${tag_revenue}
