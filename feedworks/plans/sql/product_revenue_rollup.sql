SELECT
    CASE grouping(product_line, sku) WHEN 0 THEN 'sku' WHEN 1 THEN 'line' ELSE 'all' END AS level,
    product_line, sku, count(order_id) AS order_count, sum(quantity)::BIGINT AS units,
    sum(line_total) AS revenue,
    coalesce(sum(line_total) FILTER (status = 'cancelled'), 0) AS cancelled_revenue
FROM ${clean_orders} LEFT JOIN sku_prices USING (sku)
GROUP BY ROLLUP (product_line, sku)
HAVING count(*) > 0
