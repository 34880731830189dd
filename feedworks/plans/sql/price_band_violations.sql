SELECT order_id, sku, price, list_price,
    CASE WHEN list_price IS NULL THEN 'unlisted'
        WHEN round(0.9 * list_price - price, 8) > 0.01 THEN 'low'
        WHEN round(price - 1.1 * list_price, 8) > 0.01 THEN 'high' END AS reason
FROM ${clean_orders} LEFT JOIN sku_prices USING (sku)
WHERE reason IS NOT NULL
