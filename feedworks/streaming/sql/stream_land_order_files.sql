SELECT file_id, line_no, cells[1]::BIGINT AS order_id, cells[2]::BIGINT AS customer_id,
    cells[3] AS sku, cells[4]::BIGINT AS quantity, cells[5] AS price, cells[6] AS status,
    cells[7] AS order_date, cells[8]::TIMESTAMP AS updated_at
FROM ${judged_order_lines}
WHERE reason IS NULL
