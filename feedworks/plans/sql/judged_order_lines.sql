-- The lines that are loaded, whose reason is null, and those that are refused.
SELECT *,
    CASE WHEN line_no = 1 THEN 'header'
        WHEN len(cells) IS DISTINCT FROM 8 THEN 'shape'
        WHEN list_bool_or([
            NOT regexp_full_match(cell, '[+-]?\d+') OR try_cast(cell AS BIGINT) IS NULL
            FOR cell IN [cells[1], cells[2], cells[4]] IF cell IS NOT NULL
        ]) THEN 'integer'
        WHEN cells[8] ^@ '0000' OR cells[8] IS DISTINCT FROM
            strftime(try_cast(cells[8] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') THEN 'timestamp'
    END AS reason
FROM ${order_file_lines}
WHERE CASE WHEN first_line = 'order_id,customer_id,sku,quantity,price,status,order_date,updated_at'
    THEN line_no > 1 AND line <> '' ELSE line_no = 1 END
