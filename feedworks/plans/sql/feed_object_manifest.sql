WITH verdicts AS (
    SELECT file_id, bool_or(reason = 'header') AS refused,
        count(*) FILTER (reason IS NULL) AS loaded
    FROM ${judged_order_lines}
    GROUP BY file_id
),
files AS (
    SELECT 'orders' AS feed, f.*, refused IS NOT true AS readable, loaded
    FROM order_files AS f LEFT JOIN verdicts USING (file_id)
    UNION ALL
    SELECT 'customers', f.*, objects IS NOT NULL, len(objects)
    FROM customer_files AS f JOIN ${customer_file_objects} USING (file_id)
)
SELECT feed, file_id, object_key, strlen(body) AS size_bytes, readable,
    coalesce(loaded, 0) AS loaded_rows,
    first(file_id) OVER (PARTITION BY feed, body ORDER BY delivered_at, file_id) AS first_file_id
FROM files
