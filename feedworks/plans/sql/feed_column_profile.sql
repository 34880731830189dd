WITH wanted AS (
    SELECT 'raw_orders' AS table_name, unnest([
        'order_id', 'customer_id', 'sku', 'quantity', 'price', 'status', 'order_date', 'updated_at'
    ]) AS column_name
    UNION ALL
    SELECT 'raw_customers', unnest([
        'customer_id', 'name', 'email', 'signup_date', 'record_version', 'address.city',
        'address.state', 'address.zip', 'tags'
    ])
),
flat AS (
    SELECT * EXCLUDE (address, tags), address.city AS "address.city",
        address.state AS "address.state", address.zip AS "address.zip"
    FROM raw_customers
),
cells AS (
    SELECT 'raw_orders' AS table_name, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_orders)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_customers', column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM flat)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_customers', 'tags', unnest(tags) FROM raw_customers
),
typed AS (
    SELECT *, column_name NOT IN (
        'order_id', 'customer_id', 'quantity', 'updated_at', 'signup_date', 'record_version'
    ) AS is_text
    FROM wanted
)
SELECT table_name, column_name, count(cells.column_name) AS value_count,
    value_count - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
    CASE WHEN is_text THEN count(*) FILTER (trim(cell, ' ') = '') END AS blank_count,
    CASE WHEN is_text THEN max(length(cell))::INTEGER END AS max_length
FROM typed LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
