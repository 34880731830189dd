WITH lines AS (
    SELECT coalesce(customer_id, 0) AS customer_id, place, line_total
    FROM ${parsed_copies}
    WHERE line_total IS NOT NULL
),
fanned AS (SELECT place, line_total FROM lines LEFT JOIN raw_customers USING (customer_id))
SELECT true AS dedup_orders, true AS dedup_customers, count(*) AS joined_rows,
    coalesce(sum(line_total), 0) AS revenue
FROM lines
WHERE place = 1
UNION ALL SELECT true, false, count(*), coalesce(sum(line_total), 0) FROM fanned WHERE place = 1
UNION ALL SELECT false, true, count(*), coalesce(sum(line_total), 0) FROM lines
UNION ALL SELECT false, false, count(*), coalesce(sum(line_total), 0) FROM fanned
