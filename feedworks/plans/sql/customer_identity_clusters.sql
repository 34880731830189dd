WITH RECURSIVE people AS ${comparable_customers},
links AS (
    SELECT a.customer_id AS near, b.customer_id AS far
    FROM people AS a JOIN people AS b USING (email)
    WHERE contains(email, '@')
    UNION
    SELECT a.customer_id, b.customer_id FROM people AS a JOIN people AS b USING (name, zip)
),
reach AS (
    SELECT customer_id, customer_id AS other FROM people
    UNION
    SELECT customer_id, far FROM reach JOIN links ON near = other
),
clusters AS (SELECT customer_id, min(other) AS cluster_id FROM reach GROUP BY customer_id)
SELECT customer_id, cluster_id, count(*) OVER buyer AS cluster_size,
    coalesce(sum(total_revenue) OVER buyer, 0) AS cluster_revenue
FROM clusters LEFT JOIN ${customer_order_summary} USING (customer_id)
WINDOW buyer AS (PARTITION BY cluster_id)
