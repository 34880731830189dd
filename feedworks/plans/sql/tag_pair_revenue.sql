WITH carried AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS carriers
    FROM (SELECT DISTINCT customer_id, tag, total_revenue FROM ${customer_tag_rows})
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS customer_count, sum(a.total_revenue) AS revenue,
    count(*) / (a.carriers + b.carriers - count(*)) AS overlap
FROM carried AS a JOIN carried AS b ON a.customer_id = b.customer_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.carriers, b.carriers
