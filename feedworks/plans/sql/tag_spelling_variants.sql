WITH carried AS (SELECT customer_id, unnest(tag_set) AS tag FROM ${current_records}),
spellings AS (
    SELECT tag, count(*) AS customer_count, coalesce(sum(total_revenue), 0) AS revenue
    FROM carried LEFT JOIN ${customer_order_summary} USING (customer_id)
    GROUP BY tag
)
SELECT tag,
    first_value(tag) OVER (
        PARTITION BY lower(trim(tag, ' ')) ORDER BY customer_count DESC, tag DESC
    ) AS usual_tag,
    customer_count, revenue
FROM spellings
QUALIFY tag <> usual_tag
