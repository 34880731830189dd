SELECT tag,
    row_number() OVER (PARTITION BY tag ORDER BY total_revenue DESC, customer_id)::INTEGER
        AS position,
    customer_id, name, total_revenue
FROM ${exact_money_summary}
JOIN (SELECT customer_id, unnest(tag_set) AS tag FROM ${current_records}) USING (customer_id)
QUALIFY position <= 10
