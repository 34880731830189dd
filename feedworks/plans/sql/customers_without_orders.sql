SELECT customer_id, name, signup_date,
    CASE WHEN customer_id IN (SELECT customer_id FROM ${orders_deduped}) THEN 'only_unusable'
        WHEN customer_id IN (SELECT customer_id FROM raw_orders) THEN 'reassigned'
        ELSE 'never_ordered' END AS reason
FROM ${current_customers} ANTI JOIN ${clean_orders} USING (customer_id)
