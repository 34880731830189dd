-- Every record that has an id, with its rank among the customer's records.
SELECT *,
    row_number() OVER (
        PARTITION BY customer_id
        ORDER BY record_version DESC NULLS LAST, name DESC NULLS LAST, email DESC NULLS LAST,
            signup_date DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST,
            zip DESC NULLS LAST, tag_count DESC NULLS LAST, tag_list DESC NULLS LAST
    ) AS place,
    list_distinct([tag FOR tag IN coalesce(tags, []) IF tag <> '']) AS tag_set
FROM ${flat_customers}
WHERE customer_id IS NOT NULL
