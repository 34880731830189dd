-- Every customer record with its address and tags also as plain columns.
SELECT *, address.city, address.state, address.zip, len(tags)::INTEGER AS tag_count,
    CASE WHEN tags IS NOT NULL
        THEN coalesce(array_to_string([coalesce(tag, '?') FOR tag IN tags], '|'), '')
    END AS tag_list
FROM raw_customers
