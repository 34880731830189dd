WITH raw_customers AS ${all_customer_records},
versions AS (
    SELECT *
    FROM ${ranked_customers}
    WHERE record_version IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY customer_id, record_version)
),
linked AS (
    SELECT *, lag(versions) OVER rising AS old, lead(record_version) OVER rising AS next_version
    FROM versions
    WINDOW rising AS (PARTITION BY customer_id ORDER BY record_version)
)
SELECT customer_id, record_version, name, next_version, next_version IS NULL AS is_current,
    CASE WHEN old IS NOT NULL THEN (name, email) IS DISTINCT FROM (old.name, old.email)
    END AS contact_changed,
    CASE WHEN old IS NOT NULL
        THEN (city, state, zip) IS DISTINCT FROM (old.city, old.state, old.zip)
    END AS address_changed,
    (list_unique(tag_set || old.tag_set) - len(old.tag_set))::INTEGER AS tags_added,
    (list_unique(tag_set || old.tag_set) - len(tag_set))::INTEGER AS tags_removed
FROM linked
