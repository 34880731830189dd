WITH members AS (
    SELECT *,
        len([field FOR field IN [city, state, zip] IF trim(field, ' ') <> '']) AS filled,
        row_number() OVER (ORDER BY signup_date DESC NULLS LAST, customer_id DESC) AS age
    FROM ${current_records} JOIN ${customer_identity_clusters} USING (customer_id)
)
SELECT cluster_id, count(*) AS id_count,
    first(name ORDER BY age) FILTER (trim(name, ' ') <> '') AS name,
    first(email ORDER BY age) FILTER (contains(email, '@')) AS email,
    min(signup_date) AS signup_date,
    first(city ORDER BY filled DESC, age) FILTER (filled > 0) AS city,
    first(state ORDER BY filled DESC, age) FILTER (filled > 0) AS state,
    first(zip ORDER BY filled DESC, age) FILTER (filled > 0) AS zip
FROM members
GROUP BY cluster_id
