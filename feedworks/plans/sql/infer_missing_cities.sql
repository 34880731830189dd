WITH places AS (
    SELECT customer_id, nullif(trim(city, ' '), '') AS city,
        nullif(lower(trim(zip, ' ')), '') AS zip
    FROM ${current_records}
),
winners AS (
    SELECT zip, city, count(*) AS votes,
        count(*) / sum(count(*)) OVER (PARTITION BY zip) AS vote_share
    FROM places
    WHERE city IS NOT NULL
    GROUP BY zip, city
    QUALIFY row_number() OVER (PARTITION BY zip ORDER BY votes DESC, city DESC) = 1
)
SELECT customer_id, winners.* FROM places JOIN winners USING (zip) WHERE places.city IS NULL
