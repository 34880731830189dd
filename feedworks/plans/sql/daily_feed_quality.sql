WITH days AS (
    SELECT updated_at::DATE AS feed_day, count(*) AS row_count,
        count(*) FILTER (line_total IS NULL) AS unusable_rows,
        count(*) FILTER (order_day IS NULL) AS undated_rows,
        count(*) FILTER (customer_id IS NULL) AS no_customer_rows,
        count(*) FILTER (updated_at::DATE - order_day > 3) AS late_rows
    FROM ${parsed_copies}
    GROUP BY feed_day
)
SELECT *,
    unusable_rows >= 5
        AND unusable_rows * sum(row_count) OVER () > 5 * row_count * sum(unusable_rows) OVER ()
    OR undated_rows >= 5
        AND undated_rows * sum(row_count) OVER () > 5 * row_count * sum(undated_rows) OVER ()
    AS alert
FROM days
