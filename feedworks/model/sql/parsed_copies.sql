-- Every raw order row with its typed values, and its rank among the copies of its order.
SELECT *, units * unit_price AS line_total
FROM (
    SELECT *,
        row_number() OVER (
            PARTITION BY order_id
            ORDER BY updated_at DESC NULLS LAST, customer_id DESC NULLS LAST, sku DESC NULLS LAST,
                quantity DESC NULLS LAST, price DESC NULLS LAST, status DESC NULLS LAST,
                order_date DESC NULLS LAST
        ) AS place,
        try_cast(quantity AS INTEGER) AS units,
        trim(translate(price, '$,|', ''), ' ') AS price_text,
        CASE WHEN regexp_full_match(price_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(price_text AS DOUBLE))
            THEN try_cast(price_text AS DOUBLE) END AS unit_price,
        CASE WHEN status IS NULL THEN 'unknown' ELSE lower(trim(status, ' ')) END AS label,
        CASE WHEN regexp_full_match(
                order_date, ' *(\d\d?-[A-Za-z]{3}-\d{4}|\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}) *')
                AND NOT contains(order_date, '0000')
            THEN try_strptime(trim(order_date, ' '), ['%d-%b-%Y', '%Y-%m-%d', '%m/%d/%Y'])::DATE
        END AS order_day
    FROM raw_orders
)
