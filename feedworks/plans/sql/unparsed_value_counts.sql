WITH newest AS (SELECT * FROM ${parsed_copies} WHERE place = 1)
SELECT 'quantity' AS column_name, count(*) - count(quantity) AS missing_rows,
    count(units) AS parsed_rows, count(quantity) - count(units) AS unparsed_rows,
    count(line_total) FILTER (units IS NULL) AS null_in_clean
FROM newest
UNION ALL
SELECT 'price', count(*) - count(price), count(unit_price), count(price) - count(unit_price),
    count(line_total) FILTER (unit_price IS NULL)
FROM newest
UNION ALL
SELECT 'order_date', count(*) - count(order_date), count(order_day),
    count(order_date) - count(order_day), count(line_total) FILTER (order_day IS NULL)
FROM newest
