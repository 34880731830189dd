-- The stored copies, which have no batch number, and all that came later.
SELECT * FROM raw_orders UNION ALL BY NAME SELECT * FROM order_batches
