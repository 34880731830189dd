-- The clean orders after all batches.
WITH raw_orders AS ${all_order_copies}
SELECT * FROM ${clean_orders}
